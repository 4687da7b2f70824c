"""Every check gets an input that must pass and one that must fail. The move rows are
made up for the tests."""

from plyframe import jobs
from plyframe import schemas as S
from plyframe.operators import checks as C
from plyframe.plans import quality, staging


def moves_df(spark, rows):
    full = [(i, g, n, p, mv, c, pc, cap, pr, pos) for i, (g, n, p, mv, c, pc, cap, pr, pos) in enumerate(rows)]
    return spark.createDataFrame(full, S.CHESS_MOVES)


def plain(game, n, player=None, move="e4", castling=0, piece=6, capture=False, promo=0, pos=0):
    return (game, n, player or (1 if n % 2 else 2), move, castling, piece, capture, promo, pos)


def test_unique_ignores_null_and_reports_repeats(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,)], "k bigint")
    assert [tuple(r) for r in C.duplicate_keys(df, ["k"]).collect()] == [(2, 2)]


def test_not_null_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b string")
    got = {(r.column_name, r.null_rows, r.passed) for r in C.null_counts(df, "t").collect()}
    assert got == {("a", 1, False), ("b", 2, False)}


def test_chess_rules_catch_bad_values_and_skip_nulls(spark):
    rows = [
        plain(1, 1, player=2, piece=5),  # Black on ply 1
        plain(1, 2, move="Rf1", castling=1, piece=3),  # castling by a rook
        plain(1, 3, move="O-O", castling=1, piece=1, capture=True),  # capture with castling
        plain(1, 4, move="Qe8=Q", piece=2, promo=2),  # promotion by a queen
        plain(1, 5, move="Kd2+", piece=1, pos=1),  # king gives check: erased by staging
        plain(2, 1, player=1, move="Qh5", piece=2),  # first move by a queen
        plain(3, 1, player=None, piece=None),
    ]
    got = {(r.rule, r.bad_value, r.row_count, r.severity) for r in quality.check_chess_rules(staging.stage_moves(moves_df(spark, rows))).collect()}
    assert got == {
        ("first_move_is_not_black", "2", 1, "error"),
        ("castling_made_by_not_a_king", "1", 1, "error"),
        ("capture_with_castling", "true", 1, "error"),
        ("pawn_promotion_made_by_not_a_pawn", "2", 1, "error"),
        ("first_move_by_king_queen_rook_or_bishop", "2", 1, "error"),
    }
    raw = {(r.rule, r.bad_value) for r in quality.check_chess_rules(moves_df(spark, rows)).collect()}
    assert ("check_or_mate_made_by_a_king", "1") in raw


def test_group_limits_at_and_over(spark):
    at = [plain(1, n, move="exd5", capture=True) for n in range(1, 31)]
    over = [plain(2, n, move="exd5", capture=True) for n in range(1, 32)]
    m = moves_df(spark, at + over)
    assert [tuple(r) for r in quality.check_capture_limit_total(m).collect()] == [(2, 31)]
    per = {tuple(r) for r in quality.check_capture_limit_per_player(m).collect()}
    assert per == {(2, 1, 16)}
    castle = moves_df(spark, [plain(5, n, move="O-O", castling=1, piece=1) for n in range(1, 3)]
                      + [plain(6, n, move="O-O", castling=1, piece=1) for n in range(1, 4)])
    assert [tuple(r) for r in quality.check_castling_limit(castle).collect()] == [(6, 3)]
    promo = moves_df(spark, [plain(7, n, move="e8=Q", promo=2) for n in range(1, 17)]
                     + [plain(8, n, move="e8=Q", promo=2) for n in range(1, 18)])
    assert [tuple(r) for r in quality.check_promotion_limit(promo).collect()] == [(8, 17)]


def test_mates(spark):
    rows = [
        plain(1, 1), plain(1, 2, move="Qxf7#", piece=2, pos=2),  # mate on the last ply: fine
        plain(2, 1, move="Qxf7#", piece=2, pos=2), plain(2, 2),  # mate before the end
        plain(3, 1, move="Qf7#", piece=2, pos=0), plain(3, 2),  # trailing '#' before the end
        plain(4, 1, move="Qxf7#", piece=2, pos=2), plain(4, 2, move="Qxf8#", piece=2, pos=2),  # two mates
        plain(5, 1), plain(5, 2),
    ]
    m = moves_df(spark, rows)
    assert {tuple(r) for r in quality.check_one_checkmate(m).collect()} == {(4, 2)}
    got = {tuple(r) for r in quality.check_checkmate_is_last(m).collect()}
    assert got == {(2, 2, 1, 1), (3, 2, None, 1), (4, 2, 1, 1)}


def test_orphans_rowcount_and_limit(spark):
    games = spark.createDataFrame([(1,), (2,)], "game_id bigint")
    moves = moves_df(spark, [plain(1, 1), plain(3, 1), plain(3, 2), plain(None, 1)])
    assert [tuple(r) for r in quality.check_orphan_moves(games, moves).collect()] == [(3, 2)]
    eq = C.equal_rowcount(games, games, "a", "b").first()
    assert tuple(eq) == (2, 2, True)
    ne = C.equal_rowcount(games, games.limit(1), "a", "b").first()
    assert tuple(ne) == (2, 1, False)
    lim = {r.table_name: r.passed for r in quality.check_row_limit(games, moves, limit=2).collect()}
    assert lim == {"chess_games": True, "chess_moves": False}


def test_accepted_values(spark):
    games = spark.createDataFrame(
        [(1, "Blitz", "1-0", None, "x", "Normal", False), (2, "blitz", "*", None, "x", None, True),
         (3, None, "1-0", None, "x", "Abandoned", True)],
        S.CHESS_GAMES,
    )
    moves = moves_df(spark, [plain(1, 1, player=3), plain(1, 2, castling=4)])
    got = {tuple(r) for r in quality.check_accepted_values(games, moves).collect()}
    assert got == {
        ("chess_games", "event", "blitz", 1, "warn"),
        ("chess_games", "result", "*", 1, "warn"),
        ("chess_games", "termination", "Abandoned", 1, "warn"),
        ("chess_moves", "player", "3", 1, "error"),
        ("chess_moves", "castling", "4", 1, "error"),
    }


def test_quality_suite_has_68_tests(spark, sf01):
    from plyframe import jobs

    report = jobs.quality_suite(spark, sf01).collect()
    assert len(report) == 68
    assert sum(r.severity == "warn" for r in report) == 7
    assert {r.status for r in report} <= {"pass", "warn", "fail"}
    eq = [r for r in report if r.test == "equal_rowcount"][0]
    assert eq.status == "fail"


def test_quality_suite_counts_the_failures_of_small_tables(spark, tmp_path):
    games = [(1, "Blitz", "1-0", None, "A", "Normal", False), (1, "Blitz", "1-0", None, "B", "Normal", False),
             (2, None, "0-1", None, "A", "Normal", False), (3, "Rapid", "*", None, "A", None, None)]
    rows = [plain(2, n, move="O-O", castling=1, piece=1) for n in range(1, 5)]
    rows += [plain(2, 5, move="Qh4#", piece=2, pos=2), plain(2, 6, move="Qh5#", piece=2, pos=2), plain(2, 7, player=3)]
    rows += [plain(9, 1), plain(9, 2, move=None)]
    spark.createDataFrame(games, S.CHESS_GAMES).write.parquet(f"{tmp_path}/chess_games.parquet")
    moves_df(spark, rows).write.parquet(f"{tmp_path}/chess_moves.parquet")
    report = jobs.quality_suite(spark, str(tmp_path)).collect()
    failures = {(r.test, r.column_name): r.failures for r in report if r.model in ("stg__chess_games", "stg__chess_moves") and r.failures}
    assert failures == {
        ("unique", "game_id"): 1,
        ("not_null", "event"): 1,
        ("not_null", "tournament"): 1,
        ("accepted_values", "event"): 1,
        ("accepted_values", "result"): 1,
        ("accepted_values", "player"): 1,
        ("first_move_by_king_queen_rook_or_bishop", "piece_name"): 1,  # a game that begins with castling
        ("not_null", "move"): 1,
        ("relationships", "game_id"): 1,
        ("castling_limit_total", None): 1,
        ("one_checkmate_per_game", None): 1,
        ("checkmate_is_last_move", None): 1,
    }
