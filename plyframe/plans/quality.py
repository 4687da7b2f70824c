"""Chess data-quality checks and the suite of 68 declared tests over the staging models.

Stand-alone checks return their violating rows. The suite fuses the row-level tests
(not-null, accepted values, conditional rules) into one scan per model and the per-game
limits into one aggregate, and reports one row per test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.operators import checks as C
from plyframe.operators.checks import ValueRule

ROW_LIMIT = 15_000_000
CAPTURE_LIMIT_TOTAL = 30
CAPTURE_LIMIT_PER_PLAYER = 15
CASTLING_LIMIT = 2
PROMOTION_LIMIT = 16
MATE_LIMIT = 1

# Accepted values of the code and label columns.
ACCEPTED_GAMES = {
    "event": S.EVENT_CLASSES,
    "result": S.RESULTS,
    "termination": ("Normal", "Time forfeit"),
}
ACCEPTED_MOVES = {
    "player": (1, 2),
    "castling": (0, 1, 2),
    "piece_name": (1, 2, 3, 4, 5, 6),
    "pawn_promotion": (0, 2, 3, 4, 5),
    "position": (0, 1, 2),
}


def chess_rules() -> list[ValueRule]:
    """The six conditional rules on staged moves."""
    c = F.col
    return [
        ValueRule("first_move_is_not_black", "player", (1,), c("move_num") == 1),
        ValueRule("castling_made_by_not_a_king", "castling", (0,), c("piece_name") != 1),
        ValueRule("first_move_by_king_queen_rook_or_bishop", "piece_name", (5, 6), c("move_num") == 1),
        ValueRule("capture_with_castling", "capture", (False,), c("castling") != 0),
        ValueRule("pawn_promotion_made_by_not_a_pawn", "pawn_promotion", (0,), c("piece_name") != 6),
        ValueRule(
            "check_or_mate_made_by_a_king",
            "position",
            (0,),
            (c("piece_name") == 1) & (c("castling") == 0),
            severity="warn",
        ),
    ]


def check_unique_keys(games: DataFrame, moves: DataFrame) -> DataFrame:
    g = C.duplicate_keys(games, ["game_id"]).select(
        F.lit("chess_games").alias("table_name"), F.col("game_id").alias("key_value"), "occurrences"
    )
    m = C.duplicate_keys(moves, ["move_id"]).select(
        F.lit("chess_moves").alias("table_name"), F.col("move_id").alias("key_value"), "occurrences"
    )
    return g.unionByName(m)


def check_not_null(games: DataFrame, moves: DataFrame) -> DataFrame:
    return C.null_counts(games.select(*S.GAME_COLUMNS), "chess_games").unionByName(
        C.null_counts(moves.select(*S.MOVE_COLUMNS), "chess_moves")
    )


def _accepted(table: str, accepted: dict, severity: str) -> list[ValueRule]:
    return [ValueRule(f"{table}.{col}", col, vals, severity=severity) for col, vals in accepted.items()]


def check_accepted_values(games: DataFrame, moves: DataFrame) -> DataFrame:
    def report(df: DataFrame, table: str, accepted: dict, severity: str) -> DataFrame:
        v = C.value_rule_violations(df, _accepted(table, accepted, severity))
        return v.select(
            F.lit(table).alias("table_name"),
            F.substring_index("rule", ".", -1).alias("column_name"),
            "bad_value",
            "row_count",
            "severity",
        )

    return report(games, "chess_games", ACCEPTED_GAMES, "warn").unionByName(
        report(moves, "chess_moves", ACCEPTED_MOVES, "error")
    )


def check_chess_rules(staged_moves: DataFrame) -> DataFrame:
    return C.value_rule_violations(staged_moves, chess_rules()).select("rule", "bad_value", "row_count", "severity")


def check_orphan_moves(games: DataFrame, moves: DataFrame) -> DataFrame:
    return C.orphan_keys(moves, "game_id", games, "game_id", "move_rows")


def check_row_limit(games: DataFrame, moves: DataFrame, limit: int = ROW_LIMIT) -> DataFrame:
    return C.row_limit(games, "chess_games", limit).unionByName(C.row_limit(moves, "chess_moves", limit))


def check_capture_limit_total(staged_moves: DataFrame, limit: int = CAPTURE_LIMIT_TOTAL) -> DataFrame:
    return C.group_limit(staged_moves, ["game_id"], F.col("capture"), limit, "captures")


def check_capture_limit_per_player(staged_moves: DataFrame, limit: int = CAPTURE_LIMIT_PER_PLAYER) -> DataFrame:
    return C.group_limit(staged_moves, ["game_id", "player"], F.col("capture"), limit, "captures")


def check_castling_limit(staged_moves: DataFrame, limit: int = CASTLING_LIMIT) -> DataFrame:
    return C.group_limit(staged_moves, ["game_id"], F.col("castling") != 0, limit, "castlings")


def check_promotion_limit(staged_moves: DataFrame, limit: int = PROMOTION_LIMIT) -> DataFrame:
    return C.group_limit(staged_moves, ["game_id"], F.col("pawn_promotion") != 0, limit, "promotions")


def check_one_checkmate(staged_moves: DataFrame, limit: int = MATE_LIMIT) -> DataFrame:
    return C.group_limit(staged_moves, ["game_id"], F.col("position") == S.POSITION_MATE, limit, "mates")


def mate_marks(staged_moves: DataFrame) -> DataFrame:
    """Per game: last ply, earliest ply with mate code, earliest ply whose token ends in '#'."""
    n = F.col("move_num")
    return staged_moves.groupBy("game_id").agg(
        F.max(n).alias("last_move"),
        F.min(F.when(F.col("position") == S.POSITION_MATE, n)).alias("last_position_move"),
        F.min(F.when(F.col("move").endswith("#"), n)).alias("last_hashtag_move"),
    )


def check_checkmate_is_last(staged_moves: DataFrame) -> DataFrame:
    """Games where a mate (by code or by a trailing '#') is not on the last ply; a game with
    two mates is judged by its earliest."""
    m = mate_marks(staged_moves)
    bad = (F.col("last_position_move").isNotNull() & (F.col("last_position_move") != F.col("last_move"))) | (
        F.col("last_hashtag_move").isNotNull() & (F.col("last_hashtag_move") != F.col("last_move"))
    )
    return m.where(bad).select(
        "game_id",
        F.col("last_move").cast("smallint"),
        F.col("last_position_move").cast("smallint"),
        F.col("last_hashtag_move").cast("smallint"),
    )


def check_equal_rowcount(last_move: DataFrame, staged_games: DataFrame) -> DataFrame:
    """The declared test compares last-move rows with all games; it fails whenever the data
    holds a draw or a game the winner did not finish, and that failure is expected."""
    return C.equal_rowcount(last_move, staged_games, "last_move_rows", "games_rows")


# ---------------------------------------------------------------- the declared suite

SUITE_COLUMNS = ("model", "test", "column_name", "severity", "failures", "status")


def _row_level_report(model_name: str, df: DataFrame, not_null: list[str], rules: list[ValueRule]) -> DataFrame:
    """Not-null, accepted-value and conditional tests of one model in a single scan.

    A not-null test fails by its NULL rows; a value test by its distinct bad values.
    Every declared test gets a row, zero failures included.
    """
    tests = [(f"not_null", col, "error") for col in not_null] + [(r.name, r.column, r.severity) for r in rules]
    tokens = [
        F.when(F.col(col).isNull(), F.struct(F.lit(i).alias("t"), F.lit(None).cast("string").alias("v")))
        for i, col in enumerate(not_null)
    ]
    for j, r in enumerate(rules):
        v = r.violation()
        tokens.append(F.when(v.isNotNull(), F.struct(F.lit(len(not_null) + j).alias("t"), v["bad_value"].alias("v"))))
    hits = (
        df.select(F.explode(F.filter(F.array(*tokens), lambda x: x.isNotNull())).alias("h"))
        .groupBy(F.col("h.t").alias("t"), F.col("h.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("t")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))
    )
    spark = df.sparkSession
    catalog = spark.createDataFrame(
        [(i, name, col, sev, i < len(not_null)) for i, (name, col, sev) in enumerate(tests)],
        "t int, test string, column_name string, severity string, by_rows boolean",
    )
    return catalog.join(hits, "t", "left").select(
        F.lit(model_name).alias("model"),
        "test",
        "column_name",
        "severity",
        F.coalesce(F.when(F.col("by_rows"), F.col("rows")).otherwise(F.col("values")), F.lit(0))
        .cast("bigint")
        .alias("failures"),
    )


def _single(model: str, test: str, column: str | None, severity: str, failures: DataFrame) -> DataFrame:
    """A one-row report from a one-row DataFrame holding column ``failures``."""
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(test).alias("test"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _accepted_rules(model: str, accepted: dict, severity: str) -> list[ValueRule]:
    return [ValueRule("accepted_values", col, vals, severity=severity) for col, vals in accepted.items()]


def quality_suite(
    staged_games: DataFrame,
    staged_moves: DataFrame,
    last_move: DataFrame,
    mirror_castling: DataFrame,
    win_with_less_captures: DataFrame,
    row_limit: int = ROW_LIMIT,
) -> DataFrame:
    """All 68 declared tests: one row per test with model, test, column, severity, the
    number of failing rows or values, and status ('pass', 'warn' or 'fail')."""
    g, m = staged_games, staged_moves
    parts: list[DataFrame] = []

    # stg__chess_games: 10 tests.
    parts.append(_single("stg__chess_games", "unique", "game_id", "error", _count(C.duplicate_keys(g, ["game_id"]))))
    parts.append(
        _row_level_report(
            "stg__chess_games",
            g,
            ["game_id", "event", "result", "opening", "tournament"],
            _accepted_rules("stg__chess_games", ACCEPTED_GAMES, "warn"),
        )
    )
    parts.append(
        _single(
            "stg__chess_games", "tableau_row_limit", None, "error",
            g.agg((F.count(F.lit(1)) > row_limit).cast("int").alias("failures")),
        )
    )

    # stg__chess_moves: 30 tests.
    parts.append(_single("stg__chess_moves", "unique", "move_id", "error", _count(C.duplicate_keys(m, ["move_id"]))))
    parts.append(
        _row_level_report(
            "stg__chess_moves",
            m,
            list(S.MOVE_COLUMNS),
            _accepted_rules("stg__chess_moves", ACCEPTED_MOVES, "error") + chess_rules(),
        )
    )
    parts.append(
        _single(
            "stg__chess_moves", "relationships", "game_id", "error",
            _count(C.orphan_keys(m, "game_id", g, "game_id")),
        )
    )
    parts.append(
        _single(
            "stg__chess_moves", "tableau_row_limit", None, "error",
            m.agg((F.count(F.lit(1)) > row_limit).cast("int").alias("failures")),
        )
    )
    per_game = m.groupBy("game_id").agg(
        F.count_if(F.coalesce(F.col("capture"), F.lit(False))).alias("captures"),
        F.count_if(F.coalesce(F.col("castling") != 0, F.lit(False))).alias("castlings"),
        F.count_if(F.coalesce(F.col("pawn_promotion") != 0, F.lit(False))).alias("promotions"),
        F.count_if(F.coalesce(F.col("position") == S.POSITION_MATE, F.lit(False))).alias("mates"),
    )
    limits = per_game.agg(
        F.count_if(F.col("captures") > CAPTURE_LIMIT_TOTAL).alias("capture_limit_total"),
        F.count_if(F.col("castlings") > CASTLING_LIMIT).alias("castling_limit_total"),
        F.count_if(F.col("promotions") > PROMOTION_LIMIT).alias("pawn_promotion_limit_total"),
        F.count_if(F.col("mates") > MATE_LIMIT).alias("one_checkmate_per_game"),
    )
    # One row with four counts becomes four report rows, so the moves are aggregated once for all.
    reports = [
        F.struct(
            F.lit("stg__chess_moves").alias("model"),
            F.lit(name).alias("test"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit("error").alias("severity"),
            F.col(name).cast("bigint").alias("failures"),
        )
        for name in limits.columns
    ]
    parts.append(limits.select(F.inline(F.array(*reports))))
    parts.append(
        _single(
            "stg__chess_moves", "capture_limit_per_player", "player", "error",
            _count(check_capture_limit_per_player(m)),
        )
    )
    parts.append(
        _single("stg__chess_moves", "checkmate_is_last_move", None, "error", _count(check_checkmate_is_last(m)))
    )

    # stg__mirror_castling: 12 tests.
    mc = mirror_castling
    parts.append(_single("stg__mirror_castling", "unique", "game_id", "error", _count(C.duplicate_keys(mc, ["game_id"]))))
    parts.append(
        _row_level_report(
            "stg__mirror_castling",
            mc,
            ["game_id", "move_num", "player", "castling", "next_move_num", "next_player", "next_castling"],
            [
                ValueRule("accepted_values", c, (1, 2))
                for c in ("player", "castling", "next_player", "next_castling")
            ],
        )
    )

    # stg__win_with_less_captures: 9 tests.
    w = win_with_less_captures
    parts.append(
        _single("stg__win_with_less_captures", "unique", "game_id", "error", _count(C.duplicate_keys(w, ["game_id"])))
    )
    parts.append(
        _row_level_report(
            "stg__win_with_less_captures",
            w,
            ["game_id", "event", "result", "opening", "tournament"],
            _accepted_rules("stg__win_with_less_captures", ACCEPTED_GAMES, "warn"),
        )
    )

    # stg__last_move: 7 tests.
    lm = last_move
    parts.append(_single("stg__last_move", "unique", "game_id", "error", _count(C.duplicate_keys(lm, ["game_id"]))))
    parts.append(
        _row_level_report(
            "stg__last_move",
            lm,
            ["game_id", "game_length", "move", "piece_name"],
            [ValueRule("accepted_values", "piece_name", ACCEPTED_MOVES["piece_name"])],
        )
    )
    parts.append(
        _single(
            "stg__last_move", "equal_rowcount", None, "error",
            check_equal_rowcount(lm, g).select((~F.col("passed")).cast("int").alias("failures")),
        )
    )

    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status).select(*SUITE_COLUMNS)


# SQL statement of the result, used by the tests (DuckDB dialect) of the stand-alone checks.
_STAGED = """
with staged as (
    select move_id, game_id, move_num, player,
        case when move like 'K%' then replace(replace(move, '+', ''), '#', '') else move end as move,
        castling, piece_name, capture, pawn_promotion,
        case when move like 'K%' and (move like '%+' or move like '%#') then 0 else position end as position
    from chess_moves
)
"""

CHECK_UNIQUE_KEYS_SQL = """
select 'chess_games' as table_name, game_id as key_value, count(*) as occurrences
from chess_games where game_id is not null group by game_id having count(*) > 1
union all
select 'chess_moves', move_id, count(*) from chess_moves where move_id is not null group by move_id having count(*) > 1
"""

CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as null_rows, "
    f"count(*) filter (where {c} is null) = 0 as passed from {t}"
    for t, cols in (("chess_games", S.GAME_COLUMNS), ("chess_moves", S.MOVE_COLUMNS))
    for c in cols
)


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v).lower() for v in values)


CHECK_ACCEPTED_VALUES_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as bad_value, count(*) as row_count, "
    f"'{sev}' as severity from {t} where {c} is not null and {c} not in ({_sql_list(vals)}) group by {c}"
    for t, acc, sev in (("chess_games", ACCEPTED_GAMES, "warn"), ("chess_moves", ACCEPTED_MOVES, "error"))
    for c, vals in acc.items()
)

CHECK_CHESS_RULES_SQL = _STAGED + "\nunion all\n".join(
    f"select '{name}' as rule, cast({col} as varchar) as bad_value, count(*) as row_count, '{sev}' as severity "
    f"from staged where coalesce({where}, false) and {col} is not null and {col} not in ({acc}) group by {col}"
    for name, col, acc, where, sev in (
        ("first_move_is_not_black", "player", "1", "move_num = 1", "error"),
        ("castling_made_by_not_a_king", "castling", "0", "piece_name <> 1", "error"),
        ("first_move_by_king_queen_rook_or_bishop", "piece_name", "5, 6", "move_num = 1", "error"),
        ("capture_with_castling", "capture", "false", "castling <> 0", "error"),
        ("pawn_promotion_made_by_not_a_pawn", "pawn_promotion", "0", "piece_name <> 6", "error"),
        ("check_or_mate_made_by_a_king", "position", "0", "piece_name = 1 and castling = 0", "warn"),
    )
)

CHECK_ORPHAN_MOVES_SQL = """
select game_id, count(*) as move_rows from chess_moves m
where game_id is not null and not exists (select 1 from chess_games g where g.game_id = m.game_id)
group by game_id
"""

CHECK_ROW_LIMIT_SQL = """
select 'chess_games' as table_name, count(*) as row_count, 15000000 as row_limit, count(*) <= 15000000 as passed
from chess_games
union all
select 'chess_moves', count(*), 15000000, count(*) <= 15000000 from chess_moves
"""


def _group_limit_sql(keys: str, cond: str, limit: int, name: str) -> str:
    return _STAGED + (
        f"select {keys}, count(*) filter (where coalesce({cond}, false)) as {name} from staged "
        f"group by {keys} having count(*) filter (where coalesce({cond}, false)) > {limit}"
    )


CHECK_CAPTURE_LIMIT_TOTAL_SQL = _group_limit_sql("game_id", "capture", CAPTURE_LIMIT_TOTAL, "captures")
CHECK_CAPTURE_LIMIT_PER_PLAYER_SQL = _group_limit_sql(
    "game_id, player", "capture", CAPTURE_LIMIT_PER_PLAYER, "captures"
)
CHECK_CASTLING_LIMIT_SQL = _group_limit_sql("game_id", "castling <> 0", CASTLING_LIMIT, "castlings")
CHECK_PROMOTION_LIMIT_SQL = _group_limit_sql("game_id", "pawn_promotion <> 0", PROMOTION_LIMIT, "promotions")
CHECK_ONE_CHECKMATE_SQL = _group_limit_sql("game_id", "position = 2", MATE_LIMIT, "mates")

CHECK_CHECKMATE_IS_LAST_SQL = _STAGED + """
select game_id, cast(last_move as smallint) as last_move, cast(last_position_move as smallint) as last_position_move,
    cast(last_hashtag_move as smallint) as last_hashtag_move
from (
    select game_id, max(move_num) as last_move,
        min(move_num) filter (where position = 2) as last_position_move,
        min(move_num) filter (where move like '%#') as last_hashtag_move
    from staged group by game_id
)
where (last_position_move is not null and last_position_move <> last_move)
   or (last_hashtag_move is not null and last_hashtag_move <> last_move)
"""
