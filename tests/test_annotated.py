"""Annotated games, openings and the raw export, on hand-written rows. All games are made up."""

import datetime as dt
import math
from decimal import Decimal
from rows import raw_row
from plyframe import schemas as S
from plyframe.plans import annotated, openings

T0 = dt.datetime(2021, 3, 2, 10, 0, 0)


def records(spark, rows):
    return spark.createDataFrame(rows, S.GAME_RECORDS)


def test_plies_with_evaluations(spark):
    an = (
        "1. e4 { [%eval 0.25] } 1... e5 { [%eval -0.5] [%clk 0:01] } 2. {no score} Nf3 { 1-0 3. x [%eval #-3] } 2... Nc6 "
        "3. Bb5 {[%clk 1]} {[%eval 1]} 3... a6 {[%eval ?]} 4. Qh5 { [%eval 2.0"
    )
    row = raw_row(" Blitz ", "1-0", "2021.03.01", "Open Game", "Normal", an, line=2, file="a.csv", ingested=T0)
    plies = annotated.annotated_plies(records(spark, [row, row])).orderBy("move_num").collect()
    assert [(r.move, r.eval, r.mate_in) for r in plies] == [
        ("e4", 0.25, None),
        ("e5", -0.5, None),
        ("Nf3", None, -3),
        ("Nc6", None, None),
        ("Bb5", 1.0, None),
        ("a6", None, None),
        ("Qh5", None, None),
    ]
    assert [r.player for r in plies[:3]] == [1, 2, 1] and plies[4].piece_name == S.BISHOP


def test_loss_counts_moves_between_two_scores(spark):
    rows = [("f", 1, n, 2 - n % 2, e, r) for n, e, r in [(1, 0.5, 1510), (2, 1.5, 1620), (3, 1.0, 1510), (4, None, 1620), (5, 3.0, 1510), (6, 2.0, None)]]
    plies = spark.createDataFrame(rows, "source_file string, source_line long, move_num int, player int, eval double, rating int")
    got = {r.bucket: (r.moves, r.avg_loss) for r in annotated.evaluation_loss_by_rating(plies).collect()}
    assert got == {1600: (1, 1.0), 1500: (1, 0.5)}


def annotated_games(spark):
    """Made-up annotated games with mates, gaps, a missing account and an unmapped event."""
    scores = {
        2: ["0.3", "2.30", "1.30", "0.31", "#3", "#2", "#-1", None, "5", "4.0", "5.0"],
        3: ["1", "1.99", "#0", "-3", "#-4", "-8.5", "0.1", "-0.9"],
        4: ["0.1", "0.2", "1.3"],
    }
    rows = []
    for line, values in scores.items():
        an = " ".join(f"{n // 2 + 1}{'. ' if n % 2 == 0 else '... '}Nf{n} " + (f"{{ [%eval {v}] }}" if v else "{ }") for n, v in enumerate(values))
        an = an.replace("... N", ". N")
        more = {"white": None if line == 3 else "w", "black": "b", "white_elo": 1480 + 10 * line, "black_elo": 1710}
        event = " Blitz " if line != 4 else "Unlisted"
        rows.append(raw_row(event, "1-0", "2021.03.01", "Open Game", "Normal", an, line=line, file="a.csv", ingested=T0, **more))
    return records(spark, [*rows, rows[0]]), scores


def test_time_trouble_equals_a_count_in_exact_decimals(spark):
    raw, scores = annotated_games(spark)
    want = {}
    for line, values in scores.items():
        for n in range(1, len(values)):
            before, after = values[n - 1], values[n]
            if None in (before, after) or "#0" in (before, after):
                continue
            # A mate is a number beyond all others; two mates of one side are equal.
            old, new = (Decimal(v) if v[0] != "#" else Decimal(10**6) * (-1 if "-" in v else 1) for v in (before, after))
            cell = want.setdefault(("Blitz" if line != 4 else None, 10 * n // len(values)), [0, 0])
            cell[0] += 1
            cell[1] += (old - new) * (1 if n % 2 == 0 else -1) >= 1
    got = {(r.event, r.tenth): r for r in annotated.time_trouble(annotated.annotated_plies(raw)).collect()}
    assert {k: [r.moves, r.mistakes] for k, r in got.items()} == want
    assert all(r.mistake_share == r.mistakes / r.moves for r in got.values()) and sum(r.mistakes for r in got.values()) > 3


def test_accuracy_holds_each_move_to_its_own_bucket(spark):
    raw, scores = annotated_games(spark)
    losses = []
    for line, values in scores.items():
        for n in range(1, len(values)):
            if all(v and "#" not in v for v in values[n - 1 : n + 1]):
                against = (float(values[n - 1]) - float(values[n])) * (1 if n % 2 == 0 else -1)
                white = n % 2 == 0
                account = (None if line == 3 else "w") if white else "b"
                losses.append((account, (1480 + 10 * line) // 100 if white else 17, max(against, 0.0)))
    usual = {b: [loss for _, other, loss in losses if other == b] for _, b, _ in losses}
    got = {r.player: r for r in annotated.player_accuracy(annotated.annotated_plies(raw)).collect()}
    assert set(got) == {"w", "b"}
    for name, row in got.items():
        own = [(b, loss) for account, b, loss in losses if account == name]
        assert row.moves == len(own) and math.isclose(row.avg_loss, sum(loss for _, loss in own) / len(own))
        assert math.isclose(row.expected_loss, sum(sum(usual[b]) / len(usual[b]) for b, _ in own) / len(own))


def game(line, moves, when="10:00:00", result="1-0", opening="Open Game"):
    row = raw_row(" Blitz ", result, "2021.03.01", opening, "Normal", moves, line=line, file="a.csv", ingested=T0)
    return row | {"UTCTime": when}


def test_transitions_and_novelties(spark):
    rows = [
        game(2, "a b c d e f g"),
        game(3, "a b c d e f g h", "11:00:00", "0-1"),
        game(4, "a x c d e f h", "12:00:00"),
        game(5, "a b c", "13:00:00"),
        game(6, "a b z", "09:00:00", "1/2-1/2", None),
        game(7, "q", "??"),
    ]
    lines = records(spark, rows)
    assert [tuple(r) for r in openings.opening_transitions(lines).collect()] == [("Open Game", 3, "g", 2, 1, 1, 0)]
    new = {r.first_source_line: (r.novelty_ply, r.novelty_move) for r in openings.opening_novelties(lines).collect()}
    assert new == {6: (1, "a"), 2: (3, "c"), 3: (8, "h"), 4: (2, "x"), 5: (None, None)}


def test_novelties_far_into_games(spark):
    shared = " ".join(f"m{i}" for i in range(30))
    rows = [game(i, f"{shared} {last}".strip(), f"1{i}:00:00") for i, last in enumerate(["a b", "a c", "", "d"])]
    new = {r.first_source_line: (r.novelty_ply, r.novelty_move) for r in openings.opening_novelties(records(spark, rows)).collect()}
    assert new == {0: (1, "m0"), 1: (32, "c"), 2: (None, None), 3: (31, "d")}
