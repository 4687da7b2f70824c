"""Deliveries of an export on hand-written rows. All games are made up."""

from rows import golden_raw

from plyframe import schemas as S
from plyframe.operators.filters import LoadRules
from plyframe.plans import deliveries

RULES = LoadRules(min_opening_count=1)


def test_an_empty_warehouse_starts_at_zero(spark, tmp_path):
    games, moves = spark.createDataFrame([], S.CHESS_GAMES), spark.createDataFrame([], S.CHESS_MOVES)
    got = deliveries.append_export(games, moves, golden_raw(spark), str(tmp_path), RULES).collect()
    assert sorted(r.game_id for r in got) == list(range(len(got))) and all(r.is_new for r in got)
