"""Ratings over time: days on which an account's level changed for good."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT_COST = 10_000.0
# Costs that are closer than this are equal.
TIE = 1e-3


def best_runs(values: np.ndarray, run_cost: float = SHIFT_COST) -> list[int]:
    """Where the runs begin that divide ``values`` at the least cost: the squared distances from the
    runs' means plus ``run_cost`` for each run. Among equal costs the fewest runs win, then the
    earliest second run, third run and so on."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    # From the back: the least cost of dividing what begins at i, its number of runs and its second run.
    cost, runs, second = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + run_cost + cost[ends]
        equal = ends[total < total.min() + TIE]
        second[i] = equal[runs[equal].argmin()]  # the first of the fewest
        cost[i], runs[i] = total[second[i] - i - 1], runs[second[i]] + 1
    starts = [0]
    while second[starts[-1]] < n:
        starts.append(int(second[starts[-1]]))
    return starts


def rating_level_shifts(games: DataFrame, run_cost: float = SHIFT_COST) -> DataFrame:
    """(player, day, level_before, level_after): the first day of every level but an account's first.

    ``games`` has one row a game (see ``players.used_games``). An account's ratings of a day are averaged
    by Spark, so what a task divides is at most one value a day. Accounts whose values lie too close
    together for a second level to pay go no further than that.
    """
    sides = F.array(*[F.struct(F.col(s).alias("player"), F.col(f"{s}_elo").alias("elo")) for s in ("white", "black")])
    days = games.select("day", F.explode(sides).alias("r")).where("r.elo is not null").groupBy("r.player", "day").agg(F.avg("r.elo").alias("value"))
    series = days.groupBy("player").agg(
        F.sort_array(F.collect_list(F.struct("day", "value"))).alias("series"), (F.var_pop("value") * F.count("*")).alias("spread")
    )

    def divide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for player, entries in zip(batch.column("player").to_pylist(), batch.column("series")):
                dates, values = entries.values.field("day"), entries.values.field("value").to_numpy()
                starts = best_runs(values, run_cost)
                levels = [values[a:b].mean() for a, b in zip(starts, [*starts[1:], len(values)])]
                found.extend((player, dates[a].as_py(), *pair) for a, *pair in zip(starts[1:], levels, levels[1:]))
            kinds = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["player", "day", "level_before", "level_after"])

    worth_it = series.where(F.col("spread") > run_cost - 1).select("player", "series")
    return worth_it.mapInArrow(divide, "player string, day date, level_before double, level_after double")
