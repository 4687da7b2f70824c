"""Joins against a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.sources.tables import materialize

# Largest small side, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000

# Rows that a task of repeated rounds takes at least, if all cores are busy anyway.
ROUND_ROWS = 1 << 19


def small_side(small: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, purpose: str = "small-side") -> DataFrame:
    """``small`` written once and counted, with a broadcast hint if it has few enough rows."""
    small = materialize(small, purpose)
    return F.broadcast(small) if small.count() <= max_broadcast_rows else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    purpose: str = "small-side",
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    Up to ``max_broadcast_rows`` it is broadcast, so the big side is never shuffled by the
    join key (hot keys cannot pile up in one task). Beyond the bound it is an ordinary
    shuffle join, where adaptive execution splits skewed partitions.
    """
    return big.join(small_side(small, max_broadcast_rows, purpose), on, how)


def kept_by(links: DataFrame, key: str) -> DataFrame:
    """``links`` kept by the executors, dealt by ``key``: rounds that join them by it move only the other side.

    Such joins ask for a merge. A side that is broadcast passes through the driver, again in every round.
    """
    return links.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).persist()


@contextmanager
def round_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, shuffles over ``rows`` rows have no more partitions than these and the cores need.

    Every task reports to the driver, whatever it has done. Rounds repeat that so often that partitions
    meant for a whole table's texts would cost more than the work on accounts.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(spark.sparkContext.defaultParallelism, rows // ROUND_ROWS + 1))))
    try:
        yield
    finally:
        spark.conf.set(name, before)
