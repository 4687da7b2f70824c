"""Sessionisation: runs of a key's events where successive events are at most ``gap``
apart.

A window over all of one key's events would put a very active key in one task.
Instead events are first sessionised within (key, time bucket); only each bucket's first
and last session can continue across a bucket edge, so just those (at most two per key
and bucket) are stitched together in a second, much smaller window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """(key, session_start, session_end, events) for each session of each key."""
    e = events.select(F.col(key).alias("k"), F.col(ts).alias("t")).withColumn(
        "b", F.floor(F.unix_seconds("t") / bucket_seconds)
    )
    w = Window.partitionBy("k", "b").orderBy("t")
    starts = (F.unix_seconds("t") - F.unix_seconds(F.lag("t").over(w))) > gap_seconds
    local = (
        e.withColumn("_new", F.coalesce(starts, F.lit(True)).cast("int"))
        .withColumn("sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("k", "b", "sid")
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    per_bucket = Window.partitionBy("k", "b")
    local = local.withColumn("_edge", (F.col("sid") == 1) | (F.col("sid") == F.max("sid").over(per_bucket)))

    inner = local.where(~F.col("_edge")).select("k", "first", "last", "n")
    edges = local.where(F.col("_edge"))
    w2 = Window.partitionBy("k").orderBy("first")
    joins_prev = (F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(w2))) <= gap_seconds
    stitched = (
        edges.withColumn("_new", (~F.coalesce(joins_prev, F.lit(False))).cast("int"))
        .withColumn("gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("k", "gid")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
        .select("k", "first", "last", "n")
    )
    return inner.unionByName(stitched).select(
        F.col("k").alias(key),
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
        F.col("n").cast("bigint").alias("events"),
    )
