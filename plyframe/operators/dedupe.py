"""Repairing tables that received appended reruns.

Exact copies collapse to one row; a key that still carries two or more different rows
is ambiguous, so all of its rows go to quarantine instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.operators.joins import join_small


def conflicting_keys(distinct_rows: DataFrame, key: list[str]) -> DataFrame:
    """Non-NULL key values carried by more than one distinct row."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return distinct_rows.where(cond).groupBy(*key).count().where(F.col("count") > 1).select(*key)


def split_conflicts(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): distinct rows whose key has exactly one distinct row, and the
    distinct rows of every key that has several.

    ``distinct`` is a partial-then-final aggregate, so heavily repeated rows are combined
    before they are shuffled. The conflicting keys are expected to be few; they are
    joined back behind a size check.
    """
    distinct_rows = df.distinct()
    bad = conflicting_keys(distinct_rows, key).withColumn("_conflict", F.lit(True))
    flagged = join_small(distinct_rows, bad, key, "left", purpose="conflicting-keys")
    kept = flagged.where(F.col("_conflict").isNull()).select(*df.columns)
    quarantined = flagged.where(F.col("_conflict")).select(*df.columns)
    return kept, quarantined
