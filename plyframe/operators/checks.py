"""Data-quality checks. Each returns the violating rows (or values) as a DataFrame; an
empty result passes.

All checks are aggregates or anti-joins: counts are combined map-side before any
shuffle, so a hot key never arrives whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    """Values as text: integers in decimal, booleans 'true'/'false'."""
    return c.cast("string")


def duplicate_keys(df: DataFrame, key: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Non-NULL key values occurring in more than one row (copies included)."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_counts(df: DataFrame, table_name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows, passed), zero counts included.

    One aggregate over the table computes every column's count; the row is then unrolled.
    """
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(cols)]
    )
    return agg.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("bigint"),
        (F.col("null_rows") == 0).alias("passed"),
    )


@dataclass(frozen=True)
class ValueRule:
    """Values of ``column`` must lie in ``accepted`` on rows where ``where`` holds
    (NULL ``where``: the rule does not apply). NULL values pass."""

    name: str
    column: str
    accepted: tuple
    where: Column | None = None
    severity: str = "error"

    def violation(self) -> Column:
        c = F.col(self.column)
        bad = c.isNotNull() & ~c.isin(*self.accepted)
        if self.where is not None:
            bad = F.coalesce(self.where, F.lit(False)) & bad
        return F.when(bad, F.struct(F.lit(self.name).alias("rule"), as_text(c).alias("bad_value")))


def value_rule_violations(df: DataFrame, rules: Sequence[ValueRule]) -> DataFrame:
    """One row per (rule, bad_value) with its row count, for all rules in one scan.

    Each row yields the (rule, value) pairs it breaks; only those are exploded and counted.
    """
    tokens = F.filter(F.array(*[r.violation() for r in rules]), lambda x: x.isNotNull())
    severity = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.severity))])
    return (
        df.select(F.explode(tokens).alias("v"))
        .groupBy(F.col("v.rule").alias("rule"), F.col("v.bad_value").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("severity", severity[F.col("rule")])
    )


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the child rows holding them."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias(count_name))
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return counts.join(parents, fk, "left_anti")


def row_limit(df: DataFrame, table_name: str, limit: int) -> DataFrame:
    """(table_name, row_count, row_limit, passed): at most ``limit`` rows pass."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(limit).cast("bigint").alias("row_limit"),
        (F.col("row_count") <= limit).alias("passed"),
    )


def group_limit(
    df: DataFrame, group_cols: Sequence[str], condition: Column, limit: int, count_name: str
) -> DataFrame:
    """Groups with more than ``limit`` rows meeting ``condition`` (NULL never meets it)."""
    return (
        df.where(condition)
        .groupBy(*group_cols)
        .agg(F.count("*").alias(count_name))
        .where(F.col(count_name) > limit)
    )


def equal_rowcount(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """One row comparing two relations' row counts (both counted in a single aggregate)."""
    sides = left.select(F.lit(1).alias("_side")).unionByName(right.select(F.lit(2).alias("_side")))
    return sides.agg(
        F.count_if(F.col("_side") == 1).alias(left_name),
        F.count_if(F.col("_side") == 2).alias(right_name),
    ).select(left_name, right_name, (F.col(left_name) == F.col(right_name)).alias("passed"))
