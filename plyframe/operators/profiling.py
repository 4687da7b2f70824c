"""Profiles returned as DataFrames: length summaries, frequency tables, column profiles
and ordered previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def length_summary(df: DataFrame, text: Column) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max of ``length(text)`` over
    non-NULL values.

    ``percentile`` is exact with linear interpolation at position p*(n-1); it keeps one
    counter per distinct length, so its state is bounded by the longest text, not by n.
    """
    n = F.length(text)
    q = F.percentile(n, [0.25, 0.5, 0.75])
    return (
        df.where(text.isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(n).alias("mean"),
            F.stddev_samp(n).alias("std"),
            F.min(n).alias("min_len"),
            q.alias("_q"),
            F.max(n).alias("max_len"),
        )
        .select(
            "n",
            "mean",
            "std",
            F.col("min_len").cast("int"),
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            F.col("max_len").cast("int"),
        )
    )


def frequency(df: DataFrame, column: str, out: str, count_name: str) -> DataFrame:
    """Frequency table of a column without NULL (order is for the caller to add)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(out))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, SQL type, NULL count and total row count, all
    from a single aggregate over the table."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.col("_rows"), F.inline(rows)).select(
        F.col("ordinal").cast("int"),
        "column_name",
        "data_type",
        F.col("null_count").cast("bigint"),
        F.col("_rows").cast("bigint").alias("row_count"),
    )


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-task top-n, not a full sort."""
    return df.orderBy(*order).limit(n)
