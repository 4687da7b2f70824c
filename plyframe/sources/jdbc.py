"""Relational databases through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int = 8,
) -> None:
    """Replace ``table`` with ``df``, inserting in batches of ``batch_size`` rows.

    At most ``max_connections`` tasks write at once, so a large DataFrame does not open
    one connection per Spark partition against the database. The rows are shuffled to
    these tasks, so the work before them keeps its own parallelism.
    """
    (
        df.repartition(max_connections)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "false")
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
