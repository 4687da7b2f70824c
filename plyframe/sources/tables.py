"""Reading the input tables and materialising intermediate results."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plyframe.session import run_folder

# Folders of the intermediate results that this process has written and not yet removed.
_folders: set[str] = set()
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint root and read it back.

    This cuts the lineage: later branches read the written files instead of recomputing
    the plan, and the files survive the loss of any executor.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders.add(path)
    _written[out] = path
    return out


def _place(spark: SparkSession, path: str):
    """A path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def release(df: DataFrame) -> None:
    """Remove the files behind a result of ``materialize`` that no plan will read again."""
    path = _written.pop(df)
    place, files = _place(df.sparkSession, path)
    files.delete(place, True)
    _folders.discard(path)


def release_all(spark: SparkSession) -> None:
    """Remove every intermediate result that this process still keeps, once no result that was made
    from them is read any more."""
    while _folders:
        place, files = _place(spark, _folders.pop())
        files.delete(place, True)


def replace_files(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    place, files = _place(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(place) else spark.createDataFrame([], schema)
