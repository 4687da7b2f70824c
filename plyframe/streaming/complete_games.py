"""Games whose row and plies land as two streams, released once all of a game is there.

Either stream may run ahead of the other, by any time. A streaming join matches each game with its ply
numbers as they come and appends the matches to a table; what waits for its other half is kept on disk
for good. A game is complete when its ply numbers run from 1 without a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plyframe import schemas as S
from plyframe.streaming.landing import STATE_ON_DISK, StreamTarget

MATCHES = T.StructType([*S.CHESS_GAMES.fields, T.StructField("move_num", T.ShortType())])


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a warehouse table landing as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_matches(games: DataFrame, moves: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append every pair of a distinct game and one of its distinct ply numbers, once, to the output."""
    games.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
    plies = moves.select("game_id", "move_num").dropDuplicates()
    pairs = games.select(*S.GAME_COLUMNS).dropDuplicates().join(plies, "game_id").select(*MATCHES.names)
    writer = pairs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", target.checkpoint)
    return writer.trigger(availableNow=True).start(target.output)


def complete_games(matches: DataFrame) -> DataFrame:
    """The games of ``matches`` with all their plies, and how many these are."""
    counted = matches.groupBy(*S.GAME_COLUMNS).agg(
        F.count("*").alias("found"), F.min("move_num").alias("first"), F.max("move_num").cast("int").alias("plies")
    )
    return counted.where("first = 1 and found = plies").select(*S.GAME_COLUMNS, "plies")


# SQL statement of the result, used by the tests (DuckDB dialect).
STREAM_COMPLETE_GAMES_SQL = """
with plies as (
    select game_id, max(move_num) as plies from chess_moves group by game_id
    having min(move_num) = 1 and count(distinct move_num) = max(move_num)
)
select distinct game_id, event, result, utcdate, opening, termination, tournament, cast(plies as integer) as plies
from chess_games join plies using (game_id)
"""
