"""Structured Streaming jobs over the landing area of raw game records.

Every job reads the landed Parquet files as a stream, drops exact copies of a landed
line, and writes through a checkpoint, so a stop and restart neither loses nor repeats
lines. Files may arrive in any order: no line is ever too late, so the landing keys seen so
far are kept for good (a few bytes a line, in a state store on disk).

Append jobs write to a file sink (exactly-once through its commit log). Jobs that keep an
updated result use complete-mode aggregates whose state is small (one counter per
opening, per file and rule, or per hour and class) and replace their result table on
each micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plyframe import schemas as S
from plyframe.functions import games as G
from plyframe.functions import notation as N
from plyframe.operators import filters, sessions
from plyframe.operators.filters import LoadRules
from plyframe.plans.publish import game_key
from plyframe.sources.tables import materialize, read_stored, release

LANDING_KEY = ["source_file", "source_line"]
# The keys of all landed lines are remembered, so they lie in RocksDB and not in executor memory.
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job writes: its output folder and its checkpoint folder."""

    output: str
    checkpoint: str

    @staticmethod
    def under(root: str) -> "StreamTarget":
        return StreamTarget(f"{root}/output", f"{root}/checkpoint")


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw game records landing as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(S.GAME_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def unique_lines(stream: DataFrame) -> DataFrame:
    """Each landed line once, however late it or a copy of it arrives."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
    return stream.dropDuplicates(LANDING_KEY)


def kept_lines(stream: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Lines passing the row-local load rules 1, 2, 3 and 5."""
    return unique_lines(stream).where(filters.first_failed_row_rule(rules).isNull())


def games_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        "source_file",
        "source_line",
        G.event_class("Event").alias("event"),
        F.col("Result").alias("result"),
        G.parse_date("UTCDate").alias("utcdate"),
        F.col("Opening").alias("opening"),
        F.col("Termination").alias("termination"),
        G.tournament("Event").alias("tournament"),
        "ingested_at",
    )


def moves_rows(lines: DataFrame) -> DataFrame:
    exploded = lines.select("source_file", "source_line", F.posexplode(N.tokens("AN")).alias("_pos", "move"))
    return exploded.select(
        "source_file",
        "source_line",
        (F.col("_pos") + 1).cast("smallint").alias("move_num"),
        F.when(F.col("_pos") % 2 == 0, F.lit(S.WHITE)).otherwise(F.lit(S.BLACK)).cast("tinyint").alias("player"),
        "move",
        *N.move_features("move"),
    )


def _append(df: DataFrame, target: StreamTarget, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", target.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target.output)


def _replace_each_batch(df: DataFrame, target: StreamTarget, available_now: bool = True) -> StreamingQuery:
    """Complete-mode aggregate whose whole result replaces the output table every batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target.output)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", target.checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_load_games(stream: DataFrame, target: StreamTarget, rules: LoadRules = LoadRules(), **kw) -> StreamingQuery:
    """Append one games row per kept landed line."""
    return _append(games_rows(kept_lines(stream, rules)), target, **kw)


def start_load_moves(stream: DataFrame, target: StreamTarget, rules: LoadRules = LoadRules(), **kw) -> StreamingQuery:
    """Append the classified plies of each kept landed line."""
    return _append(moves_rows(kept_lines(stream, rules)), target, **kw)


def rejected_lines(stream: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Each landed line failing a row-local rule, with the first rule it fails."""
    tagged = unique_lines(stream).withColumn("rule", filters.first_failed_row_rule(rules))
    return tagged.where(F.col("rule").isNotNull())


def start_quarantine(stream: DataFrame, target: StreamTarget, rules: LoadRules = LoadRules(), **kw) -> StreamingQuery:
    return _append(rejected_lines(stream, rules), target, **kw)


def start_reject_counts(stream: DataFrame, target: StreamTarget, rules: LoadRules = LoadRules(), **kw) -> StreamingQuery:
    counts = rejected_lines(stream, rules).groupBy("source_file", "rule").agg(F.count(F.lit(1)).alias("rejected"))
    return _replace_each_batch(counts, target, **kw)


def start_opening_counts(stream: DataFrame, target: StreamTarget, **kw) -> StreamingQuery:
    counts = (
        unique_lines(stream)
        .where(F.col("Opening").isNotNull())
        .groupBy(F.col("Opening").alias("opening"))
        .agg(F.count(F.lit(1)).alias("games"))
    )
    return _replace_each_batch(counts, target, **kw)


def start_games_per_hour(stream: DataFrame, target: StreamTarget, allowance_hours: int = 6, **kw) -> StreamingQuery:
    """Games per speed class in tumbling event-time hours; a line counts only if it landed
    at most ``allowance_hours`` after its hour ended, a rule of the line itself, so the
    result does not depend on how lines fall into micro-batches."""
    timed = unique_lines(stream).withColumn("_t", G.event_time("UTCDate", "UTCTime")).where(F.col("_t").isNotNull())
    windowed = timed.withColumn("_w", F.window("_t", "1 hour")).where(
        F.col("ingested_at") <= F.col("_w.end") + F.expr(f"INTERVAL {int(allowance_hours)} HOURS")
    )
    counts = windowed.groupBy(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        G.event_class("Event").alias("event"),
    ).agg(F.count(F.lit(1)).alias("games"))
    return _replace_each_batch(counts, target, **kw)


PLAYER_STARTS = T.StructType(
    [
        T.StructField("game_key", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("day", T.StringType()),
    ]
)


def start_player_starts(stream: DataFrame, target: StreamTarget, available_now: bool = True) -> StreamingQuery:
    """Keep the table of (game, player, start) for every distinct game, however late it lands.

    The table is partitioned by the day of play. A micro-batch reads only the days that its own
    games fall on, keeps games that are not stored there yet and appends them in one write; a
    re-run of a batch after a failure finds its games stored and appends nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("_t", G.event_time("UTCDate", "UTCTime")).where(F.col("_t").isNotNull())
        sides = F.inline(F.array(*[F.struct(F.col(c).alias("player"), F.col("_t").alias("start")) for c in ("White", "Black")]))
        rows = (
            timed.select(game_key().alias("game_key"), "White", "Black", "_t", F.translate("UTCDate", ".", "-").alias("day"))
            .dropDuplicates(["game_key"])
            .select("game_key", "day", sides)
            .where(F.col("player").isNotNull())
        )
        rows = materialize(rows, "player-starts")
        days = [row.day for row in rows.select("day").distinct().collect()]
        stored = read_stored(batch.sparkSession, target.output, PLAYER_STARTS).where(F.col("day").isin(days))
        new = rows.join(stored.select("day", "game_key"), ["day", "game_key"], "left_anti")
        new.select(*PLAYER_STARTS.names).write.mode("append").partitionBy("day").parquet(target.output)
        release(rows)

    writer = stream.writeStream.option("checkpointLocation", target.checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def player_sessions(starts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per account from the stored game starts."""
    s = sessions.sessionize(starts, "player", "start", gap_minutes * 60)
    return s.withColumnRenamed("events", "games")


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything landed so far."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# SQL statement of the result, used by the tests (DuckDB dialect) of the final tables of the streaming jobs.
_KEPT_LINES = """
with lines as (
    select * from (
        select *, row_number() over (partition by source_file, source_line order by ingested_at) as copy_no
        from game_records
    ) where copy_no = 1
), tagged as (
    select *,
        case
            when coalesce(Result in ('*'), false)
              or coalesce(Termination in ('Abandoned', 'Rules infraction'), false) then 'ambiguous_results'
            when not coalesce(length(AN) > 50, false) then 'short_games'
            when coalesce(contains(AN, '[%eval'), false) then 'eval_annotations'
            when not coalesce(length(AN) <= 540, false) then 'long_games'
        end as rule
    from lines
), kept as (select * from tagged where rule is null)
"""


def _sql():
    from plyframe.plans.load_job import EVENT_CLASS_CASE_SQL

    games = _KEPT_LINES + f"""
    select source_file, source_line, {EVENT_CLASS_CASE_SQL} as event, Result as result,
        cast(try_strptime(UTCDate, '%Y.%m.%d') as date) as utcdate, Opening as opening,
        Termination as termination, contains(Event, 'tournament') as tournament, ingested_at
    from kept
    """
    moves = _KEPT_LINES + r"""
    , toks as (
        select source_file, source_line,
            string_split(regexp_replace(AN, '[0-9]+\. | 1-0| 0-1| 1/2-1/2| \*', '', 'g'), ' ') as t
        from kept
    ), plies as (
        select source_file, source_line, unnest(t) as move, unnest(range(1, len(t) + 1)) as move_num from toks
    )
    select source_file, source_line, cast(move_num as smallint) as move_num,
        cast(case when move_num % 2 = 1 then 1 else 2 end as tinyint) as player, move,
        cast(case when move in ('O-O', 'O-O+', 'O-O#') then 1
                  when move in ('O-O-O', 'O-O-O+', 'O-O-O#') then 2 else 0 end as tinyint) as castling,
        cast(case when starts_with(move, 'O-O') then 1 when starts_with(move, 'K') then 1
                  when starts_with(move, 'Q') then 2 when starts_with(move, 'R') then 3
                  when starts_with(move, 'B') then 4 when starts_with(move, 'N') then 5 else 6 end as tinyint)
            as piece_name,
        contains(move, 'x') as capture,
        cast(case when contains(move, '=Q') then 2 when contains(move, '=R') then 3
                  when contains(move, '=B') then 4 when contains(move, '=N') then 5 else 0 end as tinyint)
            as pawn_promotion,
        cast(case when ends_with(move, '+') then 1 when ends_with(move, '#') then 2 else 0 end as tinyint)
            as position
    from plies
    """
    rejects = _KEPT_LINES + """
    select source_file, rule, count(*) as rejected from tagged where rule is not null group by source_file, rule
    """
    openings = _KEPT_LINES + """
    select Opening as opening, count(*) as games from lines where Opening is not null group by Opening
    """
    hourly = _KEPT_LINES + f"""
    , timed as (
        select *, try_strptime(UTCDate || ' ' || UTCTime, '%Y.%m.%d %H:%M:%S') as t from lines
    )
    select date_trunc('hour', t) as window_start, date_trunc('hour', t) + interval 1 hour as window_end,
        {EVENT_CLASS_CASE_SQL} as event, count(*) as games
    from timed
    where t is not null and ingested_at <= date_trunc('hour', t) + interval 7 hour
    group by 1, 2, 3
    """
    content = ", ".join(S.GAME_CONTENT_COLUMNS)
    sessions_sql = f"""
    with g as (
        select distinct {content}, try_strptime(UTCDate || ' ' || UTCTime, '%Y.%m.%d %H:%M:%S') as t
        from game_records
    ), s as (
        select White as player, t from g where t is not null and White is not null
        union all
        select Black as player, t from g where t is not null and Black is not null
    ), marked as (
        select player, t,
            case when lag(t) over (partition by player order by t) is null
                   or t - lag(t) over (partition by player order by t) > interval 30 minute then 1 else 0 end
                as new_session
        from s
    ), numbered as (
        select player, t, sum(new_session) over (partition by player order by t rows unbounded preceding) as sid
        from marked
    )
    select player, min(t) as session_start, max(t) as session_end, count(*) as games
    from numbered group by player, sid
    """
    return games, moves, rejects, openings, hourly, sessions_sql


(
    STREAM_LOAD_GAMES_SQL,
    STREAM_LOAD_MOVES_SQL,
    STREAM_REJECTS_SQL,
    STREAM_OPENING_COUNTS_SQL,
    STREAM_GAMES_PER_HOUR_SQL,
    STREAM_PLAYER_SESSIONS_SQL,
) = _sql()
