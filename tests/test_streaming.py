"""Streaming jobs give the same tables whatever the micro-batch boundaries, and a
restart from the checkpoint neither loses nor repeats lines."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plyframe import jobs
from plyframe.sources.tables import read_table
from plyframe.streaming import landing


@pytest.fixture(scope="module", params=["mixed", "newest first"])
def landed_files(spark, sf001, request):
    """The small raw table cut into four landing files, copies included: with lines of all days
    in every file, or with the newest days in the first."""
    root = tempfile.mkdtemp(prefix="landing-")
    raw = read_table(spark, sf001, "game_records")
    if request.param == "mixed":
        cut = raw.withColumn("file", F.floor(F.rand(7) * 4))
    else:
        cut = raw.withColumn("file", F.expr("ntile(4) over (order by ingested_at desc)") - 1)
    cut = cut.persist()
    for i in range(4):
        cut.where(F.col("file") == i).drop("file").coalesce(1).write.parquet(f"{root}/batch{i}")
    return root, raw


def _run(spark, starter, src, target, per_trigger=None):
    stream = landing.landing_stream(spark, src, per_trigger)
    landing.run(starter(stream, target))


@pytest.mark.parametrize(
    "starter,key",
    [
        (landing.start_load_games, ["source_file", "source_line"]),
        (landing.start_load_moves, ["source_file", "source_line", "move_num"]),
        (landing.start_reject_counts, ["source_file", "rule"]),
        (landing.start_opening_counts, ["opening"]),
        (landing.start_games_per_hour, ["window_start", "event"]),
    ],
)
def test_batches_and_restart(spark, landed_files, starter, key):
    root, _ = landed_files
    whole = landing.StreamTarget.under(tempfile.mkdtemp(prefix="s-whole-"))
    _run(spark, starter, f"{root}/batch*/*.parquet", whole)
    expected = Counter(tuple(r) for r in spark.read.parquet(whole.output).collect())

    # The same files one per micro-batch, with a stop and a restart half way.
    staged = tempfile.mkdtemp(prefix="s-src-")
    os.makedirs(f"{staged}/in")
    target = landing.StreamTarget.under(tempfile.mkdtemp(prefix="s-split-"))
    for i in range(4):
        os.symlink(f"{root}/batch{i}", f"{staged}/in/batch{i}")
        if i in (1, 3):
            _run(spark, starter, f"{staged}/in/batch*/*.parquet", target, per_trigger=1)
    got = Counter(tuple(r) for r in spark.read.parquet(target.output).collect())
    assert got == expected
    df = spark.read.parquet(target.output)
    assert df.count() == df.select(*key).distinct().count()


def test_player_sessions_restart(spark, landed_files):
    root, _ = landed_files
    whole = landing.StreamTarget.under(tempfile.mkdtemp(prefix="p-whole-"))
    _run(spark, landing.start_player_starts, f"{root}/batch*/*.parquet", whole)
    staged = tempfile.mkdtemp(prefix="p-src-")
    os.makedirs(f"{staged}/in")
    target = landing.StreamTarget.under(tempfile.mkdtemp(prefix="p-split-"))
    for i in range(4):
        os.symlink(f"{root}/batch{i}", f"{staged}/in/batch{i}")
        if i in (0, 2, 3):
            _run(spark, landing.start_player_starts, f"{staged}/in/batch*/*.parquet", target, per_trigger=1)

    def sessions(path):
        starts = spark.read.parquet(path).dropDuplicates(["game_key", "player"])
        return sorted(tuple(r) for r in landing.player_sessions(starts).collect())

    assert sessions(target.output) == sessions(whole.output)


def test_event_times_do_not_depend_on_the_session_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    tables = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            stream = landing.landing_stream(spark, f"{sf001}/game_records*.parquet")
            target = landing.StreamTarget.under(tempfile.mkdtemp(prefix="zone-"))
            landing.run(landing.start_games_per_hour(stream, target))
            hours = spark.read.parquet(target.output).select(F.unix_timestamp("window_start"), "event", "games")
            tables.append(Counter(tuple(r) for r in hours.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tables[0] == tables[1]


def test_a_job_called_again_goes_on_from_its_checkpoint(spark, landed_files, tmp_path):
    root, _ = landed_files
    os.makedirs(tmp_path / "in")
    counts = []
    for i in (0, 1, 1):
        if not (tmp_path / f"in/game_records{i}.parquet").exists():
            os.symlink(f"{root}/batch{i}", tmp_path / f"in/game_records{i}.parquet")
        counts.append(jobs.stream_load_games(spark, f"{tmp_path}/in").count())
    assert counts[0] < counts[1] == counts[2]


def test_games_are_complete_in_any_order(spark, sf001):
    """Moves land before and after their games, over several micro-batches and a restart."""
    from plyframe import schemas as S
    from plyframe.streaming import complete_games

    root = tempfile.mkdtemp(prefix="two-streams-")
    tables = {"games": (read_table(spark, sf001, "chess_games"), S.CHESS_GAMES), "moves": (read_table(spark, sf001, "chess_moves"), S.CHESS_MOVES)}
    target = landing.StreamTarget.under(f"{root}/target")
    for half in (0, 1):
        for name, (table, _) in tables.items():
            turned = half if name == "games" else 1 - half
            part = table.where(F.pmod(F.xxhash64("game_id"), F.lit(2)) == turned)
            part.repartition(2).write.mode("append").parquet(f"{root}/{name}")
        streams = [complete_games.table_stream(spark, f"{root}/{name}", schema, 1) for name, (_, schema) in tables.items()]
        landing.run(complete_games.start_matches(*streams, target))
    got = complete_games.complete_games(spark.read.schema(complete_games.MATCHES).parquet(target.output))
    want = jobs.stream_complete_games(spark, sf001)
    assert want.count() and Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
