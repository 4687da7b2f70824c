"""Operators without a SQL statement of their result, checked against brute force."""

import datetime as dt
import os
import random
import time
import tempfile

import numpy as np
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.operators import graph, sessions
from plyframe.plans import warehouse


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2021, 3, 1)
    events = [(f"p{rnd.randint(0, 4)}", base + dt.timedelta(minutes=rnd.randint(0, 3000))) for _ in range(400)]
    df = spark.createDataFrame(events, "player string, start timestamp")
    got = sorted(tuple(r) for r in sessions.sessionize(df, "player", "start", 30 * 60, bucket_seconds=900).collect())
    want = []
    for p in sorted({e[0] for e in events}):
        ts = sorted(t for q, t in events if q == p)
        cur = [ts[0]]
        for t in ts[1:]:
            if (t - cur[-1]).total_seconds() > 1800:
                want.append((p, cur[0], cur[-1], len(cur)))
                cur = [t]
            else:
                cur.append(t)
        want.append((p, cur[0], cur[-1], len(cur)))
    assert got == sorted(want)


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"v{rnd.randint(0, 60)}", f"v{rnd.randint(0, 60)}") for _ in range(45)]
    got = {r.vertex: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in parent}


def test_sketches_within_bounds(spark, sf01):
    from plyframe import jobs

    raw = spark.read.parquet(f"{sf01}/game_records.parquet")
    exact = {r.utcdate: r.n for r in raw.withColumn("utcdate", F.try_to_date("UTCDate", "yyyy.MM.dd"))
             .where("utcdate is not null").select("utcdate", F.explode(F.array("White", "Black")).alias("p"))
             .where("p is not null").groupBy("utcdate").agg(F.count_distinct("p").alias("n")).collect()}
    est = {r.utcdate: r.players_estimate for r in jobs.approx_distinct_players_daily(spark, sf01).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    lengths = sorted(r[0] for r in raw.where("AN is not null").select(F.length("AN")).collect())
    n = len(lengths)
    for r in jobs.approx_movetext_quantiles(spark, sf01).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.length_estimate]
        assert ranks and max(ranks) >= np.floor((r.q - 0.01) * n) and min(ranks) <= np.ceil((r.q + 0.01) * n)

    counts = {r.Opening: r["count"] for r in raw.where("Opening is not null").groupBy("Opening").count().collect()}
    total = sum(counts.values())
    top = {r.opening: r.games_estimate for r in jobs.approx_top_openings(spark, sf01).collect()}
    assert all(o in top for o, c in counts.items() if c >= 0.02 * total)
    assert all(counts[o] >= 0.018 * total and abs(top[o] - counts[o]) <= 0.05 * counts[o] for o in top)


def test_repair_of_a_game_with_very_many_conflicting_rows(spark):
    games = spark.createDataFrame(
        [(1, "Blitz", "1-0", None, "A", "Normal", False), (1, "Blitz", "1-0", None, "A", "Normal", False),
         (2, "Blitz", "1-0", None, "A", "Normal", False), (2, "Blitz", "0-1", None, "A", "Normal", False)], S.CHESS_GAMES)
    moves = spark.createDataFrame(
        [(10, 1, 1, 1, "e4", 0, 6, False, 0, 0), (10, 1, 1, 1, "e4", 0, 6, False, 0, 0), (11, 1, 2, 2, "e5", 0, 6, False, 0, 0),
         (12, 2, 1, 1, "d4", 0, 6, False, 0, 0), (13, 3, 1, 1, "c4", 0, 6, False, 0, 0),
         (14, 1, 3, 1, "Nf3", 0, 5, False, 0, 0), (14, 1, 4, 2, "Nc6", 0, 5, False, 0, 0)], S.CHESS_MOVES)
    many = spark.range(50000).selectExpr("id + 100 as move_id", "1L as game_id", "5S as move_num", "1Y as player", "'h3' as move",
                                         "0Y as castling", "6Y as piece_name", "false as capture", "0Y as pawn_promotion", "0Y as position")
    kept_games, _ = warehouse.repair_and_write(games, None, tempfile.mkdtemp(prefix="repair-"))
    assert [r.game_id for r in kept_games.kept.collect()] == [1]
    assert kept_games.quarantined.count() == 2
    repaired = warehouse.repair_moves(moves.unionByName(many), kept_games.kept)
    assert sorted(r.move_id for r in repaired.kept.collect()) == [10, 11]
    reasons = {r.reason: r["count"] for r in repaired.quarantined.groupBy("reason").count().collect()}
    assert reasons == {"conflicting_move_id": 2, "conflicting_ply": 50000, "orphan_or_dropped_game": 2}


def test_raw_tables_keep_their_declared_types(spark, sf001):
    from plyframe import jobs

    kinds = {r.column_name: r.data_type for r in jobs.column_profile(spark, sf001).collect()}
    assert kinds["ingested_at"] == "timestamp" and kinds["source_line"] == "bigint" and kinds["Event"] == "string"
    for job in (jobs.preview_rows, jobs.landing_audit, jobs.upsert_landed_games):
        assert "timestamp_ntz" not in dict(job(spark, sf001).dtypes).values()


def test_intermediate_results_can_be_removed(spark, tmp_path):
    from plyframe.sources import tables

    one, two = (tables.materialize(spark.range(3).withColumn("x", F.lit(i)), f"removal-{i}") for i in (1, 2))
    folders = [f.removeprefix("file:").rsplit("/", 1)[0] for f in (one.inputFiles()[0], two.inputFiles()[0])]
    folders = [f.replace("//", "/").replace("//", "/") for f in folders]
    tables.release(one)
    assert not os.path.exists(folders[0]) and os.path.exists(folders[1])
    tables.release_all(spark)
    assert not os.path.exists(folders[1])


def test_a_vertex_with_most_edges_is_split(spark):
    from plyframe.operators import graph
    from plyframe.sources.tables import materialize

    edges = materialize(spark.range(1, 60_000).selectExpr("id as u", "if(id % 3 = 0, id + 1, 0) as v").where("u <> v"), "star")
    low = materialize(graph.smallest_neighbours(graph.both_ways(edges)), "star-low")
    before = {c: spark.conf.get(c) for c in (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionFactor",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for setting, value in zip(before, ("20k", "2", "10k", "-1")):
            spark.conf.set(setting, value)
        joined = graph.both_ways(edges).join(low, "u")
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
