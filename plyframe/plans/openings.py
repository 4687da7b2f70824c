"""What is played after the opening, and where games leave everything played before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.functions import games as G
from plyframe.functions import notation as N
from plyframe.plans.publish import game_key
from plyframe.sources.tables import materialize, release

OPENING_PLIES = 6
# Plies by which games are compared first; each later round takes twice as many.
FIRST_PLIES = 8


def distinct_games(lines: DataFrame) -> DataFrame:
    """One row per game identity of kept landed lines, named by its earliest landing."""
    content = ("Opening", "Result", "UTCDate", "UTCTime", "AN")
    return (
        lines.withColumn("game_key", game_key())
        .groupBy("game_key")
        .agg(F.min(F.struct("ingested_at", "source_file", "source_line")).alias("_first"), *[F.any_value(c).alias(c) for c in content])
        .select(
            F.col("_first.source_file").alias("first_source_file"), F.col("_first.source_line").alias("first_source_line"), *content
        )
    )


def opening_transitions(lines: DataFrame) -> DataFrame:
    """Per opening, its most common ply after the first six, with the results of the games that chose it."""
    results = {"white_wins": "1-0", "black_wins": "0-1", "draws": "1/2-1/2"}
    counts = (
        distinct_games(lines)
        .select(F.col("Opening").alias("opening"), "Result", F.get(N.tokens("AN"), F.lit(OPENING_PLIES)).alias("continuation"))
        .where(F.col("continuation").isNotNull())
        .groupBy("opening", "continuation")
        .agg(F.count("*").alias("games"), *[F.count_if(F.col("Result") == r).alias(name) for name, r in results.items()])
    )
    most = F.min(F.struct((-F.col("games")).alias("rank"), "continuation", "games", *results)).alias("most")
    best = counts.groupBy("opening").agg(F.sum("games").alias("opening_games"), most)
    return best.select("opening", "opening_games", *[F.col(f"most.{c}").alias(c) for c in ("continuation", "games", *results)])


def opening_novelties(lines: DataFrame) -> DataFrame:
    """For each game the first ply at which no earlier game had begun in the same way.

    Beginnings are compared some plies at a time, by the earliest start of each. A game that shares its
    last beginning with no other is done: nothing is compared with what it plays from there on. Games
    meet the earliest start by beginning and start together, so a first move that most games share
    brings no more rows together than one that few play.
    """
    key = ["first_source_file", "first_source_line", "start_time"]
    games = distinct_games(lines).withColumn("start_time", G.event_time("UTCDate", "UTCTime")).where("start_time is not null")
    moves = N.clean_movetext("AN")
    games = materialize(games.select(*key, moves.alias("moves"), F.size(F.split(moves, " ", -1)).alias("plies")), "novelty-games")
    # A beginning as 128 bits; its moves are the text up to the ply's last space.
    beginning = [F.xxhash64(F.lit(i), F.expr("substring_index(moves, ' ', ply)"), "ply").alias(f"h{i}") for i in (0, 1)]
    found = games.select(*key, F.lit(None).cast("struct<ply: int, move: string>").alias("new"))
    open_games, upto, step = games, 0, FIRST_PLIES
    while open_games.head(1):
        last = upto + step
        begun = open_games.withColumn("ply", F.explode(F.sequence(F.lit(upto + 1), F.least("plies", F.lit(last))))).select("*", *beginning)
        earliest = begun.groupBy("h0", "h1", "ply").agg(F.min("start_time").alias("start_time"), F.count("*").alias("games"))
        earliest = materialize(earliest, "novelty-earliest")
        move = F.substring_index(F.expr("substring_index(moves, ' ', ply)"), " ", -1).alias("move")
        new = begun.join(earliest.select("h0", "h1", "start_time"), ["h0", "h1", "start_time"]).groupBy(*key)
        new = new.agg(F.min(F.struct("ply", move)).alias("new"))
        found = found.unionByName(materialize(new, "novelty-found"))
        # Games that go on, and have so far been played by others too.
        shared = earliest.where((F.col("ply") == last) & (F.col("games") > 1)).select("h0", "h1")
        longer = open_games.where(F.col("plies") > last).withColumn("ply", F.lit(last)).select("*", *beginning)
        after = materialize(longer.join(shared, ["h0", "h1"], "left_semi").select(games.columns), "novelty-games")
        release(earliest)
        open_games, upto, step = after, last, 2 * step
    first = found.groupBy(*key).agg(F.min("new").alias("new"))
    return first.select(*key, F.col("new.ply").alias("novelty_ply"), F.col("new.move").alias("novelty_move"))
