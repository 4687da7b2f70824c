"""Engine-annotated games: one row per ply with its evaluation, and how accurately accounts move
by rating, by account and towards the end of a game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.functions import games as G
from plyframe.functions import notation as N
from plyframe.operators import filters
from plyframe.operators.filters import LoadRules
from plyframe.operators.joins import join_small
from plyframe.plans.raw_reports import landed_lines
from plyframe.sources.tables import materialize

LINE = ("source_file", "source_line")
# Columns of the table of annotated moves.
PLY_COLUMNS = (*LINE, *S.MOVE_COLUMNS[2:], "eval", "mate_in")

# A comment with the space before it and the repeated move number after it. Its first evaluation is
# kept between two control characters, so that comments do not get in the way of splitting moves.
COMMENT = r" ?\{(?:(?!\[%eval )[^}])*(?:\[%eval ([^\]} ]*)\])?[^}]*(?:\}|\z)(?: [0-9]+\.\.\.)?"
MARK = "\x01[^\x02]*\x02"
NOISE = rf"[0-9]+\.((?:{MARK})*) | 1-0| 0-1| 1/2-1/2| \*"


def annotated_plies(raw: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """One classified row per ply of the lines that the load job drops for their annotations.

    ``eval`` is in pawns, positive when White is better; ``mate_in`` counts moves to a forced mate.
    Both are NULL without an evaluation between the ply and the next. Beside ``PLY_COLUMNS`` there are
    ``rating`` and ``account`` of the mover, ``event`` and number of ``plies`` of the game, and
    ``exact_eval``, the evaluation as a decimal.
    """
    lines = landed_lines(raw.where(filters.first_failed_row_rule(rules) == filters.EVAL_ANNOTATIONS))
    tokens = F.split(F.regexp_replace(F.regexp_replace("AN", COMMENT, "\x01$1\x02"), NOISE, "$1"), " ", -1)
    # Marks before a token belong to the ply before it.
    ahead = F.regexp_extract(F.get(F.col("_tokens"), F.col("_pos") + 1), f"^((?:{MARK})+)[^\x01]", 1)
    own = F.regexp_replace("_token", f"^(?:{MARK})+(?=[^\x01])", "")
    score = F.nullif(F.regexp_extract(F.concat(own, F.coalesce(ahead, F.lit(""))), "\x01([^\x02]+)\x02", 1), F.lit(""))
    white = F.col("_pos") % 2 == 0
    plies = (
        lines.withColumn("_tokens", tokens)
        .select(*LINE, "Event", "White", "Black", "WhiteElo", "BlackElo", "_tokens", F.posexplode("_tokens").alias("_pos", "_token"))
        .select(
            *LINE,
            (F.col("_pos") + 1).cast("smallint").alias("move_num"),
            F.when(white, F.lit(S.WHITE)).otherwise(F.lit(S.BLACK)).cast("tinyint").alias("player"),
            F.regexp_replace("_token", MARK, "").alias("move"),
            score.alias("_score"),
            F.when(white, F.col("WhiteElo")).otherwise(F.col("BlackElo")).alias("rating"),
            F.when(white, F.col("White")).otherwise(F.col("Black")).alias("account"),
            G.event_class("Event").alias("event"),
            F.size("_tokens").alias("plies"),
        )
    )
    number = F.when(F.col("_score").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.col("_score"))
    mate = F.when(F.col("_score").rlike(r"^#[+-]?[0-9]+\z"), F.substring("_score", 2, 12))
    return plies.select(
        *LINE,
        "move_num",
        "player",
        "move",
        *N.move_features("move"),
        number.cast("double").alias("eval"),
        mate.try_cast("int").alias("mate_in"),
        "rating",
        "account",
        "event",
        "plies",
        number.try_cast("decimal(37,18)").alias("exact_eval"),
    )


def move_losses(plies: DataFrame, *more: str) -> DataFrame:
    """What each move between two evaluations gives away, in pawns, with the mover's rating ``bucket``
    of a hundred points and the columns ``more``. Moves of unrated accounts are left out."""
    before = F.lag("eval").over(Window.partitionBy(*LINE).orderBy("move_num"))
    against = F.when(F.col("player") == S.WHITE, F.col("_before") - F.col("eval")).otherwise(F.col("eval") - F.col("_before"))
    return (
        plies.select(*LINE, "move_num", "player", "eval", "rating", *more)
        .withColumn("_before", before)
        .where("_before is not null and eval is not null and rating is not null")
        .select((F.floor(F.col("rating") / 100) * 100).cast("int").alias("bucket"), F.greatest(against, F.lit(0.0)).alias("loss"), *more)
    )


def evaluation_loss_by_rating(plies: DataFrame) -> DataFrame:
    """Mean evaluation that a move gives away, in pawns, per hundred rating points of the mover."""
    return move_losses(plies).groupBy("bucket").agg(F.count("*").alias("moves"), F.avg("loss").alias("avg_loss"))


def player_accuracy(plies: DataFrame) -> DataFrame:
    """Each account's mean loss a move beside what accounts of its rating usually lose.

    An account far below its ``expected_loss`` moves more accurately than its rating suggests. If its
    rating passed through several buckets, each move is held to the bucket it was made in. Losses are
    summed by account and bucket first, so the averages and the accounts both come from that small table.
    """
    sums = move_losses(plies, "account").groupBy("account", "bucket").agg(F.count("*").alias("moves"), F.sum("loss").alias("loss"))
    sums = materialize(sums, "account-losses")
    usual = sums.groupBy("bucket").agg((F.sum("loss") / F.sum("moves")).alias("usual"))
    moves = F.sum("moves")
    return (
        join_small(sums.where("account is not null"), usual, "bucket", purpose="usual-losses")
        .groupBy(F.col("account").alias("player"))
        .agg(
            moves.alias("moves"),
            (F.sum("loss") / moves).alias("avg_loss"),
            (F.sum(F.col("moves") * F.col("usual")) / moves).alias("expected_loss"),
        )
    )


def time_trouble(plies: DataFrame, mistake: float = 1.0) -> DataFrame:
    """Share of mistakes per speed class and tenth of the game, from 0 at its start to 9 at its end.

    A mistake moves the evaluation against the mover by ``mistake`` pawns or more. A forced mate is
    beyond every number, and two mates for the same side are equal. Only moves between two evaluations
    count.
    """
    mate = F.signum("mate_in").cast("int")
    # The side with a forced mate (0 without one), then pawns.
    value = F.when(mate != 0, F.struct(mate.alias("mate"), F.lit(0).cast("decimal(37,18)").alias("pawns"))).when(
        F.col("exact_eval").isNotNull(), F.struct(F.lit(0).alias("mate"), F.col("exact_eval").alias("pawns"))
    )
    side = F.when(F.col("player") == S.WHITE, F.lit(1)).otherwise(F.lit(-1))
    mates, pawns = ((F.col(f"_before.{part}") - F.col(f"_value.{part}")) * side for part in ("mate", "pawns"))
    return (
        plies.select(*LINE, "event", "player", "move_num", "plies", value.alias("_value"))
        .withColumn("_before", F.lag("_value").over(Window.partitionBy(*LINE).orderBy("move_num")))
        .where("_before is not null and _value is not null")
        .select(
            "event",
            F.floor(10 * (F.col("move_num") - 1) / F.col("plies")).cast("int").alias("tenth"),
            ((mates > 0) | ((mates == 0) & (pawns >= F.lit(str(mistake)).cast("decimal(37,18)")))).alias("_mistake"),
        )
        .groupBy("event", "tenth")
        .agg(F.count("*").alias("moves"), F.count_if("_mistake").alias("mistakes"))
        .withColumn("mistake_share", F.col("mistakes") / F.col("moves"))
    )
