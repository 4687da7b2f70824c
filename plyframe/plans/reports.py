"""Analytical reports over the repaired warehouse tables.

All are aggregates: per-game lengths come from one partial/final aggregate of the
moves, and joins to games are on game id between two per-game sized relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.plans.staging import last_plies
from plyframe.plans.warehouse import REPAIRED_TABLES_CTES


def _ratio(num, den):
    """num / den as double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den)


def _score(white_wins, draws, decided):
    return _ratio(white_wins + F.lit(0.5) * draws, decided)


def game_lengths(moves: DataFrame) -> DataFrame:
    """Per game: the largest ply number."""
    return moves.groupBy("game_id").agg(F.max("move_num").alias("length"))


def opening_length_stats(games: DataFrame, moves: DataFrame) -> DataFrame:
    lengths = game_lengths(moves).join(games.select("game_id", "opening"), "game_id")
    return lengths.groupBy("opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("length").alias("avg_plies"),
        F.min("length").cast("int").alias("min_plies"),
        F.max("length").cast("int").alias("max_plies"),
    )


def opening_results(games: DataFrame) -> DataFrame:
    r = F.col("result")
    out = games.groupBy("opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(r == "1-0").alias("white_wins"),
        F.count_if(r == "0-1").alias("black_wins"),
        F.count_if(r == "1/2-1/2").alias("draws"),
    )
    decided = F.col("white_wins") + F.col("black_wins") + F.col("draws")
    return out.withColumn("white_score", _score(F.col("white_wins"), F.col("draws"), decided))


def event_summary(games: DataFrame, moves: DataFrame) -> DataFrame:
    g = games.select("game_id", "event", "tournament", "result").join(game_lengths(moves), "game_id", "left")
    r = F.col("result")
    return g.groupBy("event", "tournament").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("length").alias("games_with_moves"),
        F.avg("length").alias("avg_plies"),
        _ratio(F.count_if(r.isin("1-0", "0-1")), F.count(r)).alias("decisive_share"),
    )


def game_length_histogram(moves: DataFrame, width: int = 10) -> DataFrame:
    bucket = (F.lit(width) * F.floor((F.col("length") - 1) / width) + 1).cast("int")
    return game_lengths(moves).groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("games"))


def castling_stats(moves: DataFrame) -> DataFrame:
    total_games = moves.agg(F.count_distinct("game_id")).scalar()
    return (
        moves.where(F.col("castling").isin(S.CASTLING_KINGSIDE, S.CASTLING_QUEENSIDE))
        .groupBy("player", "castling")
        .agg(F.count(F.lit(1)).alias("castlings"), F.count_distinct("game_id").alias("games"))
        .withColumn("share_of_games", F.col("games") / total_games)
    )


def checkmate_pieces(moves: DataFrame) -> DataFrame:
    """Games whose final ply carries the mate code, by mating colour and piece."""
    last = last_plies(moves, ["player", "piece_name", "position"])
    return (
        last.where(F.col("position") == S.POSITION_MATE)
        .groupBy("player", "piece_name")
        .agg(F.count(F.lit(1)).alias("mates"))
    )


def promotion_stats(moves: DataFrame) -> DataFrame:
    return (
        moves.where(F.col("pawn_promotion").isin(S.QUEEN, S.ROOK, S.BISHOP, S.KNIGHT))
        .groupBy("player", "pawn_promotion")
        .agg(F.count(F.lit(1)).alias("promotions"), F.count_distinct("game_id").alias("games"))
    )


def first_move_popularity(games: DataFrame, moves: DataFrame) -> DataFrame:
    first = moves.where(F.col("move_num") == 1).select("game_id", F.col("move").alias("first_move"))
    j = first.join(games.select("game_id", "result"), "game_id")
    r = F.col("result")
    return j.groupBy("first_move").agg(
        F.count(F.lit(1)).alias("games"),
        _score(F.count_if(r == "1-0"), F.count_if(r == "1/2-1/2"), F.count_if(r.isin(*S.RESULTS))).alias(
            "white_score"
        ),
    )


def termination_by_event(games: DataFrame) -> DataFrame:
    return games.groupBy("event", "termination").agg(F.count(F.lit(1)).alias("games"))


def move_token_frequency(moves: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent tokens; ``orderBy().limit()`` plans as a per-task top-k."""
    counts = moves.where(F.col("move").isNotNull()).groupBy("move").agg(F.count(F.lit(1)).alias("plies"))
    best = counts.orderBy(F.col("plies").desc(), F.col("move").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("plies").desc(), F.col("move").asc()))
    return best.select(rank.cast("int").alias("token_rank"), "move", "plies")


def piece_usage_by_ply(moves: DataFrame) -> DataFrame:
    counts = moves.groupBy("move_num", "piece_name").agg(F.count(F.lit(1)).alias("plies"))
    per_ply = Window.partitionBy("move_num")
    return counts.withColumn("share", F.col("plies") / F.sum("plies").over(per_ply))


# SQL statement of the result, used by the tests (DuckDB dialect) over the repaired tables.
_R = REPAIRED_TABLES_CTES
_LENGTHS = ", lengths as (select game_id, max(move_num) as length from repaired_moves group by game_id)\n"

OPENING_LENGTH_STATS_SQL = _R + _LENGTHS + """
select g.opening, count(*) as games, avg(l.length) as avg_plies,
    cast(min(l.length) as integer) as min_plies, cast(max(l.length) as integer) as max_plies
from lengths l join repaired_games g on g.game_id = l.game_id
group by g.opening
"""

OPENING_RESULTS_SQL = _R + """
select opening, count(*) as games,
    count(*) filter (where result = '1-0') as white_wins,
    count(*) filter (where result = '0-1') as black_wins,
    count(*) filter (where result = '1/2-1/2') as draws,
    case when count(*) filter (where result in ('1-0', '0-1', '1/2-1/2')) = 0 then null
         else (count(*) filter (where result = '1-0') + 0.5 * count(*) filter (where result = '1/2-1/2'))
              / count(*) filter (where result in ('1-0', '0-1', '1/2-1/2')) end as white_score
from repaired_games group by opening
"""

EVENT_SUMMARY_SQL = _R + _LENGTHS + """
select g.event, g.tournament, count(*) as games, count(l.length) as games_with_moves,
    avg(l.length) as avg_plies,
    case when count(g.result) = 0 then null
         else (count(*) filter (where g.result in ('1-0', '0-1')))::double / count(g.result) end as decisive_share
from repaired_games g left join lengths l on l.game_id = g.game_id
group by g.event, g.tournament
"""

GAME_LENGTH_HISTOGRAM_SQL = _R + _LENGTHS + """
select cast(10 * floor((length - 1) / 10) + 1 as integer) as bucket_start, count(*) as games
from lengths group by 1
"""

CASTLING_STATS_SQL = _R + """
select player, castling, count(*) as castlings, count(distinct game_id) as games,
    count(distinct game_id) / (select count(distinct game_id) from repaired_moves) as share_of_games
from repaired_moves where castling in (1, 2) group by player, castling
"""

CHECKMATE_PIECES_SQL = _R + """
, last as (
    select * from (
        select *, row_number() over (partition by game_id order by move_num desc) as rn from repaired_moves
    ) where rn = 1
)
select player, piece_name, count(*) as mates from last where position = 2 group by player, piece_name
"""

PROMOTION_STATS_SQL = _R + """
select player, pawn_promotion, count(*) as promotions, count(distinct game_id) as games
from repaired_moves where pawn_promotion in (2, 3, 4, 5) group by player, pawn_promotion
"""

FIRST_MOVE_POPULARITY_SQL = _R + """
select m.move as first_move, count(*) as games,
    case when count(*) filter (where g.result in ('1-0', '0-1', '1/2-1/2')) = 0 then null
         else (count(*) filter (where g.result = '1-0') + 0.5 * count(*) filter (where g.result = '1/2-1/2'))
              / count(*) filter (where g.result in ('1-0', '0-1', '1/2-1/2')) end as white_score
from repaired_moves m join repaired_games g on g.game_id = m.game_id
where m.move_num = 1
group by m.move
"""

TERMINATION_BY_EVENT_SQL = _R + """
select event, termination, count(*) as games from repaired_games group by event, termination
"""

MOVE_TOKEN_FREQUENCY_SQL = _R + """
select * from (
    select cast(row_number() over (order by count(*) desc, move asc) as integer) as token_rank,
        move, count(*) as plies
    from repaired_moves where move is not null group by move
) where token_rank <= 20
"""

PIECE_USAGE_BY_PLY_SQL = _R + """
select move_num, piece_name, count(*) as plies,
    count(*) / sum(count(*)) over (partition by move_num) as share
from repaired_moves group by move_num, piece_name
"""
