"""Staging models over the games and moves tables and the three sequence questions.

* ``stage_games``: the seven game columns in fixed order.
* ``stage_moves``: moves with check and mate marks erased from king moves, so the rule
  that a king never gives check holds (discovered checks by a king are lost; castling
  keeps its marks).
* ``last_move``: games won by the side that moved last, with that last ply.
* ``mirror_castling``: castling answered by castling on the very next ply.
* ``win_with_less_captures``: decisive games whose winner captured fewer times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.functions import notation as N
from plyframe.plans.warehouse import REPAIRED_TABLES_CTES


def stage_games(games: DataFrame) -> DataFrame:
    return games.select(*S.GAME_COLUMNS)


def stage_moves(moves: DataFrame) -> DataFrame:
    m = F.col("move")
    king_marked = m.startswith("K") & (m.endswith("+") | m.endswith("#"))
    return moves.select(
        "move_id",
        "game_id",
        "move_num",
        "player",
        N.strip_king_marks(m).alias("move"),
        "castling",
        "piece_name",
        "capture",
        "pawn_promotion",
        F.when(king_marked, F.lit(0).cast("tinyint")).otherwise(F.col("position")).alias("position"),
    )


def last_plies(moves: DataFrame, columns: list[str]) -> DataFrame:
    """Each game's ply with the largest move number (top-1 per game).

    ``row_number() = 1`` plans as a window group limit: every task keeps only its
    top row per game before the shuffle, so the exchange carries about one row per game.
    """
    w = Window.partitionBy("game_id").orderBy(F.col("move_num").desc())
    return (
        moves.select("game_id", "move_num", *columns)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def last_move(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Games whose winner made the last ply: game length, and that ply's move and piece.

    The winner moved last when the length is odd and White won, or even and Black won;
    resignations and time forfeits after the winner's move therefore stay.
    """
    last = last_plies(moves, ["move", "piece_name"])
    g = games.select("game_id", "result")
    joined = last.join(g, "game_id")
    winner_moved_last = ((F.col("move_num") % 2 == 1) & (F.col("result") == "1-0")) | (
        (F.col("move_num") % 2 == 0) & (F.col("result") == "0-1")
    )
    return joined.where(winner_moved_last).select(
        "game_id", F.col("move_num").cast("smallint").alias("game_length"), "move", "piece_name"
    )


def mirror_castling(moves: DataFrame) -> DataFrame:
    """Castling followed by castling on the next ply of the same game (either colour first).

    The window is partitioned by game, so plies of different games never pair.
    """
    w = Window.partitionBy("game_id").orderBy("move_num")
    cols = ["move_num", "player", "move", "castling"]
    paired = moves.select(
        "game_id", *cols, *[F.lead(c).over(w).alias(f"next_{c}") for c in cols]
    )
    return paired.where((F.col("castling") != 0) & (F.col("next_castling") != 0))


def win_with_less_captures(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Decisive games whose winner captured strictly fewer times than the loser.

    ``game_length`` is the ply of the last capture, not the game's length. Captures are
    counted, not weighted by piece value.
    """
    caps = (
        moves.where(F.col("capture"))
        .groupBy("game_id")
        .agg(
            F.max("move_num").cast("smallint").alias("game_length"),
            F.count_if(F.col("player") == S.WHITE).alias("white_captures"),
            F.count_if(F.col("player") == S.BLACK).alias("black_captures"),
        )
    )
    g = games.select("game_id", "event", "result", "opening", "termination", "tournament")
    joined = caps.join(g, "game_id")
    wins = ((F.col("result") == "1-0") & (F.col("white_captures") < F.col("black_captures"))) | (
        (F.col("result") == "0-1") & (F.col("black_captures") < F.col("white_captures"))
    )
    return joined.where(wins).select(
        "game_id",
        "event",
        "result",
        "opening",
        "termination",
        "tournament",
        "game_length",
        "white_captures",
        "black_captures",
        (F.col("white_captures") - F.col("black_captures")).alias("captures_diff"),
    )


def last_move_piece_counts(last: DataFrame) -> DataFrame:
    """With which piece the winner makes the last move: games per piece code."""
    return last.groupBy("piece_name").agg(F.count(F.lit(1)).alias("games"))


# SQL statement of the result, used by the tests (DuckDB dialect) of the staging models and sequence questions.
STAGE_GAMES_SQL = "select game_id, event, result, utcdate, opening, termination, tournament from chess_games"


def _stage_moves_sql(source: str) -> str:
    return f"""
    select move_id, game_id, move_num, player,
        case when move like 'K%' then replace(replace(move, '+', ''), '#', '') else move end as move,
        castling, piece_name, capture, pawn_promotion,
        cast(case when move like 'K%' and (move like '%+' or move like '%#') then 0 else position end
             as tinyint) as position
    from {source}
    """


STAGE_MOVES_SQL = _stage_moves_sql("chess_moves")

_REPAIRED = REPAIRED_TABLES_CTES

LAST_MOVE_SQL = _REPAIRED + f"""
, staged_moves as ({_stage_moves_sql("repaired_moves")}),
lengths as (select game_id, max(move_num) as game_length from staged_moves group by game_id)
select l.game_id, l.game_length, m.move, m.piece_name
from lengths l
join repaired_games g on g.game_id = l.game_id
join staged_moves m on m.game_id = l.game_id and m.move_num = l.game_length
where (l.game_length % 2 = 1 and g.result = '1-0') or (l.game_length % 2 = 0 and g.result = '0-1')
"""

LAST_MOVE_PIECE_COUNTS_SQL = (
    "with last_move as (" + LAST_MOVE_SQL.replace("with ", "select * from (with ", 1) + ")) "
    "select piece_name, count(*) as games from last_move group by piece_name"
)

MIRROR_CASTLING_SQL = _REPAIRED + """
select * from (
    select game_id, move_num, player, move, castling,
        lead(move_num) over w as next_move_num,
        lead(player) over w as next_player,
        lead(move) over w as next_move,
        lead(castling) over w as next_castling
    from repaired_moves
    window w as (partition by game_id order by move_num)
) where castling <> 0 and next_castling <> 0
"""

WIN_WITH_LESS_CAPTURES_SQL = _REPAIRED + """
, caps as (
    select game_id, max(move_num) as game_length,
        count(*) filter (where player = 1) as white_captures,
        count(*) filter (where player = 2) as black_captures
    from repaired_moves where capture group by game_id
)
select g.game_id, g.event, g.result, g.opening, g.termination, g.tournament, c.game_length,
    cast(c.white_captures as bigint) as white_captures,
    cast(c.black_captures as bigint) as black_captures,
    cast(c.white_captures - c.black_captures as bigint) as captures_diff
from caps c join repaired_games g on g.game_id = c.game_id
where (g.result = '1-0' and c.white_captures < c.black_captures)
   or (g.result = '0-1' and c.black_captures < c.white_captures)
"""

CHECK_EQUAL_ROWCOUNT_SQL = (
    "with last_move as (" + LAST_MOVE_SQL.replace("with ", "select * from (with ", 1) + ")) "
    "select (select count(*) from last_move) as last_move_rows, (select count(*) from chess_games) as games_rows, "
    "(select count(*) from last_move) = (select count(*) from chess_games) as passed"
)
