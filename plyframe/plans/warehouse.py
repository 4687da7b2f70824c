"""Repair of the warehouse tables after appended reruns.

Games: exact copies become one row; a game id loaded with two different contents is
quarantined with all its rows. Moves: exact copies become one row; a move is kept only
when its move id and its (game id, ply) are unambiguous and its game survived the games
repair; everything else is quarantined with the reason. After the repair a game holds
at most one row per ply, and a ply number is a smallint, so any per-game window over the
repaired moves spans at most 32,767 rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.operators.dedupe import conflicting_keys, split_conflicts
from plyframe.operators.joins import small_side
from plyframe.sources.tables import materialize, replace_files


@dataclass
class Repaired:
    kept: DataFrame
    quarantined: DataFrame


def repair_games(games: DataFrame) -> Repaired:
    kept, quarantined = split_conflicts(games.select(*S.GAME_COLUMNS), ["game_id"])
    return Repaired(kept, quarantined)


def repair_moves(moves: DataFrame, kept_games: DataFrame) -> Repaired:
    """Repaired moves, and the others with the ``reason`` why they are not kept.

    The distinct rows are written once and every later step reads them. Conflicting rows go
    before the join on ``game_id``, so a game id that carries any number of them is never
    gathered in one task: what is left of a game has one row per ply.
    """
    rows = materialize(moves.select(*S.MOVE_COLUMNS).distinct(), "distinct-moves")
    bad_ids = small_side(conflicting_keys(rows, ["move_id"]), purpose="conflicting-move-ids")
    bad_plies = small_side(conflicting_keys(rows, ["game_id", "move_num"]), purpose="conflicting-plies")

    def split(frame: DataFrame, other: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
        """Rows without and with a match in ``other``."""
        return tuple(frame.join(other, key, how).select(*S.MOVE_COLUMNS) for how in ("left_anti", "left_semi"))

    clear, by_id = split(rows, bad_ids, ["move_id"])
    clear, by_ply = split(clear, bad_plies, ["game_id", "move_num"])
    games = kept_games.select("game_id")
    reasons = {
        "conflicting_move_id": by_id,
        "conflicting_ply": by_ply,
        "orphan_or_dropped_game": clear.join(games, "game_id", "left_anti").select(*S.MOVE_COLUMNS),
    }
    dropped = [frame.withColumn("reason", F.lit(reason)) for reason, frame in reasons.items()]
    return Repaired(
        clear.join(games, "game_id", "left_semi").select(*S.MOVE_COLUMNS),
        dropped[0].unionByName(dropped[1]).unionByName(dropped[2]),
    )


def repair_and_write(games: DataFrame, moves: DataFrame | None, folder: str) -> tuple[Repaired, Repaired | None]:
    """Repair both tables and replace ``games``, ``moves``, ``quarantined_games`` and
    ``quarantined_moves`` in ``folder``; returns the written tables."""
    g = repair_games(games)
    g = Repaired(replace_files(g.kept, f"{folder}/games"), replace_files(g.quarantined, f"{folder}/quarantined_games"))
    if moves is None:
        return g, None
    m = repair_moves(moves, g.kept)
    return g, Repaired(
        replace_files(m.kept, f"{folder}/moves"), replace_files(m.quarantined, f"{folder}/quarantined_moves")
    )


# SQL statement of the result, used by the tests (DuckDB dialect) of the repaired tables, as CTEs ``repaired_games`` and
# ``repaired_moves`` that other reports build on.
REPAIRED_TABLES_CTES = """
with distinct_games as (
    select distinct game_id, event, result, utcdate, opening, termination, tournament from chess_games
), conflicting_games as (
    select game_id from distinct_games where game_id is not null group by game_id having count(*) > 1
), repaired_games as (
    select d.* from distinct_games d
    where not exists (select 1 from conflicting_games c where c.game_id = d.game_id)
), distinct_moves as (
    select distinct move_id, game_id, move_num, player, move, castling, piece_name, capture,
        pawn_promotion, position
    from chess_moves
), conflicting_move_ids as (
    select move_id from distinct_moves where move_id is not null group by move_id having count(*) > 1
), conflicting_plies as (
    select game_id, move_num from distinct_moves
    where game_id is not null and move_num is not null
    group by game_id, move_num having count(*) > 1
), repaired_moves as (
    select m.* from distinct_moves m
    where not exists (select 1 from conflicting_move_ids c where c.move_id = m.move_id)
      and not exists (select 1 from conflicting_plies c where c.game_id = m.game_id and c.move_num = m.move_num)
      and exists (select 1 from repaired_games g where g.game_id = m.game_id)
)
"""

DEDUPE_WAREHOUSE_GAMES_SQL = REPAIRED_TABLES_CTES + "select * from repaired_games"
DEDUPE_WAREHOUSE_MOVES_SQL = REPAIRED_TABLES_CTES + "select * from repaired_moves"
