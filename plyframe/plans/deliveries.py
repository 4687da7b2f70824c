"""Whole deliveries of a raw export: published only after every game has been tested, or added to
a warehouse that already holds games.

Both replace their own outputs, so a job that was stopped half-way, or a delivery that arrives
twice, is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.operators.filters import LoadRules
from plyframe.operators.joins import small_side
from plyframe.plans import load_job, quality, staging
from plyframe.plans.load_job import LOAD_GAMES_SQL, LOAD_MOVES_SQL
from plyframe.plans.warehouse import REPAIRED_TABLES_CTES, repair_and_write
from plyframe.sources import catalog
from plyframe.sources.tables import materialize, replace_files

# Game columns that must not be NULL.
REQUIRED = ("event", "result", "opening", "tournament")


def failed_move_tests(staged_moves: DataFrame) -> DataFrame:
    """Per game, the names of the tests of severity error that its moves fail (``move_tests``).

    One aggregate serves all tests. A game's plies leave the load side by side, so they are
    combined before the shuffle.
    """
    rules = [rule for rule in quality.chess_rules() if rule.severity == "error"]
    capture, white, move_num = F.col("capture"), F.col("player") == S.WHITE, F.col("move_num")
    mate = F.col("position") == S.POSITION_MATE
    per_game = staged_moves.groupBy("game_id").agg(
        *[F.count_if(rule.violation().isNotNull()).alias(rule.name) for rule in rules],
        F.count_if(capture & white).alias("white_captures"),
        F.count_if(capture & ~white).alias("black_captures"),
        F.count_if(F.col("castling") != 0).alias("castlings"),
        F.count_if(F.col("pawn_promotion") != 0).alias("promotions"),
        F.count_if(mate).alias("mates"),
        F.min(F.when(mate | F.col("move").endswith("#"), move_num)).alias("first_mate"),
        F.max(move_num).alias("last_ply"),
    )
    failures = {rule.name: F.col(rule.name) > 0 for rule in rules} | {
        "capture_limit_total": F.col("white_captures") + F.col("black_captures") > quality.CAPTURE_LIMIT_TOTAL,
        "capture_limit_per_player": F.greatest("white_captures", "black_captures") > quality.CAPTURE_LIMIT_PER_PLAYER,
        "castling_limit_total": F.col("castlings") > quality.CASTLING_LIMIT,
        "pawn_promotion_limit_total": F.col("promotions") > quality.PROMOTION_LIMIT,
        "one_checkmate_per_game": F.col("mates") > quality.MATE_LIMIT,
        "checkmate_is_last_move": F.col("first_mate") < F.col("last_ply"),
    }
    return per_game.select("game_id", F.array_compact(F.array(*[F.when(f, F.lit(name)) for name, f in failures.items()])).alias("move_tests"))


def tested_games(games: DataFrame, moves: DataFrame) -> DataFrame:
    """The games with ``failed_tests``: names in alphabetical order, joined by commas, '' if there are none."""
    missing = F.array_compact(F.array(F.when(F.greatest(*[F.col(c).isNull() for c in REQUIRED]), F.lit("not_null"))))
    by_moves = failed_move_tests(staging.stage_moves(moves))
    names = F.concat(missing, F.coalesce("move_tests", F.array().cast("array<string>")))
    return games.join(by_moves, "game_id", "left").select(*S.GAME_COLUMNS, F.array_join(F.array_sort(names), ",").alias("failed_tests"))


def publish_checked_load(raw: DataFrame, database: str, folder: str, rules: LoadRules = LoadRules()) -> DataFrame:
    """Load ``raw``, test each game, and only then replace ``chess_games`` and ``chess_moves`` in
    ``database`` with the games that pass and their moves.

    The others go to ``quarantined_games`` in ``folder`` with the tests that they fail. Returns
    (game_id, published, failed_tests) for all games.
    """
    load = load_job.run_load(raw, rules)
    tested = materialize(tested_games(load.games, load.moves), "tested-games")
    passes = F.col("failed_tests") == ""
    held_back = tested.where(~passes)
    replace_files(held_back, f"{folder}/quarantined_games")
    catalog.replace_table(tested.where(passes).select(*S.GAME_COLUMNS), f"{database}.chess_games")
    ids = small_side(held_back.select("game_id"), purpose="held-back-games")
    catalog.replace_table(load.moves.join(ids, "game_id", "left_anti").select(*S.MOVE_COLUMNS), f"{database}.chess_moves")
    return tested.select("game_id", passes.alias("published"), "failed_tests")


def append_export(games: DataFrame, moves: DataFrame, raw: DataFrame, folder: str, rules: LoadRules = LoadRules()) -> DataFrame:
    """Repair the warehouse tables ``games`` and ``moves`` and add the games of the export ``raw``.

    The results are the tables ``games`` and ``moves`` in ``folder``, beside what the repair takes out.
    New ids go on after the largest ones that the old tables hold anywhere, rows taken out included,
    so no new game ever meets the moves of an old one. Old rows are written once: the repair replaces
    both tables, then the new rows are appended to them.

    Returns the resulting games with their number of ``plies`` and whether they came with the export.
    """
    last_game, last_move = (
        games.agg(F.max("game_id").alias("game"), F.lit(None).cast("bigint").alias("move"))
        .unionByName(moves.agg(F.max("game_id").alias("game"), F.max("move_id").alias("move")))
        .agg(F.coalesce(F.max("game"), F.lit(-1)), F.coalesce(F.max("move"), F.lit(-1)))
        .first()
    )
    load = load_job.run_load(raw, rules)
    repair_and_write(games, moves, folder)
    new_game = (F.col("game_id") + last_game + 1).alias("game_id")
    new_games = load.games.select(new_game, *S.GAME_COLUMNS[1:])
    new_moves = load.moves.withColumns({"move_id": F.col("move_id") + last_move + 1, "game_id": new_game})
    new_games.write.mode("append").parquet(f"{folder}/games")
    new_moves.select(*S.MOVE_COLUMNS).write.mode("append").parquet(f"{folder}/moves")

    spark = raw.sparkSession
    plies = spark.read.schema(S.CHESS_MOVES).parquet(f"{folder}/moves").groupBy("game_id").agg(F.count("*").alias("plies"))
    return (
        spark.read.schema(S.CHESS_GAMES)
        .parquet(f"{folder}/games")
        .join(plies, "game_id", "left")
        .select(*S.GAME_COLUMNS, F.coalesce("plies", F.lit(0)).alias("plies"), (F.col("game_id") > last_game).alias("is_new"))
    )


# SQL statements of the results, used by the tests (DuckDB dialect).
PUBLISH_CHECKED_LOAD_SQL = f"""
with games as ({LOAD_GAMES_SQL}), loaded_moves as ({LOAD_MOVES_SQL}), staged as (
    select game_id, move_num, player, piece_name, capture, castling, pawn_promotion,
        case when move like 'K%' then replace(replace(move, '+', ''), '#', '') else move end as move,
        case when move like 'K%' and (move like '%+' or move like '%#') then 0 else position end as position
    from loaded_moves
), ends as (
    select *, max(move_num) over (partition by game_id) as last_ply from staged
), failures as (
    select game_id, 'not_null' as test from games
    where event is null or result is null or opening is null or tournament is null
    union select game_id, 'first_move_by_king_queen_rook_or_bishop' from staged where move_num = 1 and piece_name not in (5, 6)
    union select game_id, 'pawn_promotion_made_by_not_a_pawn' from staged where piece_name <> 6 and pawn_promotion <> 0
    union select game_id, 'capture_limit_total' from staged where capture group by game_id having count(*) > 30
    union select game_id, 'capture_limit_per_player' from staged where capture group by game_id, player having count(*) > 15
    union select game_id, 'castling_limit_total' from staged where castling <> 0 group by game_id having count(*) > 2
    union select game_id, 'pawn_promotion_limit_total' from staged where pawn_promotion <> 0 group by game_id having count(*) > 16
    union select game_id, 'one_checkmate_per_game' from staged where position = 2 group by game_id having count(*) > 1
    union select game_id, 'checkmate_is_last_move' from ends where (position = 2 or move like '%#') and move_num <> last_ply
)
select game_id, count(test) = 0 as published, coalesce(string_agg(test, ',' order by test), '') as failed_tests
from games left join failures using (game_id) group by game_id
"""

APPEND_EXPORT_TO_WAREHOUSE_SQL = REPAIRED_TABLES_CTES + f"""
, new_games as ({LOAD_GAMES_SQL}), new_moves as ({LOAD_MOVES_SQL}), last_id as (
    select coalesce(max(game_id), -1) as game_id from (select game_id from chess_games union all select game_id from chess_moves)
), games as (
    select *, false as is_new from repaired_games
    union all
    select n.game_id + last_id.game_id + 1, n.* exclude (game_id), true from new_games n, last_id
), plies as (
    select game_id, count(*) as plies from (
        select game_id from repaired_moves
        union all
        select n.game_id + last_id.game_id + 1 from new_moves n, last_id
    ) group by game_id
)
select game_id, event, result, utcdate, opening, termination, tournament, coalesce(plies, 0) as plies, is_new
from games left join plies using (game_id)
"""
