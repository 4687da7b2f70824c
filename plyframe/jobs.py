"""Named jobs: each takes a session and the folder holding the Parquet tables
(``game_records``, ``chess_games``, ``chess_moves``) and returns the job's result.

Jobs with side effects (exports, catalog tables, quarantine tables, streams) write under
the shared folder named by ``spark.checkpoint.dir``, in a sub-folder of their own for each
input folder. Running a job again replaces its outputs; a stream goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.plans import annotated, community, deliveries, levels, load_job, openings, patterns, periods, players, publish, quality, raw_reports, reports, staging, warehouse
from plyframe.sources import catalog, csv_io
from plyframe.sources.tables import materialize, read_stored, read_table, replace_files, table_path
from plyframe.session import output_folder
from plyframe.streaming import complete_games as stream_joins
from plyframe.streaming import landing

WAREHOUSE_DB = "marts"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export with its declared types; files may store ``ingested_at`` without a zone."""
    return spark.read.schema(S.GAME_RECORDS).parquet(table_path(folder, "game_records"))


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chess_games")


def _moves(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chess_moves")


# ---------------------------------------------------------------- load job


def publish_load(spark: SparkSession, raw: DataFrame, exports: str, min_opening_count: int = 1500) -> load_job.LoadResult:
    """Filter the raw records once and replace the catalog tables ``marts.chess_games`` and
    ``marts.chess_moves``, and their gzipped CSV exports in the folder ``exports``. The exports are made
    from the tables, so the movetext is split once. Returns the tables."""
    result = load_job.run_load(raw, load_job.LoadRules(min_opening_count=min_opening_count))
    games = catalog.replace_table(result.games, f"{WAREHOUSE_DB}.chess_games")
    moves = catalog.replace_table(result.moves, f"{WAREHOUSE_DB}.chess_moves")
    csv_io.write_csv(games, f"{exports}/chess_games", "game_id", compression="gzip")
    csv_io.write_csv(moves, f"{exports}/chess_moves", "move_id", compression="gzip")
    return load_job.LoadResult(games=games, moves=moves, lines=result.lines)


def run_load_job(spark: SparkSession, folder: str) -> load_job.LoadResult:
    return publish_load(spark, _raw(spark, folder), output_folder(spark, "load", folder))


def load_raw_export(spark: SparkSession, export: str) -> DataFrame:
    """The load job from a raw CSV export at ``export``; returns the games with their number of plies."""
    raw = csv_io.read_raw_export(spark, export, S.LOAD_COLUMNS)
    return load_job.games_from_lines(publish_load(spark, raw, output_folder(spark, "load", export)).lines, "plies")


def load_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games table published by the load job."""
    return run_load_job(spark, folder).games


def load_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves table published by the load job."""
    return run_load_job(spark, folder).moves


def load_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return load_job.funnel_report(_raw(spark, folder))


def publish_checked_load(spark: SparkSession, folder: str) -> DataFrame:
    """The load job with the data tests before publishing; returns every game with the tests it fails."""
    return deliveries.publish_checked_load(_raw(spark, folder), WAREHOUSE_DB, output_folder(spark, "checked-load", folder))


def append_export_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse tables, repaired, with the games and moves of the export under fresh ids."""
    target = output_folder(spark, "appended-warehouse", folder)
    return deliveries.append_export(_games(spark, folder), _moves(spark, folder), _raw(spark, folder), target)


# ---------------------------------------------------------------- warehouse repair


def _repaired(spark: SparkSession, folder: str, with_moves: bool = True):
    moves = _moves(spark, folder) if with_moves else None
    return warehouse.repair_and_write(_games(spark, folder), moves, output_folder(spark, "repaired", folder))


def dedupe_warehouse_games(spark: SparkSession, folder: str) -> DataFrame:
    games, _ = _repaired(spark, folder, with_moves=False)
    return games.kept


def dedupe_warehouse_moves(spark: SparkSession, folder: str) -> DataFrame:
    _, moves = _repaired(spark, folder)
    return moves.kept


def repaired_games(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.repair_games(_games(spark, folder)).kept


def repaired_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Repaired games and moves, without writing the quarantined rows."""
    g = repaired_games(spark, folder)
    return g, warehouse.repair_moves(_moves(spark, folder), g).kept


# ---------------------------------------------------------------- staging models


def stage_games(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_games(_games(spark, folder))


def stage_moves(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_moves(_moves(spark, folder))


def last_move(spark: SparkSession, folder: str) -> DataFrame:
    g, m = repaired_tables(spark, folder)
    return staging.last_move(staging.stage_games(g), staging.stage_moves(m))


def mirror_castling(spark: SparkSession, folder: str) -> DataFrame:
    _, m = repaired_tables(spark, folder)
    return staging.mirror_castling(m)


def win_with_less_captures(spark: SparkSession, folder: str) -> DataFrame:
    g, m = repaired_tables(spark, folder)
    return staging.win_with_less_captures(g, m)


def last_move_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    return staging.last_move_piece_counts(last_move(spark, folder))


# ---------------------------------------------------------------- quality checks


def _staged_moves(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_moves(_moves(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(_games(spark, folder), _moves(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_games(spark, folder), _moves(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(_games(spark, folder), _moves(spark, folder))


def check_chess_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_chess_rules(_staged_moves(spark, folder))


def check_orphan_moves(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_orphan_moves(_games(spark, folder), _moves(spark, folder))


def check_equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_equal_rowcount(last_move(spark, folder), staging.stage_games(_games(spark, folder)))


def check_row_limit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_row_limit(_games(spark, folder), _moves(spark, folder))


def check_capture_limit_total(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_capture_limit_total(_staged_moves(spark, folder))


def check_capture_limit_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_capture_limit_per_player(_staged_moves(spark, folder))


def check_castling_limit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_castling_limit(_staged_moves(spark, folder))


def check_promotion_limit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_promotion_limit(_staged_moves(spark, folder))


def check_one_checkmate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_one_checkmate(_staged_moves(spark, folder))


def check_checkmate_is_last(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_checkmate_is_last(_staged_moves(spark, folder))


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 68 declared tests over the five staging models; the staged moves and the
    repaired tables are written once and shared by every test."""
    staged_games = staging.stage_games(_games(spark, folder))
    staged_moves = materialize(_staged_moves(spark, folder), "suite-staged-moves")
    g, m = _repaired(spark, folder)
    return quality.quality_suite(
        staged_games,
        staged_moves,
        staging.last_move(staging.stage_games(g.kept), staging.stage_moves(m.kept)),
        staging.mirror_castling(m.kept),
        staging.win_with_less_captures(g.kept, m.kept),
    )


# ---------------------------------------------------------------- warehouse reports


def opening_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.opening_length_stats(*repaired_tables(spark, folder))


def opening_results(spark: SparkSession, folder: str) -> DataFrame:
    return reports.opening_results(repaired_games(spark, folder))


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_summary(*repaired_tables(spark, folder))


def game_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.game_length_histogram(repaired_tables(spark, folder)[1])


def castling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.castling_stats(repaired_tables(spark, folder)[1])


def checkmate_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return reports.checkmate_pieces(repaired_tables(spark, folder)[1])


def promotion_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promotion_stats(repaired_tables(spark, folder)[1])


def first_move_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_move_popularity(*repaired_tables(spark, folder))


def termination_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return reports.termination_by_event(repaired_games(spark, folder))


def move_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.move_token_frequency(repaired_tables(spark, folder)[1])


def piece_usage_by_ply(spark: SparkSession, folder: str) -> DataFrame:
    return reports.piece_usage_by_ply(repaired_tables(spark, folder)[1])


# ---------------------------------------------------------------- raw export reports


def unmapped_events(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.unmapped_events(_raw(spark, folder))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.landing_audit(_raw(spark, folder))


def player_repertoire(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.player_repertoire(_raw(spark, folder))


def player_activity(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.player_activity(_raw(spark, folder))


def win_rate_by_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.win_rate_by_rating_gap(_raw(spark, folder))


def daily_games(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.daily_games(_raw(spark, folder))


def opening_tree(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.opening_tree(_raw(spark, folder))


def movetext_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.movetext_length_summary(_raw(spark, folder))


def opening_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.opening_frequency(_raw(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.column_profile(_raw(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.preview_rows(_raw(spark, folder))


def malformed_moves(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.malformed_moves(_moves(spark, folder))


def move_parts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.move_parts(_moves(spark, folder))


def approx_distinct_players_daily(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.approx_distinct_players_daily(_raw(spark, folder))


def approx_movetext_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.approx_movetext_quantiles(_raw(spark, folder))


def approx_top_openings(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.approx_top_openings(_raw(spark, folder))


# ---------------------------------------------------------------- annotated games and openings


def load_annotated_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table of plies with engine evaluations, from the games that the load job drops."""
    plies = annotated.annotated_plies(_raw(spark, folder)).select(*annotated.PLY_COLUMNS)
    return replace_files(plies, output_folder(spark, "annotated-moves", folder))


def evaluation_loss_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return annotated.evaluation_loss_by_rating(annotated.annotated_plies(_raw(spark, folder)))


def player_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return annotated.player_accuracy(annotated.annotated_plies(_raw(spark, folder)))


def time_trouble(spark: SparkSession, folder: str) -> DataFrame:
    return annotated.time_trouble(annotated.annotated_plies(_raw(spark, folder)))


def opening_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return openings.opening_transitions(publish.kept_landed_lines(_raw(spark, folder)))


def opening_novelties(spark: SparkSession, folder: str) -> DataFrame:
    return openings.opening_novelties(publish.kept_landed_lines(_raw(spark, folder)))


def results_cube(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.results_cube(publish.kept_landed_lines(_raw(spark, folder)))


def frequent_move_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.frequent_move_patterns(publish.kept_landed_lines(_raw(spark, folder)))


def similar_repertoires(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.similar_repertoires(_raw(spark, folder))


# ---------------------------------------------------------------- publishing


def export_moves_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the moves table as a header CSV folder (move_id first) and read it back."""
    path = f"{output_folder(spark, 'moves-export', folder)}/chess_moves"
    return publish.export_and_read_back(_moves(spark, folder), path, "move_id", S.CHESS_MOVES)


def publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace the five staging views over the warehouse tables in ``folder``."""
    games = f"parquet.`{folder.rstrip('/')}/chess_games.parquet`"
    moves = f"parquet.`{folder.rstrip('/')}/chess_moves.parquet`"
    return publish.publish_staging_views(spark, games, moves)


def upsert_landed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the kept landed lines into the table of landed games; returns its games."""
    root = output_folder(spark, "landed-games", folder)
    return publish.merge_landed_lines(spark, root, publish.kept_landed_lines(_raw(spark, folder)))


def load_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV folders ``chess_games`` and ``chess_moves`` in ``folder`` into the catalog."""
    return publish.load_warehouse_tables(spark, f"{folder}/chess_games", f"{folder}/chess_moves")


# ---------------------------------------------------------------- streaming


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_stream(spark, f"{folder.rstrip('/')}/game_records*.parquet")


def _run_to_table(spark: SparkSession, folder: str, name: str, start) -> str:
    """Process what has landed since the last call, from the job's own checkpoint; returns its table."""
    target = landing.StreamTarget.under(output_folder(spark, name, folder))
    landing.run(start(_landing(spark, folder), target))
    return target.output


def stream_load_games(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_run_to_table(spark, folder, "stream-load-games", landing.start_load_games))


def stream_load_moves(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_run_to_table(spark, folder, "stream-load-moves", landing.start_load_moves))


def stream_complete_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games of the warehouse tables, read as two streams, of which every ply has landed."""
    target = landing.StreamTarget.under(output_folder(spark, "stream-complete-games", folder))
    games, moves = (
        stream_joins.table_stream(spark, f"{folder.rstrip('/')}/{name}*.parquet", schema)
        for name, schema in (("chess_games", S.CHESS_GAMES), ("chess_moves", S.CHESS_MOVES))
    )
    landing.run(stream_joins.start_matches(games, moves, target))
    return stream_joins.complete_games(read_stored(spark, target.output, stream_joins.MATCHES))


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines go to a quarantine table; the per-file, per-rule counts are returned."""
    _run_to_table(spark, folder, "stream-quarantine", landing.start_quarantine)
    return spark.read.parquet(_run_to_table(spark, folder, "stream-rejects", landing.start_reject_counts))


def stream_opening_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_run_to_table(spark, folder, "stream-openings", landing.start_opening_counts))


def stream_games_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_run_to_table(spark, folder, "stream-hourly", landing.start_games_per_hour))


def stream_player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_to_table(spark, folder, "stream-starts", landing.start_player_starts)
    starts = spark.read.schema(landing.PLAYER_STARTS).parquet(out).dropDuplicates(["game_key", "player"])
    return landing.player_sessions(starts)


# ---------------------------------------------------------------- players


def player_components(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_components(_raw(spark, folder))


def player_strength_fit(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_strength_fit(_raw(spark, folder))


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_rating_history(_raw(spark, folder))


def _used_games(spark: SparkSession, folder: str) -> DataFrame:
    """Finished games of two accounts, written once for jobs that read them again and again."""
    return materialize(players.used_games(_raw(spark, folder)), "used-games")


def form_before_game(spark: SparkSession, folder: str) -> DataFrame:
    games = _used_games(spark, folder)
    return community.form_before_game(games, players.rating_history(games))


def rating_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return levels.rating_level_shifts(players.used_games(_raw(spark, folder)))


def players_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Stores one summary a day and answers every period from them."""
    path = f"{output_folder(spark, 'daily-players', folder)}/sketches"
    return periods.players_in_any_period(replace_files(periods.daily_sketches(_raw(spark, folder)), path))


def player_prestige(spark: SparkSession, folder: str) -> DataFrame:
    return community.player_prestige(_used_games(spark, folder))


def steps_to_champion(spark: SparkSession, folder: str) -> DataFrame:
    return community.steps_to_champion(_used_games(spark, folder))


def player_cores(spark: SparkSession, folder: str) -> DataFrame:
    return community.player_cores(_raw(spark, folder).select(F.col("White").alias("white"), F.col("Black").alias("black")))


def result_predictor(spark: SparkSession, folder: str) -> DataFrame:
    return players.result_predictor(_raw(spark, folder))
