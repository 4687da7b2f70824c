"""Reports over the raw export (one row per landed line, copies included) and over the
stored move tokens.

Reports that count games use each landed line once: copies are collapsed by a
``dropDuplicates`` on the landing key, a partial/final aggregate, so a line landed many
times is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe import schemas as S
from plyframe.functions import games as G
from plyframe.functions import notation as N
from plyframe.operators import filters, profiling, sketches
from plyframe.operators.filters import LoadRules
from plyframe.plans.load_job import EVENT_CLASS_CASE_SQL, FILTERED_LINES_SQL

LANDING_KEY = ["source_file", "source_line"]


def landed_lines(raw: DataFrame) -> DataFrame:
    """Each landed line once (its exact copies dropped)."""
    return raw.dropDuplicates(LANDING_KEY)


def sides(lines: DataFrame) -> DataFrame:
    """Two rows per line, one for each account: (player, is_white, score from that side)."""
    both = F.array(
        F.struct(F.col("White").alias("player"), F.lit(True).alias("is_white")),
        F.struct(F.col("Black").alias("player"), F.lit(False).alias("is_white")),
    )
    return lines.select("*", F.inline(both)).where(F.col("player").isNotNull())


def unmapped_events(raw: DataFrame) -> DataFrame:
    ev = F.col("Event")
    return (
        raw.where(ev.isNull() | ~G.is_mapped_event(ev))
        .groupBy(ev.alias("raw_event"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("tournament", G.tournament("raw_event"))
    )


def landing_audit(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per landed file: rows, distinct lines, copies, landing span, bad dates, late lines."""
    per_line = raw.groupBy(*LANDING_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.any_value("UTCDate").alias("UTCDate"),
    )
    played = G.parse_date("UTCDate")
    late = played.isNotNull() & (F.col("first_ingested") > F.date_add(played, late_after_days).cast("timestamp"))
    out = per_line.groupBy("source_file").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
        F.count_if(played.isNull()).alias("bad_dates"),
        F.count_if(late).alias("late_lines"),
    )
    return out.select(
        "source_file",
        F.col("row_count").cast("bigint"),
        "distinct_lines",
        (F.col("row_count") - F.col("distinct_lines")).cast("bigint").alias("copies"),
        "first_ingested",
        "last_ingested",
        "bad_dates",
        "late_lines",
    )


def player_repertoire(raw: DataFrame, top: int = 3) -> DataFrame:
    """Each account's most played openings as White (ties by name), up to ``top``."""
    counts = (
        landed_lines(raw)
        .where(F.col("White").isNotNull() & F.col("Opening").isNotNull())
        .groupBy(F.col("White").alias("player"), F.col("Opening").alias("opening"))
        .agg(F.count(F.lit(1)).alias("games"))
    )
    w = Window.partitionBy("player").orderBy(F.col("games").desc(), F.col("opening").asc())
    return (
        counts.withColumn("opening_rank", F.row_number().over(w))
        .where(F.col("opening_rank") <= top)
        .select("player", F.col("opening_rank").cast("int"), "opening", "games")
    )


def player_activity(raw: DataFrame) -> DataFrame:
    s = sides(landed_lines(raw))
    r, white = F.col("Result"), F.col("is_white")
    won = ((r == "1-0") & white) | ((r == "0-1") & ~white)
    lost = ((r == "0-1") & white) | ((r == "1-0") & ~white)
    return s.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(white).alias("as_white"),
        F.count_if(won).alias("wins"),
        F.count_if(lost).alias("losses"),
        F.count_if(r == "1/2-1/2").alias("draws"),
    )


def win_rate_by_rating_gap(raw: DataFrame, width: int = 100) -> DataFrame:
    lines = landed_lines(raw).where(
        F.col("WhiteElo").isNotNull() & F.col("BlackElo").isNotNull() & F.col("Result").isin(*S.RESULTS)
    )
    gap = F.col("WhiteElo") - F.col("BlackElo")
    bucket = (F.lit(width) * F.floor(gap / width)).cast("int")
    r = F.col("Result")
    return lines.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"),
        ((F.count_if(r == "1-0") + F.lit(0.5) * F.count_if(r == "1/2-1/2")) / F.count(F.lit(1))).alias("white_score"),
    )


def daily_games(raw: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Loaded games per day of play and speed class (counts need no ids, so the load
    rules are applied and counted directly)."""
    kept = filters.apply_load_rules(raw.select("Event", "Result", "UTCDate", "Opening", "Termination", "AN"), rules)
    return kept.groupBy(G.parse_date("UTCDate").alias("utcdate"), G.event_class("Event").alias("event")).agg(
        F.count(F.lit(1)).alias("games")
    )


def opening_tree(raw: DataFrame, max_depth: int = 6, rules: LoadRules = LoadRules()) -> DataFrame:
    """For every prefix of the first 1..max_depth plies of the loaded games: how many games
    start with it and how they ended.

    Each loaded game yields at most ``max_depth`` prefix rows straight from its token
    array, so the moves table is never exploded; hot prefixes combine map-side.
    """
    kept = filters.apply_load_rules(raw.select("Event", "Result", "UTCDate", "Opening", "Termination", "AN"), rules)
    toks = kept.select("Result", N.tokens("AN").alias("t"))
    prefixes = toks.select(
        "Result",
        "t",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(max_depth), F.size("t")))).alias("depth"),
    ).select(
        "Result", F.col("depth").cast("int"), F.array_join(F.slice("t", 1, F.col("depth")), " ").alias("prefix")
    )
    r = F.col("Result")
    return prefixes.groupBy("depth", "prefix").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(r == "1-0").alias("white_wins"),
        F.count_if(r == "0-1").alias("black_wins"),
        F.count_if(r == "1/2-1/2").alias("draws"),
    )


def movetext_length_summary(raw: DataFrame) -> DataFrame:
    return profiling.length_summary(raw, F.col("AN"))


def opening_frequency(raw: DataFrame) -> DataFrame:
    return profiling.frequency(raw, "Opening", "opening", "games")


def column_profile(raw: DataFrame) -> DataFrame:
    return profiling.column_profile(raw)


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    return profiling.preview(raw, LANDING_KEY, n)


def malformed_moves(moves: DataFrame) -> DataFrame:
    return moves.where(~N.is_well_formed("move")).select("move_id", "game_id", "move_num", "move")


def move_parts(moves: DataFrame) -> DataFrame:
    distinct = moves.where(F.col("move").isNotNull()).select("move").distinct()
    return distinct.select("move", N.move_parts("move").alias("parts"))


# Probabilities reported by the movetext quantile sketch.
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_distinct_players_daily(raw: DataFrame) -> DataFrame:
    dated = raw.withColumn("utcdate", G.parse_date("UTCDate")).where(F.col("utcdate").isNotNull())
    s = sides(dated)
    return sketches.approx_distinct_by(s, ["utcdate"], F.col("player")).withColumnRenamed("estimate", "players_estimate")


def approx_movetext_quantiles(raw: DataFrame) -> DataFrame:
    q = sketches.approx_quantiles(raw, F.length("AN"), QUANTILE_PROBABILITIES)
    return q.select(F.col("q").cast("double"), F.col("estimate").cast("int").alias("length_estimate"))


def approx_top_openings(raw: DataFrame, min_share: float = 0.02) -> DataFrame:
    hh = sketches.heavy_hitters(raw, "Opening", min_share)
    return hh.select(F.col("Opening").alias("opening"), F.col("count").cast("double").alias("games_estimate"))


# SQL statement of the result, used by the tests (DuckDB dialect) over the raw export and the stored moves.
_EVENT_KEYS = (
    "' Classical ', 'Classical ', ' Classical tournament ', ' Correspondence ', ' Blitz ', 'Blitz ', "
    "' Blitz tournament ', 'Blitz tournament ', ' Bullet ', 'Bullet ', ' Bullet tournament '"
)
_LINES = """
with lines as (
    select * from (
        select *, row_number() over (partition by source_file, source_line order by ingested_at) as copy_no
        from game_records
    ) where copy_no = 1
)
"""

UNMAPPED_EVENTS_SQL = f"""
select Event as raw_event, count(*) as records, contains(Event, 'tournament') as tournament
from game_records where Event is null or Event not in ({_EVENT_KEYS})
group by Event
"""

LANDING_AUDIT_SQL = """
with per_line as (
    select source_file, source_line, count(*) as copies, min(ingested_at) as first_ingested,
        max(ingested_at) as last_ingested, any_value(UTCDate) as UTCDate
    from game_records group by source_file, source_line
), dated as (
    select *, cast(try_strptime(UTCDate, '%Y.%m.%d') as date) as played from per_line
)
select source_file, cast(sum(copies) as bigint) as row_count, count(*) as distinct_lines,
    cast(sum(copies) - count(*) as bigint) as copies,
    min(first_ingested) as first_ingested, max(last_ingested) as last_ingested,
    count(*) filter (where played is null) as bad_dates,
    count(*) filter (where played is not null and first_ingested > cast(played + interval 2 day as timestamp))
        as late_lines
from dated group by source_file
"""

PLAYER_REPERTOIRE_SQL = _LINES + """
, counts as (
    select White as player, Opening as opening, count(*) as games from lines
    where White is not null and Opening is not null group by White, Opening
)
select player, opening_rank, opening, games from (
    select *, cast(row_number() over (partition by player order by games desc, opening asc) as integer)
        as opening_rank
    from counts
) where opening_rank <= 3
"""

PLAYER_ACTIVITY_SQL = _LINES + """
, sides as (
    select White as player, true as is_white, Result from lines where White is not null
    union all
    select Black as player, false as is_white, Result from lines where Black is not null
)
select player, count(*) as games, count(*) filter (where is_white) as as_white,
    count(*) filter (where (Result = '1-0' and is_white) or (Result = '0-1' and not is_white)) as wins,
    count(*) filter (where (Result = '0-1' and is_white) or (Result = '1-0' and not is_white)) as losses,
    count(*) filter (where Result = '1/2-1/2') as draws
from sides group by player
"""

WIN_RATE_BY_RATING_GAP_SQL = _LINES + """
select cast(100 * floor((WhiteElo - BlackElo) / 100) as integer) as bucket, count(*) as games,
    (count(*) filter (where Result = '1-0') + 0.5 * count(*) filter (where Result = '1/2-1/2')) / count(*)
        as white_score
from lines
where WhiteElo is not null and BlackElo is not null and Result in ('1-0', '0-1', '1/2-1/2')
group by 1
"""

MOVETEXT_LENGTH_SUMMARY_SQL = """
select count(*) as n, avg(length(AN)) as mean, stddev_samp(length(AN)) as std,
    cast(min(length(AN)) as integer) as min_len,
    quantile_cont(length(AN), 0.25) as q25, quantile_cont(length(AN), 0.5) as q50,
    quantile_cont(length(AN), 0.75) as q75, cast(max(length(AN)) as integer) as max_len
from game_records where AN is not null
"""

OPENING_FREQUENCY_SQL = """
select Opening as opening, count(*) as games from game_records where Opening is not null group by Opening
"""

PREVIEW_ROWS_SQL = """
select * from game_records order by source_file, source_line limit 5
"""

MALFORMED_MOVES_SQL = r"""
select move_id, game_id, move_num, move from chess_moves
where move is null
   or not regexp_full_match(move, '(?:[KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](?:=[QRBN])?|O-O(?:-O)?)[+#]?')
"""

MOVE_PARTS_SQL = r"""
with d as (select distinct move from chess_moves where move is not null),
p as (
    select move, regexp_full_match(move, '([KQRBN]?)[a-h]?[1-8]?([a-h]?x)?[a-h][1-8](=[QRBN])?([+#])?') as ok,
        regexp_extract(move, '^([KQRBN]?)[a-h]?[1-8]?([a-h]?x)?[a-h][1-8](=[QRBN])?([+#])?$',
                       ['piece', 'capture', 'promotion', 'suffix']) as g
    from d
)
select move,
    case when ok then struct_pack(piece := g.piece, capture := nullif(g.capture, ''),
                                  promotion := nullif(g.promotion, ''), suffix := nullif(g.suffix, ''))
    end as parts
from p
"""

DAILY_GAMES_SQL = FILTERED_LINES_SQL.format(min_opening_count=1500) + f"""
select cast(try_strptime(UTCDate, '%Y.%m.%d') as date) as utcdate, {EVENT_CLASS_CASE_SQL} as event,
    count(*) as games
from kept group by 1, 2
"""

OPENING_TREE_SQL = FILTERED_LINES_SQL.format(min_opening_count=1500) + r"""
, toks as (
    select Result, string_split(regexp_replace(AN, '[0-9]+\. | 1-0| 0-1| 1/2-1/2| \*', '', 'g'), ' ') as t
    from kept
), prefixes as (
    select Result, t, unnest(range(1, least(6, len(t)) + 1)) as depth from toks
)
select cast(depth as integer) as depth, array_to_string(t[1:depth], ' ') as prefix, count(*) as games,
    count(*) filter (where Result = '1-0') as white_wins,
    count(*) filter (where Result = '0-1') as black_wins,
    count(*) filter (where Result = '1/2-1/2') as draws
from prefixes group by 1, 2
"""
