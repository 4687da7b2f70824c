"""Row filters of the load job: value exclusion, length band, pattern reject, rare values.

The rules run in a fixed order, and the order matters: the rare-opening rule counts
openings among rows that passed the first three rules, before the long-game rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.operators.joins import join_small


@dataclass(frozen=True)
class LoadRules:
    """Thresholds of the load job's filter rules."""

    excluded_results: tuple[str, ...] = ("*",)
    excluded_terminations: tuple[str, ...] = ("Abandoned", "Rules infraction")
    min_length_exclusive: int = 50
    reject_substring: str = "[%eval"
    min_opening_count: int = 1500
    max_length: int = 540


# Stage names of the rules, in the order they run.
AMBIGUOUS_RESULTS = "ambiguous_results"
SHORT_GAMES = "short_games"
EVAL_ANNOTATIONS = "eval_annotations"
RARE_OPENINGS = "rare_openings"
LONG_GAMES = "long_games"
RULE_ORDER = (AMBIGUOUS_RESULTS, SHORT_GAMES, EVAL_ANNOTATIONS, RARE_OPENINGS, LONG_GAMES)


def keeps_result(rules: LoadRules, result: str = "Result", termination: str = "Termination") -> Column:
    """Rule 1: drop unfinished results and abandoned or irregular games; NULL values pass."""
    return ~F.coalesce(F.col(result).isin(*rules.excluded_results), F.lit(False)) & ~F.coalesce(
        F.col(termination).isin(*rules.excluded_terminations), F.lit(False)
    )


def keeps_long_enough(rules: LoadRules, an: str = "AN") -> Column:
    """Rule 2: movetext longer than the minimum; NULL movetext is dropped (stated as a
    not-null test so the scan can skip NULL movetext)."""
    return F.col(an).isNotNull() & (F.length(an) > rules.min_length_exclusive)


def keeps_unannotated(rules: LoadRules, an: str = "AN") -> Column:
    """Rule 3: drop movetext carrying engine evaluations."""
    return ~F.coalesce(F.col(an).contains(rules.reject_substring), F.lit(False))


def keeps_short_enough(rules: LoadRules, an: str = "AN") -> Column:
    """Rule 5: movetext of at most the maximum length."""
    return F.coalesce(F.length(an) <= rules.max_length, F.lit(False))


def first_failed_row_rule(rules: LoadRules, include_long: bool = True) -> Column:
    """Name of the first row-local rule (1, 2, 3 and optionally 5) a row fails, else NULL."""
    out = (
        F.when(~keeps_result(rules), F.lit(AMBIGUOUS_RESULTS))
        .when(~keeps_long_enough(rules), F.lit(SHORT_GAMES))
        .when(~keeps_unannotated(rules), F.lit(EVAL_ANNOTATIONS))
    )
    if include_long:
        out = out.when(~keeps_short_enough(rules), F.lit(LONG_GAMES))
    return out


def rare_values(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Values of ``column`` occurring fewer than ``min_count`` times; NULL is never rare."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") < min_count)
        .select(column)
    )


def drop_rare_values(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Drop rows whose ``column`` value occurs fewer than ``min_count`` times in ``df``.

    Counting is a partial-then-final aggregate, so a hot value never lands whole in one
    task, and the rare set is joined back as a size-checked broadcast.
    """
    return join_small(df, rare_values(df, column, min_count), column, "left_anti", purpose="rare-values")


def apply_load_rules(raw: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Rules 1 to 5 of the load job, in order."""
    first3 = raw.where(keeps_result(rules) & keeps_long_enough(rules) & keeps_unannotated(rules))
    first4 = drop_rare_values(first3, "Opening", rules.min_opening_count)
    return first4.where(keeps_short_enough(rules))
