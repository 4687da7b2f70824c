"""Temperature mixing of sources, realised as permutations of blocks under a token budget.

Each source's share of the tokens is raised to an exponent between 0 (all sources equal) and 1 (as
they are) and normalised. The exponent is found by bisection: the flattest mix that repeats no
source more often than allowed, or the one that has a given entropy.

A source is then read in passes. Its documents lie in blocks, every pass reads the blocks in another
order, and the last pass stops when the source's budget is used up. A block takes up as much of the
mixed stream as its tokens are of all that are read of its source, and its documents are spread over
that stretch by a hash. So each source flows evenly, and every stretch of the stream has the wanted weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.operators.joins import join_small
from plyframe.sources.tables import materialize

BLOCKS = 1024


def text_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of a text, none if it is null: a measure of tokens that needs no vocabulary and suits
    languages without blanks between words."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")


def weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised powers of the shares; a source without tokens has weight 0."""
    total = sum(tokens.values())
    powers = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    return {s: p / (sum(powers.values()) or 1) for s, p in powers.items()}


def entropy(mix: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in mix.values() if w)


def passes(tokens: dict[str, int], mix: dict[str, float], budget: float | None = None) -> dict[str, float]:
    """How often each source is read. Without a budget it is the least that reads every source once."""
    if budget is None:
        budget = max((n / mix[s] for s, n in tokens.items() if n), default=0)
    return {s: budget * mix[s] / n if n else 1.0 for s, n in tokens.items()}


def flattest(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] for which ``holds``, which stays true above it; else 1."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def choose_exponent(
    tokens: dict[str, int], repeat_limit: float = 2.0, target_entropy: float | None = None, budget: float | None = None
) -> float:
    """The exponent whose mix has ``target_entropy`` (in nats), or else stays within ``repeat_limit``."""
    if target_entropy is not None:
        return flattest(lambda x: entropy(weights(tokens, x)) <= target_entropy)
    return flattest(lambda x: max(passes(tokens, weights(tokens, x), budget).values(), default=0) <= repeat_limit)


def source_key(source_col: str) -> Column:
    """A source's name as a join key that is never null; documents without a source are one of their own."""
    return F.coalesce(F.concat(F.lit("source:"), F.col(source_col)), F.lit("none"))


def block_of(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(BLOCKS)).cast("int")


def plan_mix(
    docs: DataFrame,
    tokens: Column,
    repeat_limit: float = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """(mix_key, mix_block, mix_weight, mix_reads): when each block of each source is read, as an array of
    (pass, start, length), in shares of the mixed stream. At most ``BLOCKS`` rows a source, however many
    documents it has.

    ``budget`` is in tokens. Without one every document is read at least once.
    """
    keyed = docs.select(source_key(source_col).alias("mix_key"), block_of(id_col).alias("mix_block"), tokens.alias("tokens"))
    sizes = materialize(keyed.groupBy("mix_key", "mix_block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    # One row per source: sources are named collections, not documents.
    totals = {row.mix_key: row.tokens for row in sizes.groupBy("mix_key").agg(F.sum("tokens").alias("tokens")).collect()}
    mix = weights(totals, choose_exponent(totals, repeat_limit, target_entropy, budget)) if totals else {}
    spark = docs.sparkSession
    reads = passes(totals, mix, budget)
    wanted = spark.createDataFrame(
        [(s, mix[s], reads[s], float(totals[s])) for s in totals], "mix_key string, weight double, passes double, total double"
    )
    in_order = "over (partition by mix_key, pass order by xxhash64(mix_key, pass, mix_block), mix_block)"
    planned = (
        sizes.join(F.broadcast(wanted), "mix_key")
        .withColumn("pass", F.explode(F.expr("sequence(0, cast(greatest(ceil(passes - 1e-9), 1) as int) - 1)")))
        .selectExpr(
            "*",
            f"sum(tokens) {in_order} - tokens as before",
        )
        # A block of the last pass is read if its middle lies within what is left of the budget.
        .where("pass + 1 <= passes + 1e-9 or before + tokens / 2 <= (passes - pass) * total")
        # Sources without tokens are spread over the whole stream.
        .withColumn("start", F.expr("if(total = 0, 0, (pass + before / total) / passes)"))
        .withColumn("length", F.expr("if(total = 0, 1, tokens / total / passes)"))
    )
    reads = F.sort_array(F.collect_list(F.struct("pass", "start", "length"))).alias("mix_reads")
    return planned.groupBy("mix_key", "mix_block", F.col("weight").alias("mix_weight")).agg(reads)


def mix_sources(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents as often as the plan reads them, with ``mix_weight``, ``mix_pass`` and
    ``mix_position``; sorting by the position gives the mixed stream.

    Null texts and sources are kept like any others. Repeated rows are separate documents. An empty
    table gives an empty result. Columns of ``docs`` keep their names and order.
    """
    keyed = docs.withColumns({"mix_key": source_key(source_col), "mix_block": block_of(id_col)})
    joined = join_small(keyed, plan, ["mix_key", "mix_block"], purpose="mix-plan")
    within = F.pmod(F.xxhash64(id_col, "mix_read.pass"), F.lit(1 << 30)) / float(1 << 30)
    return joined.withColumn("mix_read", F.explode("mix_reads")).select(
        *docs.columns,
        "mix_weight",
        F.col("mix_read.pass").alias("mix_pass"),
        F.least(F.col("mix_read.start") + F.col("mix_read.length") * within, F.lit(1.0)).alias("mix_position"),
    )
