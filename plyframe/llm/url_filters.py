"""Verdicts on URLs: a few rules by host and path, and for all others a long list of blocked domains.

The list is looked up in a cascade of Bloom filters instead of being joined to the pages. Its first
level holds the listed domains that occur in the corpus. The second holds the other domains of the
corpus that the first lets through by mistake, the third the listed ones that the second lets through,
and so on until a level makes no mistake. Every domain of the corpus took part in this, so the answer
for each of them is exact, at a few bits a listed domain.

A cascade is at most ``MAX_BITS`` large. A longer list is cut by hash into several, which look at the
pages in turn.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.sources.tables import materialize, release

MAX_BITS = 1 << 28
# No name in the domain name system has more labels.
MAX_LABELS = 127


class Rule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"


class Level(NamedTuple):
    """A Bloom filter of ``size`` bits, in words of 64, with ``probes`` bits set for each key."""

    size: int
    probes: int
    words: np.ndarray

    def holds(self, marks: np.ndarray) -> np.ndarray:
        """Whether keys with these 64-bit marks are in the filter, or look as if they were."""
        marks = marks.view(np.uint64)
        first, step = marks & np.uint64(0xFFFFFFFF), marks >> np.uint64(32) | np.uint64(1)
        inside = np.ones(len(marks), bool)
        for i in range(self.probes):
            at = (first + np.uint64(i) * step) % np.uint64(self.size)
            inside &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return inside


def key_mark(level: int, key: str | Column) -> Column:
    return F.xxhash64(F.lit(level), key)


def fill_level(keys: DataFrame, count: int, level: int, rate: float) -> Level:
    """The filter of ``count`` keys that lets about ``rate`` of all others through."""
    probes = max(1, round(-math.log2(rate)))
    size = 64 * math.ceil(count * probes / math.log(2) / 64)
    first, step = F.col("mark").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("mark", 32).bitwiseOR(F.lit(1).cast("long"))
    at = F.explode(F.array(*[(first + i * step) % size for i in range(probes)])).alias("at")
    bits = (
        keys.select(key_mark(level, "key").alias("mark"))
        .select(at)
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size // 64, np.uint64)
    words[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return Level(size, probes, words)


def build_cascade(keys: DataFrame) -> list[Level]:
    """The levels that tell the keys with ``listed`` from the others; ``keys`` has (key, listed)."""
    levels: list[Level] = []
    counts = {row.listed: row["count"] for row in keys.groupBy("listed").count().collect()}
    left, inside = keys, True
    while counts.get(inside):
        # The first level leaves about as many others as there are listed keys.
        rate = 0.5 if levels else min(0.5, counts[inside] / max(1, counts.get(False, 0)))
        level = fill_level(left.where(F.col("listed") == inside), counts[inside], len(levels), rate)
        shared = keys.sparkSession.sparkContext.broadcast(level)

        def pass_on(batches: Iterable[pa.RecordBatch], shared=shared, inside=inside) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                listed = batch.column("listed").to_numpy(zero_copy_only=False)
                held = shared.value.holds(batch.column("mark").to_numpy())
                yield batch.select(["key", "listed"]).filter(pa.array((listed == inside) | held))

        marked = left.select("key", "listed", key_mark(len(levels), "key").alias("mark"))
        before, left = left, materialize(marked.mapInArrow(pass_on, "key string, listed boolean"), "url-level")
        if before is not keys:
            release(before)
        levels.append(level)
        inside = not inside
        counts = {row.listed: row["count"] for row in left.groupBy("listed").count().collect()}
    if left is not keys:
        release(left)
    return levels


def listed_in(levels: list[Level], marks: np.ndarray) -> np.ndarray:
    """Whether keys are listed; ``marks`` has a row for each key and a column for each level."""
    listed = np.full(len(marks), len(levels) % 2 == 1)
    open_ = np.arange(len(marks))
    for i, level in enumerate(levels):
        held = level.holds(marks[open_, i])
        listed[open_[~held]] = i % 2 == 1
        open_ = open_[held]
    return listed


def host_and_path(url_col: str) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path of a URL; both are empty without a ``://``."""
    at = F.instr(url_col, "://")
    rest = F.when(at > 0, F.substring(F.col(url_col), at + 3, F.length(url_col))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        at_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        found = F.when(at_host & F.col("path").startswith(rule.path), F.lit(value(rule))).otherwise(found)
    return found


def domains(host_col: str) -> Column:
    """A host and all domains above it: ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.slice(F.reverse(F.split(host_col, r"\.")), 1, MAX_LABELS)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, F.lit(1), n)), "."))


def judge_urls(
    pages: DataFrame, rules: list[Rule], listed: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``listed`` has one column with blocked domains; a host is blocked with any domain above it. The
    longest rule that fits goes before the list; ``rule`` is null if none fits. ``verdict`` is
    ``allow`` or ``block``. A null URL, or one without ``://``, has an empty host, which no rule fits
    and which is allowed. Repeated rows are judged alike; repeated and null entries of the list do
    not matter. Hosts with more than ``MAX_LABELS`` labels are looked up by their last ones.
    """
    host, path = host_and_path(url_col)
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    blocked = listed.select(F.col(listed.columns[0]).alias("key"), F.lit(True).alias("listed")).distinct()
    keys = judged.select("host").distinct().select(F.explode(domains("host")).alias("key")).distinct()
    keys = keys.join(blocked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    keys = materialize(keys, "url-keys")
    found = keys.agg(F.count_if("listed"), F.count("*")).first()
    # The levels after the first add about three bits a listed key to its own probes.
    bits = found[0] * (3 + math.log2(1 + found[1] / max(1, found[0]))) / math.log(2)
    parts = math.ceil(bits / MAX_BITS) or 1
    judged = judged.withColumn("listed", F.lit(False))
    for part in range(parts):

        def of_part(key: Column, part=part) -> Column:
            return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)) == part

        levels = build_cascade(keys.where(of_part(F.col("key"))))
        if not levels:
            continue
        shared = pages.sparkSession.sparkContext.broadcast(levels)

        def look_up(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            depth = len(shared.value)
            for batch in batches:
                marks = batch.column("marks")
                hits = listed_in(shared.value, marks.flatten().to_numpy().reshape(-1, depth))
                upto = np.append(0, np.cumsum(hits))
                ends = np.append(0, np.cumsum(marks.value_lengths().to_numpy())) // depth
                new = (upto[ends[1:]] > upto[ends[:-1]]) | batch.column("listed").to_numpy(zero_copy_only=False)
                names = ["page_id", "host", "path"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(new)], names=[*names, "listed"])

        marks = F.flatten(
            F.transform(F.filter(domains("host"), lambda key: of_part(key)), lambda key: F.array(*[key_mark(i, key) for i in range(len(levels))]))
        )
        judged = judged.withColumn("marks", marks).mapInArrow(look_up, judged.schema)
        if parts > 1:
            judged = materialize(judged, "url-verdicts")
    verdict = F.coalesce(
        fitting_rule(rules, lambda r: "allow" if r.allow else "block"), F.when(F.col("listed"), "block").otherwise("allow")
    )
    return judged.select("page_id", "host", "path", fitting_rule(rules, lambda r: r.host + r.path).alias("rule"), verdict.alias("verdict"))
