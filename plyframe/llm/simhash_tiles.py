"""Near-duplicate documents by SimHash, found by exact comparison in tiles.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ in at
most ``radius`` bits also differ by at most ``radius`` in their population counts, taken over any
cut of the bits into parts and summed. Fingerprints with equal population counts form a tile, and
only tiles whose counts lie within the radius of each other are compared: exclusive-or and bit
counts over whole numpy blocks, so no link is missed.

Equal fingerprints are one entry from the start, and a pair of tiles hands on a spanning forest of
its links instead of all of them, so a group of thousands of copies stays linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import free_memory, map_texts
from plyframe.operators.graph import connected_components
from plyframe.sources.tables import materialize

SEED = 42
PARTS = 4
PART_BITS = 64 // PARTS
# Fingerprints of one tile that are compared as one block; larger tiles are cut into several.
TILE_ROWS = 8192
BLOCK_CELLS = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A to Z are lower-cased and words end at ASCII blanks. A bit is set when it is set in over half
    the XXH64 hashes of the shingles, repeats included. A shorter text is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-width].tolist()]
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())], np.uint64
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, simhash) of every document."""

    def rows():
        free_memory()
        return lambda text: (fingerprint(text, shingle_words),)

    return map_texts(docs, "simhash long", rows, id_col, text_col)


def spanning_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what pairs within ``radius`` connect, between two blocks or (b None) in one."""
    other, shift = (a, 0) if b is None else (b, len(a))
    everyone = a if b is None else np.concatenate([a, b])
    group = np.arange(len(everyone))
    step = max(1, BLOCK_CELLS // len(other))
    for at in range(0, len(a), step):
        near = np.bitwise_count(a[at : at + step, None] ^ other) <= radius
        if b is None:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if not near.any():
            continue
        for row in np.flatnonzero(near.any(axis=1)):
            met = np.unique(np.append(group[shift + np.flatnonzero(near[row])], group[at + row]))
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    for member in np.flatnonzero(group != np.arange(len(everyone))):
        yield int(everyone[group[member]]), int(everyone[member])


def population_counts() -> list[Column]:
    mask = (1 << PART_BITS) - 1
    return [
        F.bit_count(F.shiftrightunsigned("simhash", PART_BITS * i).bitwiseAND(F.lit(mask))).alias(f"ones{i}")
        for i in range(PARTS)
    ]


def simhash_links(marks: DataFrame, radius: int) -> DataFrame:
    """(a, b) links between the distinct values of ``marks.simhash`` that join all within ``radius``."""
    counts = [f"ones{i}" for i in range(PARTS)]
    counted = marks.select("simhash", *population_counts())
    # At most (PART_BITS + 1) ** PARTS = 83,521 rows, whatever the number of documents.
    sizes = F.broadcast(counted.groupBy(*counts).agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks")))
    tiles = (
        counted.join(sizes, counts)
        .groupBy(*counts, F.pmod(F.xxhash64("simhash"), "blocks").alias("block"))
        .agg(F.collect_list("simhash").alias("marks"))
    )
    tiles = materialize(tiles, "simhash-tiles")
    # Each pair of tiles is met from one side: the first count that differs is larger on the other.
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    towards = F.explode(F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(counts, s)]) for s in steps]))
    there = F.broadcast(tiles.select(*counts).distinct())
    asking = (
        tiles.withColumn("step", towards)
        .select(
            *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in counts],
            F.when(F.greatest(*[F.abs(f"step.{c}") for c in counts]) == 0, F.col("block")).alias("same_tile_block"),
            F.col("marks").alias("asking"),
        )
        .join(there, counts, "left_semi")
    )
    pairs = (
        asking.join(tiles, counts)
        .where("same_tile_block is null or same_tile_block <= block")
        .select("asking", F.when(~F.equal_null("same_tile_block", "block"), F.col("marks")).alias("asked"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            links = []
            for a, b in zip(batch.column(0), batch.column(1)):
                left = a.values.to_numpy(zero_copy_only=False)
                right = b.values.to_numpy(zero_copy_only=False) if b.is_valid else None
                links.extend(spanning_links(left, right, radius))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id that links of
    at most ``radius`` differing bits reach, so a document without near copies has its own. Texts
    that are null or have no words share the fingerprint zero and are linked like any others.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash-marks")
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(simhash_links(distinct, radius), "a", "b")
    linked = distinct.join(joined.withColumnRenamed("vertex", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    linked = materialize(linked, "simhash-components")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_mark = linked.join(smallest, "component").select("simhash", "component_id")
    return marked.join(of_mark, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )
