"""Nearest neighbours by largest inner product, as a join of blocks of vectors.

Queries and candidates are cut into blocks, and every query block meets every candidate block once.
Each meeting copies both blocks, so blocks grow with the table as far as a task's memory allows. A task
takes a pair of blocks tile by tile. A tile first multiplies 8-bit codes of the vectors. The parts that the codes leave out have known
lengths, which bound the error of each product, so a candidate is dropped only if it cannot be
among the nearest. What survives is computed again from the original vectors in double precision,
and a heap for each query merges the tiles of a task. The result is exact.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.sources.tables import materialize

# Rows of a tile.
QUERY_ROWS = 1024
CANDIDATE_ROWS = 4096
# Candidate blocks of a table, which are tasks that can run side by side, until blocks are full.
CANDIDATE_BLOCKS = 64
# Components of all vectors of a full block: 16 MB in double precision.
BLOCK_NUMBERS = 2_000_000
# Queries whose heaps a task keeps before it hands them on.
OPEN_QUERIES = 50_000


class Side:
    """Vectors of one side of a tile with their 8-bit codes and the lengths that bound a product's error."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors.astype(np.float64)
        self.scale = np.abs(self.vectors).max(axis=1) / 127
        self.codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8)
        coded = self.codes * self.scale[:, None]
        self.length = np.linalg.norm(self.vectors, axis=1)
        self.coded_length = np.linalg.norm(coded, axis=1)
        self.left_out = np.linalg.norm(self.vectors - coded, axis=1)

    def products(self, other: Side) -> tuple[np.ndarray, np.ndarray]:
        """Products of the codes with those of ``other``, scaled, and how far they may be off."""
        # Whole numbers below 2 ** 53, so floating-point multiplication gives the integer product.
        exact = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        tile = (self.codes.astype(exact) @ other.codes.astype(exact).T).astype(np.float64)
        tile *= self.scale[:, None]
        tile *= other.scale
        error = np.outer(self.left_out, other.coded_length) + np.outer(self.length, other.left_out)
        return tile, error + 1e-9 * np.outer(self.length, other.length)


def sides(ids: pa.ListScalar, vectors: pa.ListScalar, rows: int) -> Iterator[Side]:
    """The vectors of a block, ``rows`` at a time."""
    ids = ids.values.to_numpy(zero_copy_only=False)
    vectors = vectors.values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    for start in range(0, len(ids), rows):
        yield Side(ids[start : start + rows], vectors[start : start + rows])


def nearest_in_tile(queries: Side, candidates: Side, k: int, floors: np.ndarray) -> Iterator[tuple[int, list]]:
    """For each query its best ``(score, -vec_id)`` of the tile; ``floors`` are scores that it must reach."""
    tile, error = queries.products(candidates)
    own = queries.ids[:, None] == candidates.ids
    low = np.where(own, -np.inf, tile - error)
    if k < low.shape[1]:
        floors = np.maximum(floors, np.partition(low, -k, axis=1)[:, -k])
    for row, hopeful in enumerate((tile + error >= floors[:, None]) & ~own):
        found = np.flatnonzero(hopeful)
        scores = (queries.vectors[row] * candidates.vectors[found]).sum(axis=1)
        ids = candidates.ids[found]
        best = np.lexsort((ids, -scores))[:k]
        yield row, list(zip(scores[best].tolist(), (-ids[best]).tolist()))


def usable(vector: str) -> Column:
    """True for vectors with a length: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def blocks(vectors: DataFrame, count: int, name: str) -> DataFrame:
    """Vectors packed into ``count`` blocks for each number of components."""
    packed = (
        vectors.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("dims", name, F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors"))
    )
    return materialize(packed, f"vectors-{name}")


def block_counts(vectors: DataFrame) -> tuple[int, int]:
    """How many blocks the queries and the candidates make."""
    size = vectors.agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("queries"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("dims")
    ).first()
    full = max(1, BLOCK_NUMBERS // size.dims)
    candidate_rows = min(full, max(CANDIDATE_ROWS, size.rows // CANDIDATE_BLOCKS))
    return max(1, -(-size.queries // full)), max(1, -(-size.rows // candidate_rows))


def nearest(
    embeddings: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query.

    Every row but the query itself is a candidate; ties go to the smaller id, and a query gets all
    candidates if there are fewer than ``k``. Vectors that are null, all zero or have null or
    non-finite components are neither queries nor candidates. Vectors with different numbers of
    components do not meet.
    """
    picked = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    ).where(usable("vector"))
    few, many = block_counts(picked)
    queries, candidates = blocks(picked.where("asks"), few, "query"), blocks(picked, many, "candidate")
    # Both sides name the pairs they belong to, so each pair is one key of an ordinary join. Spark knows the size
    # of the blocks but not of their copies, and would gather a side that seems small in the driver to broadcast it.
    pairs = queries.withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(many - 1)))).hint("merge").join(
        candidates.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(few - 1)))), ["dims", "query", "candidate"]
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = defaultdict(list)

        def flush() -> pa.RecordBatch:
            rows = [(query, -minus_id, score) for query, heap in heaps.items() for score, minus_id in heap]
            heaps.clear()
            kinds = (pa.int64(), pa.int64(), pa.float64())
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["query_id", "vec_id", "score"]
            )

        for batch in batches:
            for pair in zip(*batch.columns):
                there = list(sides(*pair[2:], CANDIDATE_ROWS))
                for asking, candidates in product(sides(*pair[:2], QUERY_ROWS), there):
                    full = [heaps[q] for q in asking.ids.tolist()]
                    floors = np.array([h[0][0] if len(h) == k else -np.inf for h in full])
                    for row, found in nearest_in_tile(asking, candidates, k, floors):
                        for entry in found:
                            if len(full[row]) < k:
                                heapq.heappush(full[row], entry)
                            elif entry > full[row][0]:
                                heapq.heapreplace(full[row], entry)
                if len(heaps) > OPEN_QUERIES:
                    yield flush()
        yield flush()

    found = pairs.select("query_ids", "query_vectors", "candidate_ids", "candidate_vectors").mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    return (
        found.selectExpr(
            "query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score"
        )
        .where(F.col("rank") <= k)
    )
