"""Balanced label propagation: documents that belong together move into the same shards.

Documents are linked through what they share, such as an equal text. Each round every linked document
looks at the shards of its neighbours and asks to move to the one that holds most of them. Quotas
decide how many may go from each shard to each other, so that none ever holds more documents than an
even share. Documents without links fill the gaps at the end, so the counts of all shards differ by
at most one, however large a group of copies is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.sources.tables import materialize, release

# Rows that one task numbers at once.
BUCKET_ROWS = 10_000


def number_rows(rows: DataFrame, groups: list[str], id_col: str, name: str, count: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in an order that the ids' hashes fix.

    Rows are dealt into buckets of about ``BUCKET_ROWS``, which are numbered apart and start where
    the bucket before them ends, so no task sorts a whole group.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(count // BUCKET_ROWS + 1)))
    keys = [*groups, "_bucket"]
    over = ", ".join(groups) or "1"
    starts = bucketed.groupBy(*keys).agg(F.count("*").alias("_n")).selectExpr(
        *keys, f"sum(_n) over (partition by {over} order by _bucket) - _n as _start"
    )
    inside = F.expr(f"row_number() over (partition by {', '.join(keys)} order by xxhash64({id_col}), {id_col}) - 1")
    numbered = bucketed.withColumn("_inside", inside).join(starts, keys)
    return numbered.withColumn(name, F.col("_start") + F.col("_inside")).select(*rows.columns, name)


def admissible_moves(wanted: np.ndarray, held: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many of the ``wanted[a, b]`` moves from shard a to b may happen at once.

    Starts from all of them and cuts what goes into overfull shards until no shard exceeds its
    ``room``. Shards that swap documents keep their moves even when all are full.
    """
    moves = wanted.copy()
    while True:
        allowed = room - held + moves.sum(axis=1)
        asked = moves.sum(axis=0)
        over = np.flatnonzero(asked > allowed)
        if not len(over):
            return moves
        for shard in over:
            moves[:, shard] = moves[:, shard] * allowed[shard] // asked[shard]


def shard_sizes(placed: DataFrame, shards: int) -> np.ndarray:
    sizes = np.zeros(shards, np.int64)
    for row in placed.groupBy("shard").count().collect():
        sizes[row["shard"]] = row["count"]
    return sizes


def propagate(linked: DataFrame, shards: int, room: np.ndarray, rounds: int) -> DataFrame:
    """(doc_id, shard) of the linked documents after label propagation under quotas.

    ``linked`` has one row per document with the ``hub`` that it shares with its neighbours.
    """
    linked = materialize(linked, "shards-linked")
    count = linked.count()
    start = number_rows(linked, [], "doc_id", "place", count)
    state = materialize(start.select("doc_id", "hub", (F.col("place") % shards).cast("int").alias("shard")), "shards-round")
    even = int(room.min())
    for turn in range(rounds):
        held = shard_sizes(state, shards)
        free = F.get(F.lit((room - held).tolist()), F.col("shard"))
        # Where a hub's documents lie: first the shards that have room for all others, then those
        # that hold most. A hub that exceeds one shard has as many homes as it fills.
        cells = state.groupBy("hub", "shard").agg(F.count("*").alias("n"))
        sizes = cells.groupBy("hub").agg(F.sum("n").alias("all"))
        order = F.struct((F.col("all") - F.col("n") <= free).alias("fits"), "n", F.xxhash64("hub", "shard").alias("tie"), "shard")
        homes = (
            cells.join(sizes, "hub")
            .groupBy("hub", "all")
            .agg(F.sort_array(F.collect_list(order), asc=False).alias("cells"))
            .select("hub", F.expr(f"slice(cells.shard, 1, cast(ceil(all / {max(1, even)}) as int))").alias("homes"))
        )
        homes = materialize(homes, "shards-homes")
        pick = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.size("homes")).cast("int")
        asking = (
            state.join(homes, "hub")
            .where(~F.array_contains("homes", F.col("shard")))
            .select("doc_id", "shard", F.get("homes", pick).alias("to"))
        )
        asking = materialize(asking, "shards-asking")
        release(homes)
        wanted = np.zeros((shards, shards), np.int64)
        for row in asking.groupBy("shard", "to").count().collect():  # at most shards ** 2 rows
            wanted[row["shard"], row["to"]] = row["count"]
        moves = admissible_moves(wanted, held, room)
        if not moves.any():
            release(asking)
            break
        quota = F.get(F.lit(moves.ravel().tolist()), (F.col("shard") * shards + F.col("to")).cast("int"))
        moved = number_rows(asking, ["shard", "to"], "doc_id", "place", count).where(F.col("place") < quota).select("doc_id", "to")
        after = state.join(moved, "doc_id", "left").select("doc_id", "hub", F.coalesce("to", "shard").alias("shard"))
        before, state = state, materialize(after, "shards-round")
        release(before)
        release(asking)
    return state.select("doc_id", "shard")


def assign_shards(
    docs: DataFrame, shared: Column, shards: int = 40, rounds: int = 8, id_col: str = "doc_id"
) -> DataFrame:
    """(doc_id, shard, slot) of every document, with shard counts at most one apart.

    Documents with an equal value of ``shared`` are linked; null links nothing. ``slot`` numbers the
    documents of a shard from 0 without gaps. ``id_col`` must be unique. An empty table gives an
    empty result.
    """
    marked = docs.select(F.col(id_col).alias("doc_id"), shared.alias("hub"))
    marked = materialize(marked, "shards-documents")
    count = marked.count()
    room = np.array([count // shards + (s < count % shards) for s in range(shards)])
    # Hubs and homes are written before they are joined, so that Spark can split a very large hub.
    hubs = materialize(marked.dropna().groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select("hub"), "shards-hubs")
    placed = materialize(propagate(marked.join(hubs, "hub").select("doc_id", "hub"), shards, room, rounds), "shards-linked")
    held = shard_sizes(placed, shards)
    # Unlinked documents take the free places in turn: the first gap, then the next.
    ends = np.cumsum(room - held)
    alone = number_rows(marked.join(placed, "doc_id", "left_anti").select("doc_id"), [], "doc_id", "place", count)
    filling = alone.withColumn("shard", F.size(F.filter(F.lit(ends.tolist()), lambda end: end <= F.col("place")))).select(
        "doc_id", "shard", (F.col("place") - F.get(F.lit((ends - room).tolist()), F.col("shard"))).alias("slot")
    )
    return number_rows(placed, ["shard"], "doc_id", "slot", count).unionByName(filling)
