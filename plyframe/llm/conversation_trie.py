"""The prefix tree of conversations: which beginnings they share, and what sharing them would save.

A node is a distinct sequence of first turns. Every Spark task inserts its conversations, in batches of
bounded size, into a z-fast trie. That trie keeps only the nodes at which conversations part or end. A
hash table finds such a node by the beginning that lies at its handle: of the depths between the node's
parent and itself, the one divisible by the highest power of two. A binary search over those depths
therefore leads each conversation to the node where it leaves the trie, in a number of look-ups that
grows with the logarithm of its length.

The edges of each finished trie are expanded to one row a node, and Spark adds up the rows of equal
nodes. A beginning that a third of all conversations share is thus one row a batch, not one a conversation.
Sums over subtrees take a round for each power of two up to the greatest depth: a node passes on its sum
to the node that many levels above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.sources.tables import materialize, release

ROOT = b""
# Turns that one trie takes before it is handed on.
BATCH_TURNS = 300_000
ROWS_OUT = 20_000
# Conversation ids that are joined to one text before they are hashed.
IDS_A_CHUNK = 1 << 16


def handle_depth(above: int, depth: int) -> int:
    """The number in (above, depth] that is divisible by the highest power of two."""
    return depth & -(1 << ((above ^ depth).bit_length() - 1))


class Node:
    """A node of the compacted trie with the edge that leads to it, from below depth ``above`` to ``depth``.

    ``path`` has the keys of some conversation that passes the node. ``members`` and ``least`` describe
    the conversations that end here until ``finish`` adds those of the subtree."""

    __slots__ = ("above", "depth", "path", "sizes", "children", "members", "least")

    def __init__(self, above: int, depth: int, path: list[bytes], sizes: list[int]):
        self.above, self.depth, self.path, self.sizes = above, depth, path, sizes
        self.children: dict[bytes, Node] = {}
        self.members, self.least = 0, None

    def handle(self) -> bytes:
        return self.path[handle_depth(self.above, self.depth)]


class FatTrie:
    def __init__(self) -> None:
        self.root = Node(-1, 0, [ROOT], [0])
        self.by_handle: dict[bytes, Node] = {}

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge, or at which, the conversation leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = handle_depth(low, high)
            found = self.by_handle.get(path[at])
            if found is None:
                high = at - 1
            else:
                node, low = found, found.depth
        # The search stops above an edge that is left before its handle.
        if node.depth < len(path) - 1 and node.path[node.depth] == path[node.depth]:
            return node.children.get(path[node.depth + 1], node)
        return node

    def insert(self, path: list[bytes], sizes: list[int], conversation: int) -> None:
        """Add a conversation; ``path`` has the keys of its beginnings and ``sizes`` the bytes of their last texts."""
        node, last = self.exit_node(path), len(path) - 1
        shared, beyond = max(node.above, 0), min(node.depth, last) + 1
        while beyond - shared > 1:  # equal keys mean equal beginnings, so they can be searched in halves
            middle = (shared + beyond) // 2
            shared, beyond = (middle, beyond) if node.path[middle] == path[middle] else (shared, middle)
        if shared < node.depth:
            self.split(node, shared)
        if shared < last:
            leaf = Node(shared, last, path, sizes)
            node.children[path[shared + 1]] = self.by_handle[leaf.handle()] = leaf
            node = leaf
        node.members += 1
        node.least = conversation if node.least is None else min(node.least, conversation)

    def split(self, node: Node, depth: int) -> None:
        """Cut the node's edge at ``depth``, where the node then lies; its old place gets a new node."""
        rest = Node(depth, node.depth, node.path, node.sizes)
        rest.children, rest.members, rest.least = node.children, node.members, node.least
        node.depth, node.members, node.least = depth, 0, None
        node.children = {node.path[depth + 1]: rest}
        self.by_handle[rest.handle()] = rest
        self.by_handle[node.handle()] = node

    def finish(self) -> Iterator[Node]:
        """All nodes with the number and the smallest id of the conversations that pass them."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            for child in node.children.values():
                node.members += child.members
                node.least = child.least if node.least is None else min(node.least, child.least)
        yield from order


def expand(trie: FatTrie) -> Iterator[pa.RecordBatch]:
    """One row for each depth of every edge; ``above`` has the keys 1, 2, 4, ... levels higher."""
    rows: list[tuple] = []

    def flush() -> pa.RecordBatch:
        kinds = [pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        names = ["key", "above", "depth", "conv_id", "n_convs", "size"]
        batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
        rows.clear()
        return batch

    for node in trie.finish():
        if not node.members:
            continue
        for depth in range(node.above + 1, node.depth + 1):
            above = [node.path[depth - (1 << i)] for i in range(depth.bit_length())]
            rows.append((node.path[depth], above, depth, node.least, node.members, node.sizes[depth]))
            if len(rows) >= ROWS_OUT:
                yield flush()
    yield flush()


def key_beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the keys of its beginnings and the bytes of their last texts, from depth 0."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns"):
            path, lengths = [ROOT], [0]
            for turn in turns.as_py() or ():
                role, text = ((turn or {}).get(c) or "" for c in ("role", "text"))
                role, text = role.encode(), text.encode()
                path.append(xxhash.xxh3_128_digest(b"%b%d:%b%b" % (path[-1], len(role), role, text)))
                lengths.append(len(text))
            paths.append(path)
            sizes.append(lengths)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
            names=["conv_id", "path", "sizes"],
        )


def build_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, taken = FatTrie(), 0
    for batch in batches:
        for conversation, path, sizes in zip(*(batch.column(c) for c in ("conv_id", "path", "sizes"))):
            keys = path.as_py()
            trie.insert(keys, sizes.as_py(), conversation.as_py())
            taken += len(keys)
            if taken > BATCH_TURNS:
                yield from expand(trie)
                trie, taken = FatTrie(), 0
    yield from expand(trie)


def hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each key; its chunks follow each other."""
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for own, ids in zip(batch.column("key"), batch.column("ids")):
            if own.as_py() == key:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                key, digest = own.as_py(), hashlib.sha256()
            digest.update(ids.as_py().encode())
    if digest:
        yield done()


def end_digests(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the nodes at which conversations end."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    chunks = paths.select(F.element_at("path", -1).alias("key"), "conv_id", F.floor(F.col("conv_id") / IDS_A_CHUNK).alias("chunk"))
    chunks = chunks.groupBy("key", "chunk").agg(ids)
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(hash_ids, "key binary, ends_sha256 string")


def add_subtrees(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``nodes`` with each of the columns ``sums`` added up over the node and all below it."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for i in range(deepest.bit_length()):
        below = nodes.select(F.get("above", F.lit(i)).alias("key"), *sums).where("key is not null")
        below = below.groupBy("key").agg(*[F.sum(c).alias(f"{c}_below") for c in sums])
        more = [(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in sums]
        after = materialize(nodes.join(below, "key", "left").select(*[c for c in nodes.columns if c not in sums], *more), "trie-sums")
        release(nodes)
        nodes = after
    return nodes


def gather_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conv_id, turns) from one row a turn: in the order of ``turn_col``, null first, then of role and
    text. Null roles and texts become empty; rows without a conversation are left out."""
    content = [F.coalesce(c, F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), *content)))
    gathered = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id")).agg(ordered.alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations``, which has (conv_id, turns), the turns being
    an array of (role, text). Ids are whole numbers and unique; rows without one are left out.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, the number of turns;
    ``parent_conv_id``, that of the beginning one turn shorter, null at depth 0; ``n_convs``, how many
    begin so; ``n_children``; ``n_leaves``, the childless nodes at or below; ``saved_tokens``, the bytes
    of text that are repeated at or below the node; ``ends_sha256``, the SHA-256 of the comma-joined
    ids, in order, of the conversations that end here.

    Null turns, roles and texts count as empty. A null or empty array is a conversation that ends at
    depth 0. No conversations give no rows.
    """
    given = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = given.mapInArrow(key_beginnings, "conv_id long, path array<binary>, sizes array<long>")
    paths = materialize(paths, "trie-paths")
    made = "key binary, above array<binary>, depth long, conv_id long, n_convs long, size long"
    merged = paths.mapInArrow(build_tries, made).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        *[F.any_value(c).alias(c) for c in ("above", "depth", "size")],
    )
    merged = materialize(merged, "trie-nodes")
    children = merged.select(F.get("above", F.lit(0)).alias("key")).where("key is not null").groupBy("key").agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "key", "left").select(
        "key",
        "above",
        "depth",
        "conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.isnull("n_children").cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    nodes = add_subtrees(materialize(nodes, "trie-sums"), ["n_leaves", "saved_tokens"])
    # Both sides are read from files, so that Spark can split the children of a node that has very many.
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("parent", F.get("above", F.lit(0)))
        .join(parents, "parent", "left")
        .join(end_digests(paths), "key", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            *["n_convs", "n_children", "n_leaves", "saved_tokens"],
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
