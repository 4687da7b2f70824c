"""Spelling variants: words that differ in one letter from a much more frequent one.

Inserting, deleting or replacing a letter changes how often letters occur in a word: at most one letter
more (a surplus) and at most one less (a deficit). Words are therefore arranged in a trie by how often
they have the first letter of ``LETTERS``, then the second, and so on. A search for the words near another
goes down depth first and may leave its own counts by one surplus and one deficit in all. What it finds in
the leaves is compared letter by letter.

The upper levels of the trie deal the words to Spark tasks: words with equal counts of the first
``DEALT`` letters form a cell, large cells are cut into blocks, and each block meets those blocks whose
counts lie within the budget. Only the levels below are built in a task, from one block.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import free_memory
from plyframe.sources.tables import materialize, release

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# The most frequent letters of European languages, the most frequent first.
LETTERS = "entairsohlducgmwb"
DEALT = 4
# Higher counts count as this one, which keeps the number of cells below (MOST + 1) ** DEALT.
MOST = 7
BLOCK_WORDS = 16384
# Word pairs that are compared letter by letter instead of going further down.
LEAF_PAIRS = 16
COUNTED_WORDS = 300_000


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def count_words(batches: Iterable[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    free_memory()
    seen: Counter = Counter()

    def flush() -> pa.RecordBatch:
        pairs = [(w, n) for w, n in seen.items() if len(w) >= shortest]
        seen.clear()
        columns = [pa.array([w for w, _ in pairs], pa.string()), pa.array([n for _, n in pairs], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            seen.update(RUN.findall(lower_ascii(text.as_py())))
            if len(seen) > COUNTED_WORDS:
                yield flush()
    yield flush()


def frequent_words(docs: DataFrame, shortest: int = 6, least: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n) of all words of at least ``shortest`` letters that occur ``least`` times or more. Words are
    runs of Latin letters, in which A to Z count as a to z; null texts have none."""
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    found = texts.mapInArrow(lambda batches: count_words(batches, shortest), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word out of the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class CountTrie:
    """A node of the trie with all words below it and their counts of the letters of ``LETTERS`` from
    ``DEALT`` on. Branches grow when a search first needs them."""

    __slots__ = ("counted", "level", "grown")

    def __init__(self, counted: list[tuple[tuple[int, ...], str]], level: int = 0):
        self.counted, self.level, self.grown = counted, level, None

    @classmethod
    def of(cls, words: Iterable[str]) -> CountTrie:
        return cls([(tuple(map(word.count, LETTERS[DEALT:])), word) for word in words])

    def branches(self) -> dict[int, CountTrie]:
        """The nodes below by the count of this level's letter."""
        if self.grown is None:
            parts = defaultdict(list)
            for entry in self.counted:
                parts[entry[0][self.level]].append(entry)
            self.grown = {n: CountTrie(some, self.level + 1) for n, some in parts.items()}
        return self.grown


def near_pairs(asking: CountTrie, asked: CountTrie, surplus: int, deficit: int) -> Iterator[tuple[str, str]]:
    """Words of ``asking`` with those of ``asked`` that are one edit away and have at most ``surplus`` more
    and ``deficit`` fewer of the letters below. Words with equal counts go down together."""
    open_ = [(asking, asked, surplus, deficit)]
    while open_:
        here, there, more, fewer = open_.pop()
        if len(here.counted) * len(there.counted) <= LEAF_PAIRS or here.level == len(LETTERS) - DEALT:
            for _, a in here.counted:
                half = len(a) // 2
                start, end = a[:half], a[-half:]
                for _, b in there.counted:
                    # A single edit leaves one half of the word as it is.
                    if (b.startswith(start) or b.endswith(end)) and one_edit(a, b):
                        yield a, b
            continue
        across = there.branches()
        for n, own in here.branches().items():
            if n in across:
                open_.append((own, across[n], more, fewer))
            if more and n + 1 in across:
                open_.append((own, across[n + 1], 0, fewer))
            if fewer and n - 1 in across:
                open_.append((own, across[n - 1], more, 0))


def cell_of(word_col: str) -> list[Column]:
    word = F.col(word_col)
    return [
        F.least(F.length(word) - F.length(F.replace(word, F.lit(letter))), F.lit(MOST)).cast("int").alias(f"c{i}")
        for i, letter in enumerate(LETTERS[:DEALT])
    ]


def match_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of two blocks: how many near words it has in the other, and the most frequent of them."""
    free_memory()
    for batch in batches:
        names = ["asking", "asked", "surplus", "deficit"]
        for asking, asked, surplus, deficit in zip(*(batch.column(c).to_pylist() for c in names)):
            # In one and the same block each pair is met from both sides, elsewhere from one.
            alone = asked is None
            counts = {e["word"]: e["n"] for e in asking}
            others = counts if alone else {e["word"]: e["n"] for e in asked}
            trie = CountTrie.of(counts)
            near: dict[str, list] = {}
            for word, other in near_pairs(trie, trie if alone else CountTrie.of(others), surplus, deficit):
                pairs = [(word, other, others[other])] if alone else [(word, other, others[other]), (other, word, counts[word])]
                for one, form, form_n in pairs:
                    best = near.setdefault(one, [0, -form_n, form])
                    best[0] += 1
                    best[1:] = min(best[1:], [-form_n, form])
            columns = [pa.array(near, pa.string())] + [
                pa.array([v[i] for v in near.values()], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "rank", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of the words of (word, n) that have others one edit away: how many, and
    the most frequent of them, the first in code-point order among equals."""
    cell = [f"c{i}" for i in range(DEALT)]
    placed = words.select("word", "n", *cell_of("word"))
    sizes = F.broadcast(placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")))
    blocks = (
        placed.join(sizes, cell)
        .groupBy(*cell, F.pmod(F.xxhash64("word"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
    )
    blocks = materialize(blocks, "spelling-blocks")
    # Each pair of cells is met from one side: the first count that differs is larger in the asked one.
    steps = [s for s in product((-1, 0, 1), repeat=DEALT) if s >= (0,) * DEALT and s.count(1) <= 1 and s.count(-1) <= 1]
    step = F.explode(F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(cell, s)]) for s in steps]))
    asking = blocks.withColumn("step", step)
    moved = [F.col(f"step.{c}") for c in cell]
    within = F.greatest(*[F.abs(m) for m in moved]) == 0
    # Counts above MOST look alike, so a step among them may hide behind one of zero.
    surplus, deficit = ((1 - F.greatest(*[sign * m for m in moved])).cast("int") for sign in (1, -1))
    asking = asking.select(
        *[(F.col(c) + m).alias(c) for c, m in zip(cell, moved)],
        F.when(within, F.col("block")).alias("own_block"),
        surplus.alias("surplus"),
        deficit.alias("deficit"),
        F.col("words").alias("asking"),
    )
    pairs = (
        asking.join(blocks, cell)
        .where("own_block is null or own_block <= block")
        .select("asking", F.when(~F.equal_null("own_block", "block"), F.col("words")).alias("asked"), "surplus", "deficit")
    )
    near = pairs.mapInArrow(match_blocks, "word string, n_near long, rank long, form string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.form").alias("form"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends up if forms are followed from word to word."""
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while roots.where("moved").head(1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")
        )
        after = materialize(after, "spelling-roots")
        release(roots)
        roots = after
    return roots.drop("moved")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words``, which has (word, n), each word once.

    Words are near if one inserted, deleted or replaced letter tells them apart; ``n_near`` counts those
    near a word. ``form`` is the most frequent of them, the first in code-point order among equals, if it
    occurs at least ``times`` as often as the word, and ``form_n`` how often it occurs; both are null
    otherwise. ``root`` is reached by following forms, and is the word itself if it has none. Rows without
    a word are left out.
    """
    words = materialize(words.where("word is not null").select("word", "n"), "spelling-words")
    joined = words.join(near_words(words), "word", "left")
    rarer = F.col("form_n") >= times * F.col("n")
    judged = joined.select(
        "word",
        F.when(rarer, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(rarer, F.col("form_n")).alias("form_n"),
    )
    judged = materialize(judged, "spelling-forms")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
