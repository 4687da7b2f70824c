"""Removal of passages that stand more than once in a corpus, by suffix automata of reference shards.

A passage is at least ``WINDOW`` words that also start anywhere else, in the same document or in
another. Comparing every document with every shard would grow with the square of the corpus. So the
windows of a document are dealt by an anchor: the smallest hash among the window's groups of
``ANCHOR`` words. Equal windows have equal anchors and meet in the same shard, and a window whose
anchor occurs once cannot be repeated and goes nowhere.

A shard holds the distinct runs of windows with its anchors and how often each occurs. Their suffix
automaton tells for every position how long the longest ending is that occurs twice or more (the
matching statistic), and spans that reach the window's length are removed. Shards are built where
their rows lie instead of being broadcast, since repeated text grows with the corpus.

A sentence that many documents share in different surroundings gives its anchor a new run in each of
them. An anchor with more than a tenth of a shard's words goes to no shard: its windows are dealt
again by the hash of all their words, and counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import free_memory, map_rows
from plyframe.operators.joins import small_side
from plyframe.sources.tables import materialize, release

WINDOW = 35
ANCHOR = 8
SHARD_WORDS = 100_000
CACHED_WORDS = 500_000
HELD_PASSAGES = 20_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Letters(dict):
    """Maps a word to its 64-bit letter in the automata's alphabet."""

    def __missing__(self, word: bytes) -> int:
        letter = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = letter
        return letter

    def of(self, text: str) -> np.ndarray:
        words = text.encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def anchored_runs(letters: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, windows) of each run of windows that share an anchor's position."""
    size = min(ANCHOR, window)
    count = len(letters) - size + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + letters[i : i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    per_window = np.lib.stride_tricks.sliding_window_view(mixed, window - size + 1)
    anchor_at = per_window.argmin(axis=1) + np.arange(len(per_window))
    first = np.flatnonzero(np.append(True, anchor_at[1:] != anchor_at[:-1]))
    return mixed[anchor_at[first]].view(np.int64), first, np.diff(np.append(first, len(anchor_at)))


class SuffixAutomaton:
    """Suffix automaton of several strings, with the number of places where each state's strings end."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def new_state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else self.next[like].copy())
        self.link.append(-1 if like is None else self.link[like])
        self.length.append(length)
        self.places.append(0)
        return len(self.length) - 1

    def split(self, state: int, letter: int) -> int:
        """The state reached from ``state`` by ``letter`` with strings no longer than one letter more."""
        there = self.next[state][letter]
        if self.length[there] == self.length[state] + 1:
            return there
        copy = self.new_state(self.length[state] + 1, like=there)
        self.link[there] = copy
        while state >= 0 and self.next[state].get(letter) == there:
            self.next[state][letter] = copy
            state = self.link[state]
        return copy

    def add(self, string: list[int], times: int) -> None:
        last = 0
        for letter in string:
            if letter in self.next[last]:
                last = self.split(last, letter)
            else:
                state, new = last, self.new_state(self.length[last] + 1)
                while state >= 0 and letter not in self.next[state]:
                    self.next[state][letter] = new
                    state = self.link[state]
                self.link[new] = 0 if state < 0 else self.split(state, letter)
                last = new
            self.places[last] += times

    def finish(self) -> None:
        """Count for each state the places of the longer strings that end with its own."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated(self, string: list[int]) -> Iterator[int]:
        """For each position of an added string, the length of the longest ending that has two places."""
        state = matched = 0
        for letter in string:
            state, matched = self.next[state][letter], matched + 1
            while state and self.places[state] < 2:
                state = self.link[state]
                matched = self.length[state]
            yield matched


def repeated_spans(passages: list[tuple[list[int], int]], window: int) -> Iterator[list[tuple[int, int]]]:
    """For each (letters, times) the maximal spans [start, end) that windows found twice or more cover."""
    automaton = SuffixAutomaton()
    for letters, times in passages:
        automaton.add(letters, times)
    automaton.finish()
    for letters, _ in passages:
        spans: list[tuple[int, int]] = []
        for end, matched in enumerate(automaton.repeated(letters), 1):
            if matched >= window:
                start = end - matched
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        yield spans


def cut(text: str, spans: Iterable[tuple[int, int]]) -> tuple[str, int]:
    """The text without the words of the spans, and their number; the rest keeps its blanks."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    gone = np.zeros(len(starts) + 1, np.int64)
    for start, end in spans:
        gone[start] += 1
        gone[end] -= 1
    gone = np.flatnonzero(np.diff(np.append(0, np.cumsum(gone) > 0).astype(np.int8)))
    kept, at = [], 0
    for start, end in gone.reshape(-1, 2):
        kept.append(text[at : starts[start]])
        at = starts[end]
    return "".join([*kept, text[at:]]), int((gone[1::2] - gone[::2]).sum())


def counted_spans(passages: DataFrame, window: int) -> DataFrame:
    """(anchor, passage, start, end) like those of ``repeated_spans``, by counting equal windows in Spark."""
    starts = F.sequence(F.lit(0), F.col("words") - window)
    marks = F.transform(starts, lambda at: F.xxhash64(F.substring("letters", 8 * at + 1, F.lit(8 * window))))
    windows = passages.select("anchor", "passage", "times", F.posexplode(marks).alias("start", "mark"))
    twice = windows.groupBy("anchor", "mark").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "mark")
    # Written apart from the join, so that Spark can split the rows of a very common window there.
    found = windows.join(materialize(twice, "repeats-windows"), ["anchor", "mark"])
    # All windows of a passage contain its anchor, so those found overlap and make one span.
    return found.groupBy("anchor", "passage").agg(
        F.min("start").cast("long").alias("start"), (F.max("start") + window).cast("long").alias("end")
    )


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, spans) of the documents in which words are to be removed; spans count words."""

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        alphabet = Letters()
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for doc_id, text in zip(*batch.columns):
                letters = alphabet.of(text.as_py() or "")
                if len(letters) >= window:
                    anchor, first, count = anchored_runs(letters, window)
                    found.append(np.stack([anchor, np.full(len(anchor), doc_id.as_py()), first, count]))
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, np.concatenate(found, axis=1))), names=["anchor", "doc_id", "first", "windows"]
            )

    runs = materialize(docs.mapInArrow(anchors, "anchor long, doc_id long, first long, windows long"), "repeats-anchors")
    # Written apart from the join, so that Spark can split the rows of a very common anchor there.
    twice = materialize(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeats-twice")
    wanted = runs.join(twice, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "windows")).alias("runs"))

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        alphabet, found = Letters(), []

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "first", "letters"])

        for batch in batches:
            for doc_id, text, runs in zip(*batch.columns):
                letters = alphabet.of(text.as_py())
                for run in runs.as_py():
                    first = run["first"]
                    own = letters[first : first + run["windows"] + window - 1].tobytes()
                    found.append((run["anchor"], doc_id.as_py(), first, own))
                if len(found) > HELD_PASSAGES:
                    yield flush()
        yield flush()

    placed = docs.join(wanted, "doc_id").mapInArrow(passages, "anchor long, doc_id long, first long, letters binary")
    placed = materialize(placed.withColumn("passage", F.xxhash64("letters")), "repeats-passages")
    release(runs)
    release(twice)
    distinct = materialize(
        placed.groupBy("anchor", "passage")
        .agg(F.count("*").alias("times"), F.first("letters").alias("letters"))
        .withColumn("words", (F.octet_length("letters") / 8).cast("int")),
        "repeats-distinct",
    )
    words = distinct.agg(F.sum("words")).first()[0] or 0
    shards = int(words // SHARD_WORDS) + 1
    sizes = distinct.groupBy("anchor").agg(F.sum("words").alias("size"))
    large = small_side(sizes.where(F.col("size") > SHARD_WORDS // 10).select("anchor"), purpose="repeats-large")

    def match(table: pa.Table) -> pa.Table:
        free_memory()
        letters = [np.frombuffer(x, np.uint64).tolist() for x in table.column("letters").to_pylist()]
        spans = list(repeated_spans(list(zip(letters, table.column("times").to_pylist())), window))
        rows = [(i, *span) for i, own in enumerate(spans) for span in own]
        picked = table.select(["anchor", "passage"]).take(pa.array([r[0] for r in rows], pa.int64()))
        return picked.append_column("start", pa.array([r[1] for r in rows], pa.int64())).append_column(
            "end", pa.array([r[2] for r in rows], pa.int64())
        )

    spans = (
        distinct.join(large, "anchor", "left_anti")
        .drop("words")
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(match, "anchor long, passage long, start long, end long")
    )
    spans = spans.unionByName(counted_spans(distinct.join(large, "anchor", "left_semi"), window))
    spans = materialize(spans, "repeats-spans")
    release(distinct)
    return (
        placed.drop("letters")
        .join(spans, ["anchor", "passage"])
        .select("doc_id", F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end")).alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, passed: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every document, without its repeated passages; ``passed``
    names other columns to return in place of doc_id. Ids must be unique.

    All places of a passage are removed, the first included, judged on the texts as given. What is
    left keeps its blanks and line ends. A null text counts as empty; texts shorter than the window
    stay as they are; an exact copy of a longer text leaves nothing of either.
    """
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = find_repeats(picked, window).select(F.col("doc_id").alias(id_col), F.col("spans").alias("_spans"))

    def row(text: str | None, spans: list[dict] | None) -> tuple[str, int, int]:
        before = text or ""
        after, removed = cut(before, [(s["start"], s["end"]) for s in spans]) if spans else (before, 0)
        return after, len(before.encode().split()), removed

    made = f"{text_col} string, n_words long, n_removed long"
    return map_rows(docs.join(found, id_col, "left"), [text_col, "_spans"], made, lambda: row, passed or [id_col])
