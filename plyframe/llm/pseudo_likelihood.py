"""Masked pseudo-likelihood: how well a small network predicts each word from both of its sides.

The network sees the ``REACH`` symbols before and after a position, never the one in it, and gives
the chance of every symbol there. Symbols are the most frequent words of the corpus; rarer words
share a symbol with those that end alike. Symbols lie in groups: the network first gives the chance of
every group, then that of every symbol within the group of the actual one. Their product is the exact
chance of the symbol, at the cost of two short lists instead of a long one.

The chance of a word is that of its symbol times the word's share among all words of the symbol, as
counted over the corpus. A document's score is the sum of the log chances of its words. Tasks receive
the counts of at most ``KNOWN_WORDS`` words; those of all others are joined to the documents.

Every document takes part in the training: each Spark task masks and learns every
position of its own documents, starting from the same weights, and the weights of all tasks are averaged by the
number of positions behind them before the next round begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import kept
from plyframe.sources.tables import materialize, release

SYMBOLS = 512
ENDINGS = 128
WORDS = SYMBOLS - ENDINGS - 1  # symbol 0 stands for what lies beyond a text's ends
REACH = 3
HIDDEN = 32
# Every position is masked and learned from in one of ROUNDS rounds, that of its document.
ROUNDS = 2
STEP = 4096
GROUPS = 16
GROUP_SYMBOLS = SYMBOLS // GROUPS
SLICE_WORDS = 200_000
LOOKUP_WORDS = 1_000_000  # each run of texts has to index the known words anew
KNOWN_WORDS = 400_000

SHAPES = {
    "inputs": (2 * REACH, SYMBOLS, HIDDEN),
    "inner": (HIDDEN,),
    "groups": (HIDDEN, GROUPS),
    "groups_base": (GROUPS,),
    "symbols": (GROUPS, HIDDEN, GROUP_SYMBOLS),
    "symbols_base": (GROUPS, GROUP_SYMBOLS),
}
OFFSETS = [d for d in range(-REACH, REACH + 1) if d]


class Model(NamedTuple):
    """What ``score`` needs: the words with a symbol of their own, the network's weights, how many words
    each shared symbol stands for, the most frequent of those words (joined by blanks) with their
    counts, and a table (word, n) of the others that occur more than once."""

    words: list[bytes]
    weights: np.ndarray
    totals: np.ndarray
    known: bytes
    counts: np.ndarray
    others: DataFrame


def shared_symbol(word: bytes) -> int:
    return 1 + zlib.crc32(word[-2:]) % ENDINGS


class Alphabet:
    """Numbers words by their symbols."""

    def __init__(self, words: list[bytes]):
        self.words = pa.array(words, pa.binary())
        self.codes = np.arange(1 + ENDINGS, 1 + ENDINGS + len(words), dtype=np.int32)

    def number(self, words: pa.Array) -> np.ndarray:
        """The code of each word; one that has none of its own gets the symbol of its ending."""
        endings = pc.binary_slice(words, -2).dictionary_encode()
        symbols = np.array([shared_symbol(e) for e in endings.dictionary.to_pylist()], np.int32)
        codes = symbols[endings.indices]
        places = pc.index_in(words, self.words)
        own = places.is_valid().to_numpy(zero_copy_only=False)
        codes[own] = self.codes[places.drop_null()]
        return codes

    def line_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """All texts as one row of symbols with ``REACH`` blanks around each, where each begins, and all words."""
        words, ends = split_words(texts)
        distinct = words.dictionary_encode()
        symbols = self.number(distinct.dictionary)
        starts = ends + REACH * np.arange(1, len(ends) + 1)
        row = np.zeros(starts[-1], np.int32)
        row[np.arange(len(words)) + np.repeat(starts[:-1] - ends[:-1], np.diff(ends))] = symbols[distinct.indices]
        return row, starts, words


class Lexicon(Alphabet):
    """Numbers words by codes: a word's symbol, or a number from ``SYMBOLS`` on for a known word that shares one.

    ``symbols`` and ``shares`` have the symbol and the log share within it for each code. A word that is
    not known counts as one that occurs once, and has the code of its shared symbol.
    """

    def __init__(self, words: list[bytes], totals: np.ndarray, known: bytes, counts: np.ndarray):
        super().__init__(words)
        rarer = known.split()
        self.words = pa.array(words + rarer, pa.binary())
        self.codes = np.append(self.codes, np.arange(SYMBOLS, SYMBOLS + len(rarer), dtype=np.int32))
        self.symbols = np.append(np.arange(SYMBOLS), list(map(shared_symbol, rarer))).astype(np.int32)
        once = np.zeros(SYMBOLS)
        once[1 : ENDINGS + 1] = -np.log(totals + 1)
        self.shares = once[self.symbols]
        self.shares[SYMBOLS:] += np.log(counts)


# Scores have a row for each choice and a column for each position, so that sums over the choices are fast.
def softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def log_chance(scores: np.ndarray, choice: int | np.ndarray) -> np.ndarray:
    """The log of the softmax at one choice for each position."""
    scores -= scores.max(axis=0)
    chosen = scores[choice, np.arange(scores.shape[1])]
    return chosen - np.log(np.exp(scores, out=scores).sum(axis=0))


def sums_by_symbol(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that occur, and for each the sum of its rows."""
    symbols = symbols.astype(np.int16)  # short numbers are sorted faster
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    # Two neighbouring columns are added up as one complex number, in half the time.
    pairs = rows.take(order, axis=0).view(np.complex64)
    return symbols[first], np.add.reduceat(pairs, first, axis=0).view(np.float32)


def runs_by_group(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts symbols of a group together, and (group, start, end) of each group there."""
    groups = (symbols // GROUP_SYMBOLS).astype(np.int16)  # short numbers are sorted faster
    order = np.argsort(groups, kind="stable")
    bounds = np.searchsorted(groups[order], np.arange(GROUPS + 1)).tolist()
    return order, [(g, i, j) for g, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]


class Network:
    """Window network: the embeddings of the neighbours add up, one hidden layer, a softmax over the
    groups of symbols and one within the group."""

    def __init__(self, flat: np.ndarray | None = None):
        if flat is None:
            rng = np.random.default_rng(0)
            parts = [rng.normal(0, 0.0 if name == "inner" or name.endswith("base") else 0.1, s) for name, s in SHAPES.items()]
            flat = np.concatenate([p.ravel() for p in parts])
        self.flat = flat.astype(np.float32)
        ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
        views = [v.reshape(s) for v, s in zip(np.split(self.flat, ends[:-1]), SHAPES.values())]
        self.inputs, self.inner, self.groups, self.groups_base, self.symbols, self.symbols_base = views
        # Sums of squared slopes, for the step sizes.
        self.squares = {name: np.full(s, 1e-6, np.float32) for name, s in SHAPES.items()}

    def hidden(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = self.inputs[0].take(row[at + OFFSETS[0]], axis=0)
        for table, offset in zip(self.inputs[1:], OFFSETS[1:]):
            total += table.take(row[at + offset], axis=0)
        total += self.inner
        return np.tanh(total, out=total)

    def log_chances(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log chance of the symbol at each position, given its neighbours."""
        out = np.empty(len(at), np.float32)
        for i in range(0, len(at), 4096):
            some = at[i : i + 4096]
            order, runs = runs_by_group(row[some])
            some = some[order]
            hidden, own = self.hidden(row, some), row[some]
            chances = log_chance(self.groups.T @ hidden.T + self.groups_base[:, None], own // GROUP_SYMBOLS)
            for g, a, b in runs:
                within = self.symbols[g].T @ hidden[a:b].T + self.symbols_base[g][:, None]
                chances[a:b] += log_chance(within, own[a:b] % GROUP_SYMBOLS)
            out[i + order] = chances
        return out

    def descend(self, name: str, part: int | slice | tuple, slope: np.ndarray, rate: float) -> None:
        """One step of adaptive gradient descent on a part of the weights ``name``."""
        square = self.squares[name]
        square[part] += slope**2
        getattr(self, name)[part] -= rate * slope / np.sqrt(square[part])

    def learn(self, row: np.ndarray, at: np.ndarray, rate: float = 0.1) -> None:
        """One step on the masked positions ``at``."""
        order, runs = runs_by_group(row[at])
        at = at[order]
        hidden, own = self.hidden(row, at), row[at]
        # The slopes of the log chances: the chances, less one for what is actually there.
        miss = softmax(self.groups.T @ hidden.T + self.groups_base[:, None])
        miss[own // GROUP_SYMBOLS, np.arange(len(at))] -= 1
        miss /= len(at)
        back = miss.T @ self.groups.T
        for g, a, b in runs:
            here = softmax(self.symbols[g].T @ hidden[a:b].T + self.symbols_base[g][:, None])
            here[own[a:b] % GROUP_SYMBOLS, np.arange(b - a)] -= 1
            here /= len(at)
            back[a:b] += here.T @ self.symbols[g].T
            self.descend("symbols", g, (here @ hidden[a:b]).T, rate)
            self.descend("symbols_base", g, here.sum(axis=1), rate)
        back *= 1 - hidden**2
        everything = slice(None)
        self.descend("groups", everything, (miss @ hidden).T, rate)
        self.descend("groups_base", everything, miss.sum(axis=1), rate)
        self.descend("inner", everything, back.sum(axis=0), rate)
        for i, offset in enumerate(OFFSETS):
            symbols, slope = sums_by_symbol(row[at + offset], back)
            self.descend("inputs", (i, symbols), slope, rate)


def text_slices(column: pa.Array, words: int = SLICE_WORDS) -> Iterator[pa.Array]:
    """The texts of a batch in runs of about ``words`` words."""
    start, size = 0, 0
    for end, length in enumerate(pc.utf8_length(column).to_pylist(), 1):
        size += length or 0
        if size > 6 * words:
            yield column.slice(start, end - start)
            start, size = end, 0
    if start < len(column):
        yield column.slice(start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and how many there are before each text and in all; null counts as empty."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten().cast(pa.binary())
    # Blanks at the ends of a text leave empty words there.
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    offsets = lists.offsets.to_numpy()
    return words.filter(filled), before[offsets - offsets[0]]


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(0), LOOKUP_WORDS):
            counts = split_words(texts)[0].value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), names=["word", "n"])


def count_shares(counts: DataFrame, words: dict[bytes, int]) -> tuple[np.ndarray, bytes, np.ndarray, DataFrame]:
    """The last four parts of a ``Model``, from the counts of all words and those with their own symbol."""
    ending = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(ENDINGS)).alias("ending")
    totals = np.zeros(ENDINGS)
    for ending, n in counts.groupBy(ending).agg(F.sum("n")).collect():
        totals[ending] = n
    for word, n in words.items():
        totals[shared_symbol(word) - 1] -= n
    # Counts in steps of nine percent, at most 512 of them: the lowest from which on few enough words remain.
    level = F.floor(F.log2("n") * 8)
    least, room = 512, KNOWN_WORDS
    for step, size in sorted(counts.groupBy(level).count().collect(), reverse=True):
        room -= size
        if room < 0:
            break
        least = step
    known = counts.where(level >= least).toArrow()
    rarer = [(w, n) for w, n in zip(*(known.column(c).to_pylist() for c in ("word", "n"))) if w not in words]
    others = materialize(counts.where((level < least) & (F.col("n") > 1)), "likelihood-others")
    return totals, b" ".join(w for w, _ in rarer), np.array([n for _, n in rarer], np.int64), others


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """The network's weights and the words' shares, learned from all documents.

    What comes back to the driver is one row per weight and per known word, whatever the number of
    documents. Empty and null texts teach nothing; without any words the weights stay as they begin.
    """
    texts = docs.select(F.col(text_col).alias("text")).dropna()
    counts = texts.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "likelihood-words")
    frequent = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()}
    words, shares = list(frequent), count_shares(counts, frequent)
    release(counts)
    spark = docs.sparkSession
    weights = Network().flat
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast((words, weights))

        def learn(batches: Iterable[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            alphabet, network = Alphabet(start.value[0]), Network(start.value[1].copy())
            rng, learned = np.random.default_rng(0), 0
            for batch in batches:
                for run in text_slices(batch.column(0)):
                    row, _, _ = alphabet.line_up(run)
                    masked = rng.permutation(np.flatnonzero(row))
                    for i in range(0, len(masked), STEP):
                        network.learn(row, masked[i : i + STEP])
                    learned += len(masked)
            if learned:
                place = pa.array(np.arange(len(network.flat), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [place, pa.array(network.flat.astype(np.float64) * learned), pa.array(np.full(len(place), learned))],
                    names=["place", "weighted", "learned"],
                )

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        models = part.mapInArrow(learn, "place int, weighted double, learned long")
        mean = models.groupBy("place").agg((F.sum("weighted") / F.sum("learned")).alias("weight")).toPandas()
        if len(mean):
            weights = mean.sort_values("place")["weight"].to_numpy(np.float32)
    return Model(words, weights, *shares)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of every document.

    ``log_likelihood`` is the sum over all words of the text, 0 for a null or empty one, whose
    ``per_word`` is null. A word that the model has not seen counts like one that it has seen once.
    Equal texts get equal scores up to rounding.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.words, *model[2:5]))
    name = uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = kept(("likelihood", name), lambda: Lexicon(*shared.value[1:]))
        network = Network(shared.value[0])
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(2), LOOKUP_WORDS):
                codes, starts, words = lexicon.line_up(texts)
                row = lexicon.symbols[codes]
                sums = np.zeros(len(row) + 1)
                at = np.flatnonzero(row)
                sums[at + 1] = network.log_chances(row, at) + lexicon.shares[codes[at]]
                sums = np.cumsum(sums)
                unknown = codes[at] <= ENDINGS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        batch.column(1).slice(done, len(texts)),
                        pa.array(np.diff(starts) - REACH),
                        pa.array(np.diff(sums[starts])),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(at[unknown], starts), pa.int32()), words.filter(pa.array(unknown))
                        ),
                    ],
                    names=["place", "doc_id", "n_words", "log_likelihood", "unknown"],
                )
                done += len(texts)

    picked = docs.select(
        F.monotonically_increasing_id().alias("place"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    made = "place long, doc_id long, n_words long, log_likelihood double, unknown array<binary>"
    scored = materialize(picked.mapInArrow(run, made), "likelihood-scores")
    # Words that occur once add nothing to what they count for already.
    more = scored.select("place", F.explode("unknown").alias("word")).join(model.others, "word")
    more = more.groupBy("place").agg(F.sum(F.log("n")).alias("more"))
    total = F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "place", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("per_word")
    )
