"""Language identification that looks at known words first and backs off to character n-grams.

A word of the lexicon scores by its log frequency in each language. A word outside it scores by the
longest character n-grams of it that are known, so unseen inflections still speak for a language.
The scores of a document's words add up, and the best language wins.

Both tables are counted over all labelled documents. They keep only entries that make up at least
``MIN_SHARE`` of a language's counts, which bounds them to ``1 / MIN_SHARE`` entries a language (and
a language and n-gram length) however large the corpus is; that is what the tasks receive.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import char_range, kept, map_rows
from plyframe.sources.tables import materialize, release

WORDS = re.compile(f"[{char_range('L')}]+")
# Letters beyond U+FFFF are tried one range after the other wherever a word ends, but few texts have such characters.
BEYOND = re.compile("[\U00010000-\U0010FFFF]")
COMMON_WORDS = re.compile(f"[{re.split('[^\0-\uFFFF]', char_range('L'))[0]}]+")
LONGEST_GRAM = 4
MIN_SHARE = 1e-5
UNDETERMINED = "und"
CACHED_WORDS = 400_000

COUNTS = "lang string, size int, entry string, n long"


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters in a text."""
    text = text.lower()
    return (WORDS if BEYOND.search(text) else COMMON_WORDS).findall(text)


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word with its edges marked; a single character has no edges."""
    marked = f" {word} " if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def as_batch(counts: dict[tuple, int]) -> pa.RecordBatch:
    keys = list(counts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([k[0] for k in keys], pa.string()),
            pa.array([k[1] for k in keys], pa.int32()),
            pa.array([k[2] for k in keys], pa.string()),
            pa.array(counts.values(), pa.int64()),
        ],
        names=["lang", "size", "entry", "n"],
    )


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by language; what a task has counted goes out whenever it becomes large."""
    seen: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            yield as_batch({(lang, 0, word): n for word, n in counts.items()})
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            seen[lang.as_py()].update(words_of(text.as_py()))
        if sum(map(len, seen.values())) > CACHED_WORDS:
            yield from flush()
    yield from flush()


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character n-grams by language and length, each word counting as often as it occurs."""
    seen: dict[tuple[str, int], dict[str, int]] = defaultdict(lambda: defaultdict(int))

    def flush() -> pa.RecordBatch:
        out = as_batch({(*key, gram): n for key, counts in seen.items() for gram, n in counts.items()})
        seen.clear()
        return out

    for batch in batches:
        for lang, word, n in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
            for size in range(1, LONGEST_GRAM + 1):
                counts = seen[lang, size]
                for gram in grams(word, size):
                    counts[gram] += n
        if sum(map(len, seen.values())) > CACHED_WORDS:
            yield flush()
    yield flush()


def frequent(counts: DataFrame) -> DataFrame:
    """The entries with at least ``MIN_SHARE`` of their language's and length's counts, and the totals."""
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), ["lang", "size"]).where(F.col("n") >= F.col("total") * MIN_SHARE)


class LanguageModel:
    """Scores words by language. Rows of ``scores`` are words, columns the sorted languages."""

    def __init__(self, entries: list[tuple[str, int, str, int, int]]):
        self.languages = sorted({lang for lang, *_ in entries})
        column = {lang: i for i, lang in enumerate(self.languages)}
        shares: dict[int, dict[str, list[float]]] = defaultdict(dict)
        for lang, size, entry, n, total in entries:
            shares[size].setdefault(entry, [math.log(MIN_SHARE / 10)] * len(column))[column[lang]] = math.log(n / total)
        self.tables = shares
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(column)))

    def word_score(self, word: str) -> list[float]:
        if known := self.tables[0].get(word):
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            table = self.tables[size]
            if found := [table[g] for g in grams(word, size) if g in table]:
                return [sum(scores) / len(found) for scores in zip(*found)]
        return [0.0] * len(self.languages)

    def row(self, word: str) -> int:
        """Where the word's scores are kept from now on."""
        row = self.rows[word] = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.word_score(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows = list(map(self.rows.get, words))
        others = [w for w, r in zip(words, rows) if r is None] if None in rows else []
        total = np.zeros(len(self.languages))
        if others:
            rows = [r for r in rows if r is not None]
            for word, n in Counter(others).items():
                if len(self.rows) < CACHED_WORDS:
                    rows.extend([self.row(word)] * n)
                else:
                    total += np.multiply(self.word_score(word), n)
        total += self.scores[rows].sum(axis=0)
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[tuple]:
    """The entries of a ``LanguageModel`` from documents whose language is known.

    Rows without text or language teach nothing; an empty table gives an empty model.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    words = texts.mapInArrow(count_words, COUNTS).groupBy("lang", "size", "entry").agg(F.sum("n").alias("n"))
    words = materialize(words, "language-words")
    letters = words.mapInArrow(count_grams, COUNTS).groupBy("lang", "size", "entry").agg(F.sum("n").alias("n"))
    letters = materialize(letters, "language-letters")
    known = frequent(words).unionByName(frequent(letters))
    entries = [tuple(row) for row in known.select("lang", "size", "entry", "n", "total").collect()]
    release(words)
    release(letters)
    return entries


def identify(docs: DataFrame, entries: list[tuple], passed: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its text alone; ``passed`` names other
    columns to return in place of doc_id.

    A text that is null or has no letter is ``und`` with score 0, as is every text under an empty
    model. Among equal scores the first language in alphabetical order wins.
    """
    shared, run = docs.sparkSession.sparkContext.broadcast(entries), uuid.uuid4().hex

    def rows():
        return kept(("language", run), lambda: LanguageModel(shared.value)).predict

    return map_rows(docs, [text_col], "lang_pred string, score double", rows, passed or ["doc_id"])


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
