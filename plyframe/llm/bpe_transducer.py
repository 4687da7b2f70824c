"""Byte-level BPE encoding through a lexicon of frequent words, and decoding.

The frequent words of the corpus are encoded once and compiled into a minimal acyclic automaton:
words share prefixes and suffixes, and the numbers on a word's arcs add up to its place in a table
of token ids. The automaton is one array in one file, which Spark hands to every executor and the
Python workers memory-map. Words that are not in it are merged pair by pair, with the same result.

Encoding follows a ``tokenizers`` file with a byte-level pre-tokenizer without added space: special
tokens inside a text become their own ids, nothing is added, cut or padded.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import char_range, kept

BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER, NUMBER = char_range("L"), char_range("N")
# How byte-level vocabularies of this kind cut a text before merging.
PIECES = re.compile(
    f"'(?:[sdmt]|ll|ve|re)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{BLANK}{LETTER}{NUMBER}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)
# A space that no word follows; elsewhere a text can be cut at its spaces.
LOOSE_BLANK = re.compile(rf" (?:[{BLANK}]|\Z)")

# A word belongs to the lexicon if it makes up this share of all words: at most 500,000 do.
MIN_SHARE = 2e-6
LONGEST_WORD = 48
COUNTED_WORDS = 400_000
CACHED_PIECES = 200_000
CACHED_WORDS = 400_000
SHORT_PIECE = 40
NO_MERGE = 1 << 62
SLICE_CHARS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and the byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceIds(dict):
    """Maps a piece of a text to its ids; the pieces met first stay in the mapping."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.merge = vocabulary.merge

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece)).tobytes()
        if len(self) < CACHED_PIECES and len(piece) <= LONGEST_WORD:
            self[piece] = ids
        return ids


class Vocabulary:
    """Merges and token bytes of a byte-level BPE ``tokenizers`` file."""

    def __init__(self, content: str):
        file = json.loads(content)
        ids, letters = file["model"]["vocab"], byte_letters()
        token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        self.pieces = PieceIds(self)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        # Pair of ids -> rank and merged id, each packed into one number.
        self.merges = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[a] << 20 | ids[b]] = rank << 20 | ids[a + b]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        token_bytes |= {i: token.encode() for token, i in self.special.items()}
        # The bytes of all tokens in one row, and where each token's begin and how many there are.
        self.sizes = np.zeros(max(token_bytes) + 1, np.int32)
        for i, token in token_bytes.items():
            self.sizes[i] = len(token)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.letters = np.frombuffer(b"".join(token_bytes[i] for i in sorted(token_bytes)), np.uint8)
        self.special_split = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece: the pair of lowest rank merges first, the leftmost among equals."""
        symbols = [self.byte_ids[b] for b in piece.encode()]
        return self.merge_short(symbols) if len(symbols) <= SHORT_PIECE else self.merge_long(symbols)

    def merge_short(self, symbols: list[int]) -> list[int]:
        """Looks through all pairs for each merge, which is faster than a heap as long as they are few."""
        find = self.merges.get
        pairs = [find(a << 20 | b, NO_MERGE) for a, b in pairwise(symbols)]
        while pairs and (merge := min(pairs)) != NO_MERGE:
            i = pairs.index(merge)
            del pairs[i], symbols[i]
            symbols[i] = merged = merge & 0xFFFFF
            if i:
                pairs[i - 1] = find(symbols[i - 1] << 20 | merged, NO_MERGE)
            if i < len(pairs):
                pairs[i] = find(merged << 20 | symbols[i + 1], NO_MERGE)
        return symbols

    def merge_long(self, symbols: list[int]) -> list[int]:
        size, find = len(symbols), self.merges.get
        # A heap entry is the merge and, in the low 32 bits, the position of its left symbol.
        heap = []
        for i in range(size - 1):
            if merge := find(symbols[i] << 20 | symbols[i + 1]):
                heap.append(merge << 32 | i)
        heapq.heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            entry = heapq.heappop(heap)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right >= size or symbols[left] < 0 or find(symbols[left] << 20 | symbols[right]) != entry >> 32:
                continue
            merged = entry >> 32 & 0xFFFFF
            symbols[left], symbols[right] = merged, -1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if merge := find(merged << 20 | symbols[following]):
                    heapq.heappush(heap, merge << 32 | left)
            previous = before[left]
            if previous >= 0 and (merge := find(symbols[previous] << 20 | merged)):
                heapq.heappush(heap, merge << 32 | previous)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a text without special tokens, as bytes of 32-bit numbers."""
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def decode(self, ids: Sequence[int]) -> str:
        ids = np.asarray(ids, np.int32)
        sizes = self.sizes[ids]
        shifts = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.letters[shifts + np.arange(len(shifts))].tobytes().decode("utf-8", "replace")


class Lexicon:
    """A minimal acyclic transducer from words to token ids, in one flat array.

    Sections of the array: sorted arcs as ``state << 8 | byte``, each arc's target and number, each
    state's word-end flag, the start of each word's ids, and the ids. The numbers along a word's
    path count the words that sort before it.
    """

    def __init__(self, flat: np.ndarray):
        ends = np.cumsum(flat[:6]) + 6
        self.arcs, self.targets, self.numbers, self.final, self.starts, self.ids = np.split(flat[: ends[-1]], [6, *ends[:-1]])[1:]

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in ``starts``, or -1; all words walk the automaton together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.zeros((len(words), LONGEST_WORD), np.uint8)
        short = np.flatnonzero(sizes <= LONGEST_WORD)
        inside = np.arange(LONGEST_WORD) < np.where(sizes <= LONGEST_WORD, sizes, 0)[:, None]
        letters[inside] = np.frombuffer(b"".join(words[i] for i in short), np.uint8)
        state, number = np.where(sizes <= LONGEST_WORD, 0, -1), np.zeros(len(words), np.int64)
        for at in range(int(sizes[short].max(initial=0))):
            walking = np.flatnonzero((sizes > at) & (state >= 0))
            wanted = state[walking] << 8 | letters[walking, at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            state[walking] = np.where(known, self.targets[arc], -1)
            number[walking] += self.numbers[arc]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)

    def word_ids(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place] : self.starts[place + 1]]


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> np.ndarray:
    """The flat array of a ``Lexicon``. Words are added in order; what follows the shared prefix of
    two neighbours is complete, so equal endings are merged as soon as they are known."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word's end, words below, ((byte, state), ...)), endings first
    path: list[list] = [[False, []]]  # the states of the current word that may still get arcs

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in known:
                known[key] = len(states)
                states.append((final, final + sum(states[s][1] for _, s in arcs), key[1]))
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], known[key])

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    # The start was closed last; numbering backwards makes it state 0.
    top = len(states) - 1
    arcs, targets, numbers = [], [], []
    for state, (final, _, out) in enumerate(reversed(states)):
        number = int(final)
        for byte, to in out:
            arcs.append(state << 8 | byte)
            targets.append(top - to)
            numbers.append(number)
            number += states[to][1]
    final = [int(s[0]) for s in reversed(states)]
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = list(chain.from_iterable(entries[w] for w in words))
    sections = [np.asarray(x, np.int64) for x in (arcs or [-1], targets or [0], numbers or [0], final, starts, ids)]
    return np.concatenate([np.array([len(x) for x in sections]), *sections])


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"]
        )
        seen.clear()
        return out

    for batch in batches:
        for text in batch.column(0):
            seen.update(text.as_py().split(" ")[1:])
            if len(seen) > COUNTED_WORDS:
                yield flush()
    yield flush()


def build_lexicon(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> str:
    """Compile the frequent words of all texts and hand the file to the executors; returns its name.

    A word is what stands between two spaces, and is encoded with the space before it.
    """
    words = docs.select(F.col(text_col).alias("text")).dropna().mapInArrow(count_words, "word string, n long")
    counts = words.groupBy("word").agg(F.sum("n").alias("n")).where(F.octet_length("word").between(1, LONGEST_WORD))
    total = docs.select(F.sum(F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit(" "))))).first()[0] or 0
    frequent = [row.word for row in counts.where(F.col("n") >= max(2, total * MIN_SHARE)).select("word").collect()]
    with open(vocabulary_file, encoding="utf-8") as f:
        merger = Vocabulary(f.read())
    entries = {w.encode(): array("i", merger.encode(f" {w}")) for w in frequent if not LOOSE_BLANK.match(f" {w}")}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="plyframe-lexicon-"), name)
    np.save(path, compile_lexicon(entries))
    docs.sparkSession.sparkContext.addFile(path)
    return name


class Encoder:
    """Encodes texts to 32-bit ids in bytes; remembers the words that it has met."""

    def __init__(self, merger: Vocabulary, lexicon: Lexicon):
        self.merger, self.lexicon = merger, lexicon
        self.known: dict[str, bytes] = {}

    def word_ids(self, words: set[str]) -> dict[str, bytes]:
        """The ids of at least these words: from the lexicon, or by merging those that it lacks."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, words
        new = list(new)
        for word, place in zip(new, self.lexicon.find([w.encode() for w in new]).tolist()):
            if place >= 0:
                self.known[word] = self.lexicon.word_ids(place).astype(np.int32).tobytes()
            else:
                self.known[word] = self.merger.encode(f" {word}")
        return self.known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words are looked up one by one unless blanks follow each other
        somewhere in the text, or it holds special tokens; then it is cut as a whole."""
        plain, special = self.merger.encode, self.merger.special_split
        split = [None if LOOSE_BLANK.search(t) or (special and special.search(t)) else t.split(" ") for t in texts]
        known = self.word_ids(set().union(*(words[1:] for words in split if words)))
        out = []
        for text, words in zip(texts, split):
            if words:
                out.append(plain(words[0]) + b"".join(map(known.__getitem__, words[1:])))
            else:
                ids = self.merger.special
                parts = special.split(text) if special else [text]
                out.append(b"".join(np.int32(ids[p]).tobytes() if p in ids else plain(p) for p in parts))
        return out


def encoder(content: str, lexicon: str) -> Encoder:
    return Encoder(Vocabulary(content), Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in runs of about ``SLICE_CHARS`` characters; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size > SLICE_CHARS:
            yield run
            run, size = [], 0
    yield run


def encode(
    docs: DataFrame, vocabulary_file: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, ids) of every document; with ``decoded`` also the ``text`` that its ids stand for.

    A null or empty text has no ids; equal texts have equal ids; an empty table gives none.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    lexicon = build_lexicon(docs, vocabulary_file, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(("encoder", lexicon), lambda: encoder(content.value, lexicon))
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                ids = words.encode(texts)
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                columns = {"doc_id": batch.column(0).slice(done, len(texts)), "ids": pa.ListArray.from_arrays(offsets, values)}
                if decoded:
                    columns["text"] = pa.array([words.merger.decode(np.frombuffer(x, np.int32)) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                done += len(texts)

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, text) of every row of (doc_id, ids); special tokens appear as their strings."""
    with open(vocabulary_file, encoding="utf-8") as f:
        content = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(content.value)
        for batch in batches:
            texts = [words.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
