"""Token counts of whole texts under a byte-pair vocabulary with scores, without making ids.

Adjacent symbols merge in order of the vocabulary's ranks: a heap holds the mergeable pairs,
a linked list holds the symbols, and the best pair is popped until none is left. The count is
the number of initial symbols minus the merges; a character outside the vocabulary counts once
per UTF-8 byte.

Merges never join a letter to a non-letter, nor anything to a space on its right, when no piece
of the vocabulary does. Texts are therefore cut there, and each distinct part is merged once per
worker process. The vocabulary is checked for this when it is loaded.
"""

from __future__ import annotations

import heapq
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.llm.text import char_range, kept, map_rows

SPACE = "▁"
LETTER = char_range("L")
PARTS = re.compile(f" *[{LETTER}]+| *[^{LETTER} ]+| +")
CACHED_PARTS = 1_000_000


class PairMerger(dict):
    """Maps a part of a text (spaces as spaces) to its number of tokens.

    ``scores`` gives the mergeable pieces; a higher score merges earlier, the leftmost pair first
    among equals. Parts met first stay in the mapping, up to ``CACHED_PARTS``.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.alphabet = {piece for piece in scores if len(piece) == 1}
        if not self.alphabet.issuperset("".join(scores)):
            raise ValueError("the vocabulary lacks characters that its own pieces are made of")
        self.words = WordCounts(self)
        self.cuttable = all(PARTS.fullmatch(piece.replace(SPACE, " ")) for piece in scores)

    def __missing__(self, part: str) -> int:
        n = self.merge(part.replace(" ", SPACE))
        if len(self) < CACHED_PARTS and len(part) <= 64:
            self[part] = n
        return n

    def merge(self, text: str) -> int:
        rank_of = self.ranks.get
        symbols = list(text)
        size = len(symbols)
        count = size
        if not self.alphabet.issuperset(symbols):
            count += sum(len(s.encode()) - 1 for s in symbols if s not in self.alphabet)
        # A heap entry is the pair's rank and, in the low half, the position of its left symbol.
        heap = []
        for i in range(size - 1):
            if (rank := rank_of(symbols[i] + symbols[i + 1])) is not None:
                heap.append(rank << 32 | i)
        heapq.heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            entry = heapq.heappop(heap)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right >= size or not symbols[left]:
                continue
            pair = symbols[left] + symbols[right]
            if rank_of(pair) != entry >> 32:
                continue  # one of the two has merged with another symbol since
            count -= 1
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (rank := rank_of(pair + symbols[following])) is not None:
                    heapq.heappush(heap, rank << 32 | left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of(symbols[previous] + pair)) is not None:
                heapq.heappush(heap, rank << 32 | previous)
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.cuttable:
            return self.merge(f" {text}".replace(" ", SPACE))
        if "  " in f" {text} ":
            return sum(map(self.__getitem__, PARTS.findall(f" {text}")))
        return sum(map(self.words.__getitem__, text.split(" ")))


class WordCounts(dict):
    """Maps a word, which a single space precedes in the text, to its number of tokens."""

    def __init__(self, parts: PairMerger):
        super().__init__()
        self.parts = parts

    def __missing__(self, word: str) -> int:
        n = sum(map(self.parts.__getitem__, PARTS.findall(f" {word}")))
        if len(self) < CACHED_PARTS and len(word) <= 64:
            self[word] = n
        return n


def pair_merger(model: bytes) -> PairMerger:
    """The merger for a SentencePiece BPE model."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(vocabulary.vocab_size())
    return PairMerger(
        {
            vocabulary.id_to_piece(i): vocabulary.get_score(i)
            for i in ids
            if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))
        }
    )


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, passed: list[str] | None = None, text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document; ``passed`` names other columns to
    return in place of doc_id.

    ``model_file`` is a SentencePiece BPE model with byte fallback, identity normalisation and a
    space put before the text; the driver reads it and sends its half megabyte with the tasks.
    A null or empty text has no bytes and no tokens. Equal rows give equal counts, one row each;
    an empty table gives an empty result.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def rows():
        merger = kept(("pieces", model), lambda: pair_merger(model))

        def row(text):
            return len(text.encode()) if text else 0, merger.count(text)

        return row

    counted = map_rows(docs, [text_col], "n_bytes long, n_tokens long", rows, passed or ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
