"""Token counts, encoding and decoding agree with the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents

from plyframe.llm import bpe_transducer, token_counts

PIECES = ["a", " ", "  ", "\n", "the", "ing", "'s", "12", "é", "漢", "🙂", "...", "▁", "<s>", "<|endoftext|>", "²", "\x85", "\x1c"]


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(count)]


def test_counts_equal_the_library(spark):
    import sentencepiece

    file = vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    counted = token_counts.count_tokens(docs, file).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(library.encode(t)) for i, t in texts.items()}
    assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 4096) for r in counted)
    assert token_counts.count_tokens(no_documents(spark), file).count() == 0
    merger = token_counts.pair_merger(open(file, "rb").read())
    for text in random_texts(3000):
        assert merger.count(text) == len(library.encode(text)), repr(text)


def test_a_vocabulary_that_cannot_be_cut_merges_whole_texts():
    merger = token_counts.PairMerger({"a": -9, "b": -9, "▁": -9, "b▁": -1, "b▁a": -2})
    assert not merger.cuttable
    assert merger.count("b a") == 2  # a space in front, then the piece with a space inside


def test_encoding_equals_the_library_and_decodes_back(spark):
    from tokenizers import Tokenizer

    file = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = bpe_transducer.encode(docs, file, decoded=True)
    for row in encoded.collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.text == library.decode(row.ids, skip_special_tokens=False) == texts[row.doc_id]
    assert {r.doc_id: r.text for r in bpe_transducer.decode(encoded, file).collect()} == texts
    assert bpe_transducer.encode(no_documents(spark), file).count() == 0


def test_random_texts_encode_like_the_library():
    from tokenizers import Tokenizer

    file = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    merger = bpe_transducer.Vocabulary(open(file, encoding="utf-8").read())
    entries = {w.encode(): np.frombuffer(merger.encode(f" {w}"), np.int32).tolist() for w in ("the", "a", "ingthe")}
    encoder = bpe_transducer.Encoder(merger, bpe_transducer.Lexicon(bpe_transducer.compile_lexicon(entries)))
    texts = random_texts(3000)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_looked_up_once(monkeypatch):
    merger = bpe_transducer.Vocabulary(open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8").read())
    entries = {b"the": np.frombuffer(merger.encode(" the"), np.int32).tolist()}
    looked_up = []

    class Watched(bpe_transducer.Lexicon):
        def find(self, words):
            looked_up.extend(words)
            return super().find(words)

    encoder = bpe_transducer.Encoder(merger, Watched(bpe_transducer.compile_lexicon(entries)))
    texts = ["all the rarest wordlings", "of the rarest wordlings"]
    first = encoder.encode(texts)
    assert encoder.encode(texts) == first and sorted(looked_up) == [b"rarest", b"the", b"wordlings"]
    monkeypatch.setattr(bpe_transducer, "CACHED_WORDS", 2)
    assert [encoder.encode([t])[0] for t in texts] == first


def test_short_and_long_pieces_merge_alike():
    merger = bpe_transducer.Vocabulary(open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in [*random_texts(1000), "a" * 99, "thethe" * 20]:
        symbols = [merger.byte_ids[b] for b in text.encode()]
        assert merger.merge_short(symbols[:]) == merger.merge_long(symbols[:]), repr(text)


@pytest.mark.parametrize("words", [[], [b"a"], [b"a", b"ab", b"b"], [b"walking", b"talking", b"walks", b"talks", b"walk"]])
def test_lexicon_finds_its_words_and_no_others(words):
    entries = {w: list(w) for w in words}
    lexicon = bpe_transducer.Lexicon(bpe_transducer.compile_lexicon(entries))
    places = lexicon.find(words)
    assert [lexicon.word_ids(p).tolist() for p in places] == [entries[w] for w in words]
    assert (lexicon.find([b"", b"wal", b"talkings", b"x" * 99]) == -1).all()


def test_equal_endings_share_states():
    few = bpe_transducer.Lexicon(bpe_transducer.compile_lexicon({w: [1] for w in (b"walking", b"talking")}))
    assert len(few.final) == 8  # one path; only the first letters differ
