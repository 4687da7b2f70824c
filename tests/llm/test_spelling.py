"""Spelling variants against plain Python."""

import random
import re
from collections import Counter

import pytest
from odd_rows import no_documents, odd_documents, odd_texts

from plyframe.llm import spelling_variants
from plyframe.llm.spelling_variants import frequent_words, group_variants, one_edit


def edits(word, letters):
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for c in letters:
        out |= {word[:i] + c + word[i + 1 :] for i in range(len(word))} | {word[:i] + c + word[i:] for i in range(len(word) + 1)}
    return out - {word}


def expected(counts):
    letters = set("".join(counts))
    out = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word, letters) if w in counts)
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[word] = [form, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.insert(1, root)
    return {w: tuple(row) for w, row in out.items()}


def made_up_words(count):
    """Made-up words with mistakes, mistakes of mistakes, and very many of one letter."""
    rng = random.Random(5)
    words = {"".join(rng.choice("entéax") for _ in range(rng.randrange(1, 12))) for _ in range(count)}
    words |= {"e" * n + rest for n in range(5, 14) for rest in ("", "n", "t", "xy")}
    return {w: rng.choice([1, 1, 5, 25, 125, 700]) for w in sorted(words)}


@pytest.mark.parametrize("block_words", [16384, 40])
def test_groups_match_plain_python(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    counts = made_up_words(1500)
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long").repartition(4)
    rows = group_variants(words).collect()
    assert len(rows) == len(counts)
    assert {r.word: tuple(r)[1:] for r in rows} == expected(counts)


def test_one_edit_is_exactly_one():
    words = sorted({"".join(random.Random(i).choice("ab") for _ in range(i % 6)) for i in range(300)})
    for a in words:
        for b in words:
            assert one_edit(a, b) == (b in edits(a, "ab"))


def test_words_of_odd_documents(spark):
    found = {r.word: r.n for r in frequent_words(odd_documents(spark), shortest=4, least=2).collect()}
    runs = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in odd_texts() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert found == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 2}
    assert group_variants(frequent_words(no_documents(spark))).count() == 0
