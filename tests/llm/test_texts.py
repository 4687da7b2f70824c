"""Quality rules, language identification, near copies and repeated passages against plain versions."""

import re
from collections import Counter, defaultdict

import xxhash
from odd_rows import no_documents, odd_documents, prose

from plyframe.llm import language_id, quality_rules, simhash_tiles, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measurements_equal_a_plain_count(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in quality_rules.apply_rules(docs).collect():
        text = texts[row.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.apply_rules(no_documents(spark)).count() == 0


def test_policies_and_ablations_need_only_the_ledger(spark):
    texts = [prose(i, 80) for i in range(4)] + ["### " * 80, "too short", prose(9, 80) + " #" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = quality_rules.rule_ledger(docs)
    policy = quality_rules.Policy("test", ("few_words", "many_symbols"))
    kept = {r.doc_id for r in ledger.where(quality_rules.passes(policy)).collect()}
    assert kept == {0, 1, 2, 3}
    effect = {r.rule: (r.failing, r.failing_alone) for r in quality_rules.ablations(ledger, policy).collect()}
    assert effect == {"few_words": (1, 1), "many_symbols": (2, 2)}


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.where(language_id.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)


def test_languages_of_odd_texts(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in language_id.identify(docs, language_id.train(docs)).collect():
        lettered = any(c.isalpha() for c in texts[row.doc_id])
        assert (row.lang_pred != "und") == lettered
        assert 0 <= row.score <= 1
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(no_documents(spark))).collect()} == {"und"}


def test_unseen_words_fall_back_to_their_letters():
    entries = [("x", 0, "zum", 5, 5), ("y", 0, "que", 5, 5), ("x", 4, "chte", 9, 90), ("y", 1, "q", 1, 100)]
    model = language_id.LanguageModel(entries)
    assert model.predict("Lichter")[0] == "x"
    assert model.predict("quai")[0] == "y"
    assert model.predict("zum Lichter que zum")[0] == "x"


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, radius):
    group = {i: i for i in marks}
    while True:
        before = dict(group)
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= radius:
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return group


def test_near_copies_of_odd_texts(spark):
    docs = odd_documents(spark)
    marks = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(marks, 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_tiles.near_duplicates(docs).collect()}
    assert found == {i: (f"{mark:016x}", groups[i]) for i, mark in marks.items()}
    assert simhash_tiles.near_duplicates(no_documents(spark)).count() == 0


def test_chains_of_fingerprints_join_across_tiles(spark):
    chain = [0]
    for bits in range(0, 60, 3):  # each differs from the one before in three bits and lies in another tile
        chain.append(chain[-1] | 0b111 << bits)
    marks = spark.createDataFrame([(m - (m >> 63 << 64),) for m in chain], "simhash long")
    links = [(r.a, r.b) for r in simhash_tiles.simhash_links(marks, 3).collect()]
    joined = {0}
    for _ in chain:
        joined |= {x for link in links if joined & set(link) for x in link}
    assert joined == set(chain)


def plain_removal(texts, window):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    places = defaultdict(list)
    for i, own in words.items():
        for start in range(len(own) - window + 1):
            places[tuple(own[start : start + window])].append((i, start))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for i, start in found:
                gone[i].update(range(start, start + window))
    return {i: [w for k, w in enumerate(own) if k not in gone[i]] for i, own in words.items()}


def test_repeated_passages_of_odd_texts(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for window in (35, 5):
        kept = plain_removal(texts, window)
        rows = substring_dedup.remove_repeats(docs, window).collect()
        assert {r.doc_id: WORD.findall(r.text) for r in rows} == kept
        assert all(r.n_words - r.n_removed == len(kept[r.doc_id]) for r in rows)
    assert substring_dedup.remove_repeats(no_documents(spark)).count() == 0


def test_repeats_inside_one_text_and_blanks_around_a_cut(spark):
    passage = " ".join(f"w{i}" for i in range(8))
    text = f"first line\n{passage}\nmiddle  {passage} last"
    docs = spark.createDataFrame([(1, text), (2, "w1 w2 w3 w4 alone")], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs, 6).collect()}
    assert rows == {1: "first line\nmiddle  last", 2: "w1 w2 w3 w4 alone"}


def test_low_variety_texts(spark):
    texts = {1: "a b " * 60, 2: "a " * 90 + "c", 3: "b a " * 30, 4: " ".join("abcabcabcabdabc" * 5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for window in (7, 35):
        rows = substring_dedup.remove_repeats(docs, window).collect()
        assert {r.doc_id: r.text.split() for r in rows} == plain_removal(texts, window)


def test_a_sentence_in_many_surroundings_overfills_no_automaton(spark, monkeypatch):
    find = substring_dedup.repeated_spans

    def bounded(passages, window):
        assert sum(len(letters) for letters, _ in passages) <= 3000
        return find(passages, window)

    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 1000)
    monkeypatch.setattr(substring_dedup, "repeated_spans", bounded)
    sentence = prose(0, 30)
    texts = {i: f"{prose(2 * i + 1, 40)} {sentence} {prose(2 * i + 2, 40)}" for i in range(300)}
    texts |= {i: f"{prose(i, 50)} {sentence} {prose(9999, 3 + i % 9)} {prose(-i, 20)}" for i in range(1000, 1030)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: r.text.split() for r in rows} == plain_removal(texts, 35)
    assert 0 < sum(r.n_removed > 0 for r in rows) < 31


def test_words_are_the_same_with_and_without_letters_beyond_the_common_ones():
    from plyframe.llm.language_id import WORDS, words_of

    # Made-up texts: all letters and other characters up to U+FFFF, then some from beyond.
    common = " ".join(chr(c) + chr(c + 1) for c in range(0xD7FE)) + "".join(map(chr, range(0xE000, 0x10000)))
    for text in ("", "Ein Wort, two words; 3 Äpfel", common, common + "a𐐀b 😀c", "𝒳yz"):
        assert words_of(text) == WORDS.findall(text.lower())
