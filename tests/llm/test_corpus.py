"""Sharding, mixing, vector search and scoring on small tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from plyframe.llm import balanced_shards, pseudo_likelihood, source_mixing, vector_search


def text_hash():
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def check_even(rows, shards):
    sizes = Counter(r.shard for r in rows)
    counts = [sizes[s] for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    slots = defaultdict(set)
    for r in rows:
        slots[r.shard].add(r.slot)
    assert all(slots[s] == set(range(sizes[s])) for s in sizes)


def test_shards_are_even_and_keep_copies_together(spark):
    groups = {f"copy {g}": 2 + g % 5 for g in range(30)}
    texts = [t for t, n in groups.items() for _ in range(n)] + [f"alone {i}" for i in range(137)]
    docs = spark.createDataFrame([(i * 13 % 9973, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = balanced_shards.assign_shards(docs, text_hash(), shards=7).join(docs, "doc_id").collect()
    assert len(rows) == len(texts)
    check_even(rows, 7)
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert sum(len(homes[t]) == 1 for t in groups) >= 28


@pytest.mark.parametrize("copies", [60, 0])
def test_a_group_larger_than_a_shard_is_split(spark, copies):
    texts = ["copy"] * (120 - copies // 2) + ["other"] * copies + [f"alone {i}" for i in range(11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = balanced_shards.assign_shards(docs, text_hash(), shards=5).collect()
    assert len(rows) == len(texts)
    check_even(rows, 5)


def test_shards_of_odd_and_no_documents(spark):
    rows = balanced_shards.assign_shards(odd_documents(spark), text_hash(), shards=4).collect()
    assert len(rows) == odd_documents(spark).count()
    check_even(rows, 4)
    assert balanced_shards.assign_shards(no_documents(spark), text_hash()).count() == 0


def test_moves_never_overfill_a_shard():
    rng = np.random.default_rng(0)
    for _ in range(200):
        size = rng.integers(2, 7)
        wanted = rng.integers(0, 30, (size, size)) * (rng.random((size, size)) < 0.6)
        np.fill_diagonal(wanted, 0)
        held = wanted.sum(axis=1) + rng.integers(0, 20, size)
        room = held + rng.integers(0, 5, size)
        moves = balanced_shards.admissible_moves(wanted, held, room)
        assert (0 <= moves).all() and (moves <= wanted).all()
        assert (held - moves.sum(axis=1) + moves.sum(axis=0) <= room).all()
    swap = np.array([[0, 9], [9, 0]])
    assert (balanced_shards.admissible_moves(swap, np.array([9, 9]), np.array([9, 9])) == swap).all()


def test_exponent_meets_the_target():
    tokens = {"a": 1000, "b": 100, "c": 10, "none": 0}
    exponent = source_mixing.choose_exponent(tokens, repeat_limit=4)
    mix = source_mixing.weights(tokens, exponent)
    reads = source_mixing.passes(tokens, mix)
    assert math.isclose(reads["c"], 4, rel_tol=1e-6) and math.isclose(reads["a"], 1)
    assert math.isclose(sum(mix.values()), 1) and mix["none"] == 0
    exponent = source_mixing.choose_exponent(tokens, target_entropy=0.8)
    assert math.isclose(source_mixing.entropy(source_mixing.weights(tokens, exponent)), 0.8, rel_tol=1e-6)
    assert source_mixing.choose_exponent({"a": 5}) == 0


@pytest.mark.parametrize("sizes", [{"big": 18000, "small": 2000}, {"big": 20000, "tiny": 40}, {"a": 300, "b": 200, "c": 100}])
def test_mix_has_the_planned_weights_in_every_stretch(spark, sizes):
    # Made-up texts of one to thirty words.
    sources = [s for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "w " * (1 + i * 7 % 30), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    plan = source_mixing.plan_mix(docs, source_mixing.text_bytes(), repeat_limit=2.5)
    mixed = source_mixing.mix_sources(docs, plan).collect()
    reads = Counter(r.doc_id for r in mixed)
    assert set(reads) == set(range(len(sources))) and max(reads.values()) <= 3
    tenths = defaultdict(Counter)
    for r in mixed:
        tenths[min(9, int(10 * r.mix_position))][r.source] += len(r.text)
    weight = {r.source: r.mix_weight for r in mixed}
    assert len(tenths) == 10
    for part in tenths.values():
        for source, share in weight.items():
            assert abs(part[source] / part.total() - share) < 0.02 + 2 / len(sources) ** 0.5


def test_budget_cuts_the_last_pass(spark):
    docs = spark.createDataFrame([(i, "a b", "s") for i in range(5000)], "doc_id long, text string, source string")
    plan = source_mixing.plan_mix(docs, source_mixing.text_bytes(), budget=22500)
    assert abs(source_mixing.mix_sources(docs, plan).count() - 7500) < 20


def test_mix_of_odd_and_no_documents(spark):
    docs = odd_documents(spark)
    mixed = source_mixing.mix_sources(docs, source_mixing.plan_mix(docs, source_mixing.text_bytes()))
    assert mixed.columns[: len(docs.columns)] == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}
    none = no_documents(spark)
    assert source_mixing.mix_sources(none, source_mixing.plan_mix(none, source_mixing.text_bytes())).count() == 0


def plain_nearest(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def test_blocks_of_vectors_do_not_pass_through_the_driver(spark):
    table = spark.range(200).selectExpr("id as vec_id", "array(1D + id, 2D) as embedding")
    found = vector_search.nearest(table, F.col("vec_id") % 5 == 0, k=7)
    assert found.count() == 280
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    rows = vector_search.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in rows] == [(1, 1, 0.5), (2, 2, 0.0)]
    assert vector_search.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_network_learns_from_both_sides():
    rng = np.random.default_rng(3)
    row = np.zeros(60000, np.int32)
    row[1::2] = rng.integers(1, 20, 30000)
    row[2:-1:2] = (row[1:-2:2] + row[3::2]) % 20 + 200  # a word that its two neighbours fix together
    at = np.arange(4, 59990, 2)
    network = pseudo_likelihood.Network()
    first = network.log_chances(row, at).mean()
    for start in range(0, len(at), 512):
        network.learn(row, at[start : start + 512])
    assert network.log_chances(row, at).mean() > first / 2
    chances = [network.log_chances(np.where(np.arange(9) == 4, s, row[:9]), np.array([4]))[0] for s in range(512)]
    assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-4)


def test_shuffled_words_score_lower(spark):
    texts = [" ".join(f"a{i % 7} b{i % 7} c{i % 7}" for i in range(s, s + 150)) for s in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pseudo_likelihood.train(docs)
    mixed = [(1, texts[0]), (2, " ".join(sorted(texts[0].split(), key=hash)))]
    rows = {r.doc_id: r for r in pseudo_likelihood.score(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()}
    assert rows[1].n_words == rows[2].n_words == 450
    assert rows[1].log_likelihood > rows[2].log_likelihood + 100


def test_every_word_is_learned_from_once(spark, monkeypatch, tmp_path):
    log = str(tmp_path / "learned")

    class Counting(pseudo_likelihood.Network):
        def learn(self, row, at):
            with open(log, "a") as file:
                file.write(f"{len(at)}\n")

    monkeypatch.setattr(pseudo_likelihood, "Network", Counting)
    docs = odd_documents(spark)
    pseudo_likelihood.train(docs)
    with open(log) as file:
        assert sum(map(int, file)) == sum(len((r.text or "").encode().split()) for r in docs.collect())


def test_words_are_numbered_by_their_endings_together(monkeypatch):
    looked_up = []

    def symbol(word, find=pseudo_likelihood.shared_symbol):
        looked_up.append(word)
        return find(word)

    monkeypatch.setattr(pseudo_likelihood, "shared_symbol", symbol)
    words = [b"the", b"a", *(b"%dxy" % i for i in range(1000))]
    texts = pa.array(["skipped", None, "  the a\x0b", "", b" ".join(words[2:]).decode()]).slice(1)
    row, starts, found = pseudo_likelihood.Alphabet([b"the"]).line_up(texts)
    assert found.to_pylist() == words
    assert sorted(set(looked_up)) == [b"a", b"he", b"xy"] and len(looked_up) == 3
    assert starts.tolist() == [3, 6, 11, 14, 1017]
    assert row[row > 0].tolist() == [pseudo_likelihood.ENDINGS + 1, *(pseudo_likelihood.shared_symbol(w) for w in words[1:])]


@pytest.mark.parametrize("known", [pseudo_likelihood.KNOWN_WORDS, 500, 0])
def test_rare_words_are_scored_as_words(spark, monkeypatch, known):
    monkeypatch.setattr(pseudo_likelihood, "KNOWN_WORDS", known)
    # Made-up words: 400 frequent ones, then 300 that occur two to four times and end alike.
    often = [f"often{i}" for i in range(400)] * 9
    rare = [f"rare{i}xy" for i in range(300) for _ in range(2 + i % 3)]
    docs = spark.createDataFrame([(1, " ".join(often)), (2, " ".join(rare)), (3, "oncexy")], "doc_id long, text string")
    model = pseudo_likelihood.train(docs)
    texts = ["often1 rare2xy often3", "often1 rare0xy often3", "often1 oncexy often3", "often1 junkxy often3"]
    # The same id twice: rows are scored one by one.
    rows = pseudo_likelihood.score(spark.createDataFrame([(len(t), t) for t in texts], "doc_id long, text string"), model)
    found = sorted((r.log_likelihood for r in rows.collect()), reverse=True)
    assert len(found) == 4
    assert math.isclose(found[0] - found[1], math.log(4 / 2), abs_tol=1e-4)
    assert math.isclose(found[1] - found[2], math.log(2), abs_tol=1e-4)
    assert math.isclose(found[2], found[3], abs_tol=1e-4)


def test_scores_of_odd_and_no_documents(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = pseudo_likelihood.score(docs, pseudo_likelihood.train(docs)).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        assert r.n_words == len(texts[r.doc_id].encode().split())
        assert (r.log_likelihood < 0) == (r.n_words > 0) and (r.per_word is None) == (r.n_words == 0)
    none = no_documents(spark)
    assert pseudo_likelihood.score(none, pseudo_likelihood.train(none)).count() == 0
