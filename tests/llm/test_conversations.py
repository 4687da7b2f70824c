"""The prefix tree of conversations against plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from plyframe.llm import conversation_trie
from plyframe.llm.conversation_trie import gather_turns, prefix_nodes

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = {}
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        below = [p for p in members if p[: len(path)] == path]
        rows[min(ids), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(ids),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) > len(p) and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return rows


def made_up_conversations(count, seed=0):
    """Made-up turns from a small choice, so that many beginnings are shared."""
    rng = random.Random(seed)
    texts = ["", "hello", "what now?", "é 漢", None]
    out = {}
    for i in range(count):
        length = rng.choice([0, 1, 2, 3, 5, 8, 13])
        out[i * 7 + 3] = [("user", "hello")] * min(length, i % 4) + [(rng.choice(["user", None]), rng.choice(texts)) for _ in range(length)]
    return out


@pytest.mark.parametrize("batch_turns", [300_000, 50])
def test_nodes_match_plain_python(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(conversation_trie, "BATCH_TURNS", batch_turns)
    monkeypatch.setattr(conversation_trie, "IDS_A_CHUNK", 100)
    conversations = made_up_conversations(250) | {100_000 + i: [("user", "the same")] * 40 for i in range(30)}
    frame = spark.createDataFrame([*conversations.items(), (None, [("user", "x")])], TURNS).repartition(5)
    rows = prefix_nodes(frame).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    assert got == expected(conversations)


def test_trie_finds_every_exit_in_any_order():
    rng = random.Random(3)
    paths = [[b"", *(bytes(word[: i + 1]) for i in range(len(word)))] for word in ([rng.randrange(2) for _ in range(rng.randrange(30))] for _ in range(400))]
    trie = conversation_trie.FatTrie()
    for i, path in enumerate(paths):
        trie.insert(path, [0] * len(path), i)
    counts = defaultdict(int)
    for path in paths:
        for key in path:
            counts[key] += 1
    found = {n.path[d]: n.members for n in trie.finish() for d in range(n.above + 1, n.depth + 1)}
    assert found == counts


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "y"), (1, None, None, None), (1, 2, "a", "z"), (2, 0, "u", "v"), (None, 1, "x", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert got == {1: [("", ""), ("a", "z"), ("b", "y")], 2: [("u", "v")]}


def test_no_conversations_and_one_without_turns(spark):
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
    rows = prefix_nodes(spark.createDataFrame([(5, []), (4, None)], TURNS)).collect()
    ends = hashlib.sha256(b"4,5").hexdigest()
    assert [tuple(r) for r in rows] == [(4, 0, None, 2, 0, 1, 0, ends)]
