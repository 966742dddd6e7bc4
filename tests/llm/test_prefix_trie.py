"""The trie of shared beginnings against a plain count of them in Python. All conversations here are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from rivulet.llm.perfect_hash import PerfectHash
from rivulet.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, seq in sorted(conversations.items()):
        ends[tuple(seq)].append(c)
        for d in range(len(seq) + 1):
            members[tuple(seq[:d])].append(c)
            below[tuple(seq[: max(d - 1, 0)])] |= {tuple(seq[:d])} if d else set()
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not below[node]
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1].encode()) if node else 0
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(below[n]), leaves[n], saved[n],
             sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()}


def spark_trie(spark, conversations, ids=None) -> list[tuple]:
    rows = [(c, i, role, text, "x") for c, seq in conversations.items() for i, (role, text) in enumerate(seq)]
    random.Random(3).shuffle(rows)
    ids = ids and spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, TURNS), ids).collect()]


@pytest.mark.parametrize("batch", [3, 10_000])
def test_random_conversations(spark, batch):
    """Also with batches shorter than a conversation, and one conversation far longer than the others."""
    rng = random.Random(5)
    made = {c: [(rng.choice("ua"), rng.choice(["", "hi", "é", "yes"])) for _ in range(rng.randint(1, 6))] for c in range(-20, 60, 2)}
    made |= {c: [("u", "hi")] * 3 for c in (10**10, 70_000, 65_536, 131_072)}
    made[99] = [("u", str(i % 7)) for i in range(300)]
    made[101] = made[99][:200] + [("u", "other")] * 50
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = spark_trie(spark, made)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == plain_trie(made)


def test_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, 0, "u", "a", ""), (2, 0, "", "", ""), (2, 1, "u", "a", ""), (2, 1, "u", "a", ""), (None, 0, "u", "a", "")]
    turns = spark.createDataFrame(rows, TURNS)
    expected = plain_trie({1: [("", ""), ("u", "a")], 2: [("", ""), ("u", "a"), ("u", "a")], 7: []})
    ids = spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie(turns, ids).collect()} == expected
    assert conversation_trie(turns.limit(0)).count() == 0


def test_very_long_texts(spark):
    made = {1: [("u", "a" * 3_000_000)], 2: [("u", "a" * 3_000_000), ("a", "b")], 3: [("u", "a" * 2_999_999 + "b")]}
    assert set(spark_trie(spark, made)) == plain_trie(made)


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 20_000))
    index = PerfectHash(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys))) and (index.keys[index.slots(keys)] == keys).all()
    assert (index.slots(keys + 1) == -1).mean() > 0.99 and len(PerfectHash(keys[:0])) == 0
