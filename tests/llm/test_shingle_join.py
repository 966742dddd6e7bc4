"""The Jaccard join against brute force over all pairs, on stored documents and on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rivulet import tables
from rivulet.llm.shingle_join import linked_documents, near_duplicate_groups
from rivulet.llm.words import shingles, split_words

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingle_set(text: str | None, size: int) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(lower)
    if not w:
        return frozenset()
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1)))


def brute_force(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    """(doc_id, set size, least reachable doc_id) from comparing every two documents."""
    sets = [(d, shingle_set(t, size)) for d, t in rows]
    least = {d: d for d, _ in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= percent * (len(x) + len(y) - common):
                    p, q = sorted((root(a), root(b)))
                    least[q] = p
    return {(d, len(s), root(d)) for d, s in sets}


def near_copies(n: int, seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts of all lengths: chains of edited copies, exact copies, and sets at the very threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "One\vTwo", "é É", " "]
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.6:
            words = (rng.choice(texts) or "x").split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 3, 8])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=int(2 ** rng.uniform(0, 9)))))
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_brute_force(spark, size, percent):
    rows = near_copies(700, size)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = {tuple(r) for r in near_duplicate_groups(docs, size, percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_stored_documents(spark, sf001):
    rows = [tuple(r) for r in tables.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert {tuple(r) for r in linked_documents(spark, sf001).collect()} == brute_force(rows, 3, 90)


def test_large_blocks_and_groups_are_cut_into_chunks(spark, monkeypatch):
    from rivulet.llm import shingle_join

    rows = near_copies(500, 11)
    expected = brute_force(rows, 5, 80)
    monkeypatch.setattr(shingle_join, "CHUNK_SHINGLES", 900)
    monkeypatch.setattr(shingle_join, "CHUNK_SETS", 3)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == expected


def test_odd_rows(spark):
    rows = [(1, "a b c d", 5), (1, "a b c d", 6), (None, "a b c d", 7), (2, None, 8), (2, "", 9), (3, "A B\nC D", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    got = sorted(map(tuple, near_duplicate_groups(docs, 3).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, None), (2, 0, 2), (2, 0, 2), (3, 2, 1)], key=str)
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_shingles_across_block_borders():
    long = "x" * 70_000
    texts = [f"{long} b {long}", f"c {long} b {long}", "a b", None, "a b"]
    values, first = shingles(split_words(pa.array(texts)), 3)
    assert np.diff(first).tolist() == [1, 2, 1, 0, 1]
    assert values[first[0]] in values[first[1] : first[2]]
    assert values[first[2]] == values[first[4]]
