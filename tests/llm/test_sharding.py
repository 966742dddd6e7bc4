"""Sharding: every row placed once, even shards, gapless slots, few groups of equal texts cut."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from rivulet import tables
from rivulet.llm.sharding import place_nodes, shard_documents, sharded_documents


def assert_even(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def cut_groups(rows, key):
    where = defaultdict(set)
    for r in rows:
        where[r[key]].add(r["shard"])
    return sum(len(v) - 1 for v in where.values())


def test_stored_documents(spark, sf001):
    texts = tables.read(spark, sf001, "documents").select("doc_id", "text").collect()
    rows = sharded_documents(spark, sf001).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((t.doc_id, len(t.text.encode()) + 1, zlib.crc32(t.text.encode())) for t in texts)
    assert_even(rows, 16)
    assert cut_groups(rows, "text_crc32") <= 16


@pytest.mark.parametrize("shares", [[1 / 3], [0.02] * 30, [0.5, 0.3, 0.1]])
def test_hot_groups_are_spread_and_others_kept(spark, shares):
    n = 3000
    texts = [f"copy {i}" for i, s in enumerate(shares) for _ in range(int(s * n))]
    texts += [f"own {i}" for i in range(n - len(texts))]
    docs = spark.createDataFrame([(i % 2900, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(6)
    rows = shard_documents(docs).collect()
    assert_even(rows, 16)
    needed = sum(-(-int(s * n) // (n // 16 + 1)) - 1 for s in shares)
    assert cut_groups(rows, "text_crc32") <= 4 * needed + 16


def test_groups_that_fill_the_shards_to_the_brim(spark):
    """50 groups of 60 rows in shards of 187 or 188: two must be scattered; placed at random all 50 would be."""
    docs = spark.createDataFrame([(i, f"copy {i % 50}") for i in range(3000)], "doc_id int, text string")
    rows = shard_documents(docs).collect()
    assert_even(rows, 16)
    assert cut_groups(rows, "text_crc32") <= 0.1 * 50 * 15


def test_links_over_several_hubs(spark):
    nodes = spark.range(400).withColumnRenamed("id", "node")
    links = [(i, i // 20) for i in range(400)] + [(i, 1000 + i // 40) for i in range(0, 400, 2)] + [(9999, 3)]
    rows = place_nodes(nodes, spark.createDataFrame(links, "node bigint, hub bigint"), shards=5).collect()
    assert_even(rows, 5)
    assert len({r.node for r in rows}) == 400
    together = Counter((r.node // 20, r.shard) for r in rows)
    assert sum(max(n for (g, _), n in together.items() if g == group) for group in range(20)) > 250


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 3), (2, "é", 4)], "doc_id int, text string, shard int")
    rows = shard_documents(docs).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == [(1, 0), (1, 0), (1, 0), (3, zlib.crc32("é".encode()))]
    assert_even(rows, 16)
    assert shard_documents(docs.limit(0)).collect() == []
