"""Log-order computations checked against brute force over small rows built here, and the key partitioner
against a plain Python murmur2."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from rivulet.sources import publish


def murmur2_python(data: bytes) -> int:
    m, seed = 0x5BD1E995, 0x9747B28C
    length = len(data)
    h = (seed ^ length) & 0xFFFFFFFF
    for i in range(0, length - length % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rem, base = length % 4, length - length % 4
    if rem >= 3:
        h ^= data[base + 2] << 16
    if rem >= 2:
        h ^= data[base + 1] << 8
    if rem >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h


def test_murmur2_matches_python(spark):
    keys = ["", "a", "ab", "abc", "abcd", "ord_1dd36b3edb090557", "Ação-北極", "x" * 37]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: (r["h"], r["p"]) for r in df.select("k", publish.murmur2(F.encode("k", "UTF-8")).alias("h"),
                                                       publish.key_partition(F.encode("k", "UTF-8"), 3).alias("p")).collect()}
    for k in keys:
        h = murmur2_python(k.encode("utf-8"))
        assert got[k] == (h, (h & 0x7FFFFFFF) % 3), k


def _log_rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for p in range(3):
        offset = 0
        for i in range(n):
            offset += rnd.randint(1, 5)
            t = base + timedelta(seconds=i * 10 - rnd.choice([0, 0, 0, 3, 8, 4000]))
            value = json.dumps({"event_id": f"e{p}_{i}", "event_time": t.strftime("%Y-%m-%dT%H:%M:%SZ")}) if i % 17 else "not json"
            rows.append(("events.orders.v1", p, offset, base + timedelta(seconds=i), b"k", bytearray(value.encode())))
    return rows


def test_partition_by_key_positions(spark):
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(f"e{i}", f"ord_{i % 23}", base + timedelta(seconds=(i * 37) % 500)) for i in range(300)]
    df = spark.createDataFrame(rows, "event_id string, partition_key string, ingestion_time timestamp")
    out = publish.partition_by_key(df, 3, block_seconds=30).collect()
    by_part = {}
    for r in out:
        assert r["partition"] == (murmur2_python(r["partition_key"].encode()) & 0x7FFFFFFF) % 3
        by_part.setdefault(r["partition"], []).append(r)
    for part, rs in by_part.items():
        ordered = sorted(rs, key=lambda r: (r["ingestion_time"], r["event_id"]))
        assert [r["position"] for r in ordered] == list(range(len(rs)))
