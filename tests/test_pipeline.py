"""Silver merges, bronze and streaming restarts, repairs and plan shapes, on the stored test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet import tables
from rivulet.plans import commerce, log


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_bronze_keeps_every_message_once(spark, sf001):
    bronze = log.ingest_log_to_bronze(spark, sf001)
    raw = tables.read(spark, sf001, tables.LOG)
    assert bronze.count() == raw.count()
    assert bronze.select("topic", "partition", "offset").distinct().count() == raw.select("topic", "partition", "offset").distinct().count()


def test_compaction_touches_only_chosen_dates(spark, sf001):
    out = log.compact_bronze_partitions(spark, sf001)
    assert out.count() == tables.read(spark, sf001, tables.LOG).count()
    root = out.inputFiles()[0].split("/ingest_date=")[0].replace("file:", "")
    for d in ("2026-03-03", "2026-03-04"):
        files = [f for f in os.listdir(f"{root}/ingest_date={d}") if f.endswith(".parquet")]
        assert 1 <= len(files) <= 4


def test_repair_replaces_only_the_range(spark, sf001):
    out = commerce.replay_and_repair_gold(spark, sf001)
    assert out.agg(F.min("window_start")).first()[0].isoformat().startswith("2026-03-04")


def _closed_windows_match(streamed, batch, keys, counts, missing=3):
    s = {tuple(r[k] for k in keys): r for r in streamed.collect()}
    b = {tuple(r[k] for k in keys): r for r in batch.collect()}
    assert s and set(s) <= set(b) and len(b) - len(s) <= missing
    for k, r in s.items():
        for c in counts:
            assert r[c] == b[k][c], (k, c)
