"""Broken bytes in the log, ties between copies, and ids of almost equal rows. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet import tables
from rivulet.operators.lakehouse import register_tables
from rivulet.sources.publish import with_envelope

CUT = '{"event_id": "é'.encode()[:-1]


@pytest.fixture(scope="module")
def broken(spark):
    at = dt.datetime(2026, 3, 2, 10)
    rows = [("events.orders.v1", 0, i, at, key, value) for i, (key, value) in enumerate([(b"\xff", CUT), (b"k", b'{"event_id": "\xff"}'), (None, b"{}"), (b"k", None)])]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, log_time timestamp, key binary, value binary")


def test_rows_that_differ_in_microseconds_get_their_own_ids(spark):
    times = [dt.datetime(2026, 3, 2, 10, 0, 0, us) for us in (1, 2)]
    rows = spark.createDataFrame([("o", t, g) for t, g in zip(times, ("given", None), strict=True)], "order_id string, event_time timestamp, trace_id string")
    out = with_envelope(rows, "orders", "1", 1, "test", dt.datetime(2026, 3, 3)).collect()
    assert len({r.event_id for r in out}) == 2
    assert out[0].trace_id == "given" and out[1].trace_id.startswith("trace_")


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS keepsafe")
    spark.range(3).write.mode("overwrite").saveAsTable("keepsafe.numbers")
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="managed"):
        register_tables(spark, str(tmp_path), {"keepsafe.numbers": str(tmp_path / "other")})
    assert spark.table("keepsafe.numbers").count() == 3
    spark.sql("DROP DATABASE keepsafe CASCADE")
