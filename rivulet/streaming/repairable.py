"""A window table that a stream appends to and repairs correct.

The stream's files stay as they are. A repair writes the windows of its range to a folder of its own and then enters the range in
the table's manifest, which puts it in force at once and as a whole. A reader takes each window from the latest repair that covers
it, else from the stream. So the stream can go on at any time, and a repair that fails half-way changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import utc_truncate
from rivulet.session import path_exists

STREAMED = "streamed"  # the part of the table that the stream appends to
MANIFEST = "number long, folder string, start timestamp, end timestamp"


def _within(start: datetime, end: datetime) -> Column:
    return (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))


def repairs(spark: SparkSession, table: str) -> list:
    """The repairs in force, oldest first; one that a later repair of the same range replaces is left out."""
    if not path_exists(spark, f"{table}/manifest"):
        return []
    rows = spark.read.schema(MANIFEST).parquet(f"{table}/manifest").groupBy("start", "end").agg(F.max_by(F.struct("number", "folder"), "number").alias("last"))
    return sorted(rows.select("last.*", "start", "end").collect())


def repair_windows(table: str, metrics: DataFrame, start: datetime, end: datetime) -> None:
    """Puts ``metrics`` in the place of all windows of the table that start in [start, end)."""
    spark = metrics.sparkSession
    number = 1 + max((r.number for r in repairs(spark, table)), default=0)
    folder = f"repairs/{uuid.uuid4().hex}"
    metrics.filter(_within(start, end)).write.parquet(f"{table}/{folder}")
    entry = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"), F.lit(start).cast("timestamp").alias("start"), F.lit(end).cast("timestamp").alias("end"))
    entry.coalesce(1).write.mode("append").parquet(f"{table}/manifest")


def read_windows(spark: SparkSession, table: str) -> DataFrame:
    """The table as it stands, with ``repaired`` telling which windows a repair has covered."""
    in_force = repairs(spark, table)
    parts = [(f"{table}/{STREAMED}", False)] + [(f"{table}/{r.folder}", True) for r in in_force]
    out = None
    for i, (path, repaired) in enumerate(parts):
        rows = spark.read.parquet(path).withColumn("repaired", F.lit(repaired))
        for later in in_force[i:]:
            rows = rows.filter(~_within(later.start, later.end))
        rows = rows if i == 0 else rows.filter(_within(in_force[i - 1].start, in_force[i - 1].end))
        out = rows if out is None else out.unionByName(rows)
    return out


def with_streamed(spark: SparkSession, table: str, key: str, metric: str) -> DataFrame:
    """The table as it stands with what the stream had written of ``metric``, null where it had written no such window."""
    streamed = spark.read.parquet(f"{table}/{STREAMED}").select(F.col("window_start").alias("_start"), F.col(key).alias("_key"), F.col(metric).alias(f"streamed_{metric}"))
    same = (F.col("window_start") == F.col("_start")) & F.col(key).eqNullSafe(F.col("_key"))
    return read_windows(spark, table).join(streamed, same, "left").drop("_start", "_key")


def events_in_windows(events: DataFrame, start: datetime, end: datetime, length_seconds: int = 300) -> DataFrame:
    """The events whose window starts in [start, end)."""
    window = utc_truncate("event_time", length_seconds)
    return events.filter((window >= F.lit(start)) & (window < F.lit(end)))
