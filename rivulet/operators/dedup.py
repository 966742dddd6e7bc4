"""Deduplication and latest-state selection.

Event ids are globally unique, but the log redelivers: exact repeats and copies with a later ingestion time both
occur. Every analysis keeps the earliest-ingested copy of an id. ``row_number() == 1`` over a window lets Spark
insert a partial group limit before the shuffle on ``event_id``, so copies are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENVELOPE = (
    "event_id",
    "event_type",
    "event_time",
    "ingestion_time",
    "producer_version",
    "schema_version",
    "source_system",
    "partition_key",
    "trace_id",
)

# "Latest" means the greatest (event_time, ingestion_time, event_id).
LATEST_ORDER = ("event_time", "ingestion_time", "event_id")


def first_copies(df: DataFrame, key: str = "event_id", order: Sequence[str] = ("ingestion_time", "event_time"), whole_row: bool = False) -> DataFrame:
    """One row per ``key``: the copy with the least ``order`` (the earliest ingested).

    With ``whole_row``, ties are broken by all other columns in turn, a filled one before an empty one, so the choice
    depends on the copies alone and not on how they are stored; all columns are then read.
    """
    order = [*order, *sorted(set(df.columns) - {key, *order})] if whole_row else order
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def deduplicate_events(df: DataFrame) -> DataFrame:
    """One row per event_id, the earliest-ingested copy, every column of the kept row."""
    return first_copies(df)


def copy_summary(df: DataFrame, key: str = "event_id", fields: Sequence[str] = ENVELOPE) -> DataFrame:
    """Per id: least ingestion_time, number of copies, and whether copies disagree in ``fields``.

    All copies agree exactly when the least and greatest struct of the fields are equal (a total order with
    nulls equal to nulls), which needs no distinct aggregation.
    """
    env = F.struct(*[F.col(c) for c in fields])
    return df.groupBy(key).agg(
        F.min("ingestion_time").alias("ingestion_time"),
        F.count(F.lit(1)).alias("copies"),
        (~F.min(env).eqNullSafe(F.max(env))).alias("envelope_conflict"),
    )


def latest_struct(columns: Sequence[str], order: Sequence[str] = LATEST_ORDER) -> Column:
    """Aggregate expression: the struct of ``columns`` from the row with the greatest ``order``."""
    return F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))


def earliest_struct(columns: Sequence[str], order: Sequence[str] = LATEST_ORDER) -> Column:
    """Aggregate expression: the struct of ``columns`` from the row with the least ``order``."""
    return F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
