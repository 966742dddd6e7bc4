"""Late events and repair of gold tables.

A streaming aggregate drops events that arrive behind its watermark. Bronze keeps them, so gold can be repaired:
find the windows that received late events, recompute them from all stored events, and replace only the date
partitions that hold them. Replacement goes through a staging folder and a dynamic partition overwrite, so
other dates keep their files untouched and the table is never read while it is being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import seconds_between, utc_date, utc_truncate
from rivulet.operators import gold, rules
from rivulet.operators.dedup import first_copies
from rivulet.operators.sequence import blocked_running_max
from rivulet.session import run_folder


def late_flags(events: DataFrame, delay_seconds: float = 5.0, block_seconds: int = 1) -> DataFrame:
    """Adds ``is_late``: the event time is more than ``delay_seconds`` behind the greatest event time of all
    events earlier in (ingestion_time, event_id) order, repeats included."""
    df = events.withColumn("_blk", utc_truncate("ingestion_time", block_seconds))
    df = blocked_running_max(df, [], "_blk", ["ingestion_time", "event_id"], "event_time", "_prev_max")
    late = F.coalesce(seconds_between("_prev_max", "event_time") > delay_seconds, F.lit(False))
    return df.withColumn("is_late", late).drop("_blk", "_prev_max")


def late_windows(flagged: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Windows (and currency) holding at least one late event, with metrics over all their events."""
    any_late = F.max(F.col("is_late").cast("int")).over(Window.partitionBy("event_id")) == 1
    events = first_copies(flagged.withColumn("_late_id", any_late))
    agg = events.groupBy(F.window("event_time", length).alias("w"), "order_currency").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_if("_late_id").alias("late_count"),
        F.sum("order_amount").cast(rules.SUM_MONEY).alias("gross_amount"),
        F.sum("net_amount").cast(rules.SUM_MONEY).alias("net_amount"),
    )
    return agg.filter(F.col("late_count") > 0).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_currency",
        "event_count",
        "order_count",
        "late_count",
        "gross_amount",
        "net_amount",
    )


def with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", utc_date("window_start"))


def write_gold(metrics: DataFrame, path: str) -> None:
    """Writes a gold window table partitioned by the UTC date of window_start."""
    with_window_date(metrics).write.mode("errorifexists").partitionBy("window_date").parquet(path)


def _replace_partitions(spark: SparkSession, content: DataFrame, path: str) -> None:
    """Replaces exactly the window_date partitions present in ``content``, via a staging copy."""
    staging = run_folder(spark, "staging")
    content.write.partitionBy("window_date").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(path)


def overwrite_dates(spark: SparkSession, events: DataFrame, windows: DataFrame, path: str) -> None:
    """Recomputes every window of the dates of ``windows`` from ``events`` and replaces those dates."""
    dates = windows.select(utc_date("window_start").alias("window_date")).distinct()
    affected = events.withColumn("window_date", utc_date(utc_truncate("event_time", 300))).join(dates, "window_date", "left_semi")
    _replace_partitions(spark, with_window_date(gold.order_window_metrics(affected.drop("window_date"))), path)


def repair_range(spark: SparkSession, events: DataFrame, start, end, path: str, length_seconds: int = 300) -> None:
    """Rebuilds windows with window_start in [start, end) from ``events``; windows of the same dates outside
    the range keep their stored values."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    ws = utc_truncate("event_time", length_seconds)
    in_range = events.filter((ws >= lo) & (ws < hi))
    rebuilt = with_window_date(gold.order_window_metrics(in_range))
    dates = rebuilt.select("window_date").distinct()
    stored = spark.read.parquet(path).join(dates, "window_date", "left_semi")
    kept = stored.filter((F.col("window_start") < lo) | (F.col("window_start") >= hi))
    _replace_partitions(spark, kept.unionByName(rebuilt), path)
