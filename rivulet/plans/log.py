"""Jobs over the raw log and consumer commits. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.functions.columns import utc_date
from rivulet.operators import dead_letters, validation
from rivulet.session import run_folder
from rivulet.sources import bronze, log, parse


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.LOG)


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.COMMITS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group's latest committed position trails each log partition."""
    return log.consumer_lag(_log(spark, data_dir), _commits(spark, data_dir))


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group backwards, with the number of messages it re-reads."""
    return log.commit_regressions(_commits(spark, data_dir), _log(spark, data_dir))


def log_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: identical key and value sent more than once to a topic."""
    return log.log_duplicate_messages(_log(spark, data_dir))


def ingestion_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and rate per topic and minute of log time."""
    return log.ingestion_throughput(_log(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, out-of-order and late labels per message against its log partition (5-second delay)."""
    return log.late_events(_log(spark, data_dir), 5.0)


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and payments topics for log time [2026-03-05, 2026-03-06)."""
    return log.replay_events(
        _log(spark, data_dir),
        ["events.orders.v1", "events.payments.v1"],
        datetime(2026, 3, 5, tzinfo=timezone.utc),
        datetime(2026, 3, 6, tzinfo=timezone.utc),
    )


def resume_consumer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every consumer group the log messages that it has not stored yet."""
    messages = _log(spark, data_dir)
    return log.read_ranges(messages, log.unread_ranges(messages, tables.read(spark, data_dir, tables.COMMITS)))


def expire_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log store after seven-day retention as of 2026-03-12 00:00 UTC; bronze is not touched.

    The retained messages are written as the new log store and returned as read back.
    """
    kept = log.apply_retention(_log(spark, data_dir), datetime(2026, 3, 12, tzinfo=timezone.utc))
    path = f"{run_folder(spark, 'raw_log')}/event_log"
    kept.write.parquet(path)
    return spark.read.parquet(path)


def tap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with a value and its received-line, also written to a text sink."""
    lines = log.tap_events(_log(spark, data_dir))
    lines.select("line").write.text(f"{run_folder(spark, 'tap')}/lines")
    return lines


def compact_bronze_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the 2026-03-03 and 2026-03-04 partitions of a bronze-layout copy of the log into at most four
    files each, leaving other dates untouched; returns the table as read back."""
    path = f"{run_folder(spark, 'bronze_log')}/event_log"
    staged = _log(spark, data_dir).withColumn("ingest_date", utc_date("log_time"))
    staged.write.partitionBy("ingest_date").parquet(path)
    bronze.compact_partitions(spark, path, ["2026-03-03", "2026-03-04"], 4)
    return spark.read.parquet(path)


def deduplicate_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (domain, event_id) across retries and redeliveries, from the raw log."""
    return log.deduplicate_log_events(_log(spark, data_dir))


def validate_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every message once and writes the result partitioned by validity and domain.

    The invalid partition is the quarantine (raw value and violations); each valid domain partition is parsed
    into a typed per-domain table. Every non-null message lands in exactly one of them. Returns one row per
    non-null message with its violations, read back from the written table.
    """
    root = run_folder(spark, "validated")
    checked = validation.validate_messages(_log(spark, data_dir)).select(
        "topic", "partition", "offset", "domain", "is_valid", "violations", F.col("value_text").alias("value")
    )
    checked.write.partitionBy("is_valid", "domain").parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked").withColumn("is_valid", F.col("is_valid").cast("string") == "true")
    stored.filter(~F.col("is_valid")).drop("is_valid").write.parquet(f"{root}/quarantine")
    for domain in tables.DOMAINS:
        valid = stored.filter(F.col("is_valid") & (F.col("domain") == domain)).select(
            "topic", "partition", "offset", F.encode("value", "UTF-8").alias("value")
        )
        parse.parse_events(valid, domain).drop("parsed").write.parquet(f"{root}/valid_{domain}")
    return spark.read.parquet(f"{root}/checked").select(
        "topic", "partition", "offset", "domain", (F.col("is_valid").cast("string") == "true").alias("is_valid"), "violations"
    )


def repair_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs the quarantined messages of the log. Those that are valid now are written as typed events per domain, the others back
    to quarantine with their raw value and what is still wrong."""
    root = run_folder(spark, "repair_quarantined_events")
    validation.validate_messages(_log(spark, data_dir)).select("topic", "partition", "offset", "domain", "value", "is_valid").write.parquet(f"{root}/checked")
    quarantined = spark.read.parquet(f"{root}/checked").filter("not is_valid").drop("is_valid")
    dead_letters.repair_messages(quarantined).write.parquet(f"{root}/repaired")
    repaired = spark.read.parquet(f"{root}/repaired")
    repaired.filter("not is_valid").select("topic", "partition", "offset", "domain", F.col("original").alias("value"), "violations").write.parquet(f"{root}/quarantine")
    for domain in tables.DOMAINS:
        valid = repaired.filter("is_valid").filter(F.col("domain") == domain).select("topic", "partition", "offset", "value")
        parse.parse_events(valid, domain).drop("parsed").write.parquet(f"{root}/valid_{domain}")
    return repaired.select("topic", "partition", "offset", "domain", F.col("is_valid").alias("repaired"), "violations", "trace_id")


def validator_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages on which the published contract, the contract with formats checked and the envelope check disagree."""
    return dead_letters.validator_disagreements(_log(spark, data_dir))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract violation of every raw message: one row per message, path and rule."""
    return validation.violation_rows(validation.validate_messages(_log(spark, data_dir)))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per domain, path and rule."""
    return validation.quarantine_summary(validation.validate_messages(_log(spark, data_dir)))


def parse_telemetry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of every telemetry-topic message with a value, malformed ones flagged."""
    raw = _log(spark, data_dir).filter((F.col("topic") == "events.device_telemetry.v1") & F.col("value").isNotNull())
    return parse.parse_events(raw, "device_telemetry")


def ingest_log_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the log into the four bronze tables, then restarts on the same checkpoint to show that a rerun
    adds nothing; returns the bronze tables as read back."""
    root = run_folder(spark, "bronze")
    stream = log.read_event_stream(spark, "files", path=tables.followed(data_dir, tables.LOG))
    for _ in range(2):
        q = bronze.ingest_to_bronze(stream, f"{root}/tables", f"{root}/checkpoint")
        q.awaitTermination()
    return bronze.read_bronze(spark, f"{root}/tables")
