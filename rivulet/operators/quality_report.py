"""Daily data quality over all event domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import utc_date
from rivulet.operators import audits
from rivulet.operators.validation import envelope_complete


def data_quality_daily(activity: DataFrame, orders: DataFrame, payments: DataFrame, telemetry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per domain, UTC day and rule broken on it: the day's events, those that break the rule, and their share.

    Rules are those of the audits, ``incomplete_envelope`` and ``redelivered``, for an event_id with several rows on any day.
    Exact repeats of a row count only as redelivered.
    """
    audited = {
        "user_activity": (activity, audits.audit_user_activity),
        "orders": (orders, audits.audit_orders),
        "payments": (payments, audits.audit_payments),
        "device_telemetry": (telemetry, lambda events: audits.audit_device_telemetry(events, catalog)),
    }
    report = None
    for domain, (events, audit) in audited.items():
        part = _daily(events, audit).select(F.lit(domain).alias("domain"), "day", "rule", "events", "broken", (F.col("broken") / F.col("events")).alias("share"))
        report = part if report is None else report.unionByName(part)
    return report


def _daily(events: DataFrame, audit) -> DataFrame:
    # Audits hand the event_id through as it is, so it can carry what else is known of the row.
    row = F.struct("event_id", utc_date("event_time").alias("day"), (~envelope_complete()).alias("incomplete"))
    found = audit(events.withColumn("event_id", row)).select("event_id.*", "violations")
    rules = F.when(F.col("incomplete"), F.array_append("violations", F.lit("incomplete_envelope"))).otherwise(F.col("violations"))
    per_event = found.groupBy("event_id", "day").agg(F.array_distinct(F.flatten(F.collect_set(rules))).alias("rules"), F.count("*").alias("rows"))
    rows = F.sum("rows").over(Window.partitionBy("event_id"))
    per_event = per_event.withColumn("rules", F.when(rows > 1, F.array_append("rules", F.lit("redelivered"))).otherwise(F.col("rules")))
    daily = per_event.groupBy("day").agg(F.count("*").alias("events"))
    return per_event.select("day", F.explode("rules").alias("rule")).groupBy("day", "rule").agg(F.count("*").alias("broken")).join(daily, "day")
