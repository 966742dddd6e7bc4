"""Reading the stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG = "event_log"
ACTIVITY = "activity_events"
ORDERS = "order_events"
PAYMENTS = "payment_events"
TELEMETRY = "telemetry_events"
COMMITS = "consumer_commits"
CATALOG = "metric_catalog"

# The four event domains: table, topic, event_type constant and partition key column.
DOMAINS = {
    "user_activity": {"table": ACTIVITY, "topic": "events.user_activity.v1", "event_type": "user_activity", "key": "user_id"},
    "orders": {"table": ORDERS, "topic": "events.orders.v1", "event_type": "order_event", "key": "order_id"},
    "payments": {"table": PAYMENTS, "topic": "events.payments.v1", "event_type": "payment_event", "key": "order_id"},
    "device_telemetry": {"table": TELEMETRY, "topic": "events.device_telemetry.v1", "event_type": "device_telemetry", "key": "device_id"},
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def followed(data_dir: str, name: str) -> str:
    """The path by which a stream follows a stored table, be it one file or a folder of files: Spark follows a single file only by
    a pattern."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame (a pruned, filter-pushing Parquet scan)."""
    return spark.read.parquet(path(data_dir, name))
