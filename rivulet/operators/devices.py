"""Device-telemetry analytics: crash rates, fleet versions, wide metric views, percentiles and anomalies.

One device holds about a tenth of all readings. Every grouping here is an aggregation with map-side combine, and
percentiles of a whole device use a bounded-memory sketch rather than collecting its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import utc_truncate
from rivulet.operators.anomalies import detect_anomalies
from rivulet.operators.dedup import first_copies, latest_struct

# The ten catalog metrics, in catalog order.
CATALOG_METRICS = (
    "cpu_usage_pct",
    "memory_usage_mb",
    "battery_level_pct",
    "network_latency_ms",
    "app_launch_time_ms",
    "frame_drop_count",
    "crash_count",
    "api_error_count",
    "disk_usage_pct",
    "temperature_c",
)


def crash_rate_by_app_version(telemetry_events: DataFrame) -> DataFrame:
    """Per app version: reporting devices, devices with crashes, total crashes and crash-free device rate."""
    crash = (F.col("metric_name") == "crash_count") & (F.col("metric_value") > 0)
    per_device = first_copies(telemetry_events).groupBy("app_version", "device_id").agg(
        F.bool_or(crash).alias("crashed"), F.sum(F.when(crash, F.col("metric_value"))).alias("crashes")
    )
    agg = per_device.groupBy("app_version").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if("crashed").alias("crash_devices"),
        F.coalesce(F.sum("crashes"), F.lit(0.0)).alias("crash_total"),
    )
    return agg.withColumn("crash_free_rate", 1.0 - F.col("crash_devices") / F.col("devices"))


def device_fleet_versions(telemetry_events: DataFrame) -> DataFrame:
    """Devices currently on each (platform, app_version), from each device's latest reading."""
    latest = first_copies(telemetry_events).groupBy("device_id").agg(latest_struct(["platform", "app_version"]).alias("l"))
    counts = latest.groupBy(F.col("l.platform").alias("platform"), F.col("l.app_version").alias("app_version")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    # The grouped table has one row per (platform, version), so the grand total is a window over a small table.
    return counts.withColumn("share", F.col("devices") / F.sum("devices").over(Window.partitionBy()))


def device_metrics_wide(telemetry_events: DataFrame, metrics: Sequence[str] = CATALOG_METRICS) -> DataFrame:
    """One row per device and UTC minute with the mean of each catalog metric as its own column."""
    df = first_copies(telemetry_events).filter(F.col("metric_name").isin(*metrics))
    return df.groupBy("device_id", utc_truncate("event_time", 60).alias("minute")).pivot("metric_name", list(metrics)).agg(
        F.avg("metric_value")
    )


def approx_device_metric_percentiles(telemetry_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per device and metric: exact count and sketch-based median, 95th and 99th percentile.

    ``percentile_approx`` keeps a bounded summary per group, so the hottest device costs no more memory than
    any other; an accuracy of 10000 bounds the rank error by 1/10000 of the readings.
    """
    df = first_copies(telemetry_events)
    q = F.percentile_approx("metric_value", [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("device_id", "metric_name").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "device_id",
        "metric_name",
        "readings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def telemetry_anomalies(telemetry_events: DataFrame, lookback: int = 20, z: float = 3.0) -> DataFrame:
    """Device hours whose mean metric value departs more than ``z`` deviations from the preceding hours."""
    hourly = first_copies(telemetry_events).groupBy(
        "device_id", "metric_name", F.window("event_time", "1 hour").start.alias("window_start")
    ).agg(F.avg("metric_value").alias("mean_value"))
    return detect_anomalies(hourly, ["device_id", "metric_name"], "window_start", "mean_value", lookback, z)

