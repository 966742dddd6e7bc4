"""Jobs over order and payment events. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.operators import audits, baskets, commerce, gold, nested, rules, silver
from rivulet.operators.anomalies import detect_anomalies
from rivulet.operators.dedup import first_copies
from rivulet.operators import repair
from rivulet.session import run_folder


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.ORDERS)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.PAYMENTS)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every order event's totals from its lines by the order total rules."""
    return rules.order_totals(_orders(spark, data_dir))


def expected_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed payment statuses per order event and whether the stated one fits."""
    return rules.expected_payment_status(_orders(spark, data_dir))


def payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected authorised, captured and refunded amounts of every payment event."""
    return rules.payment_amounts(_payments(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events with absent amounts filled by their contract defaults."""
    return rules.apply_defaults(_orders(spark, data_dir))


def audit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken order invariants per order event."""
    return audits.audit_orders(_orders(spark, data_dir))


def audit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken payment invariants per payment event."""
    return audits.audit_payments(_payments(spark, data_dir))


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line."""
    return nested.explode_order_items(_orders(spark, data_dir))


def extract_payment_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment properties lifted out of event_properties."""
    return nested.extract_payment_properties(_payments(spark, data_dir))


def order_metrics_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold order metrics per five-minute window and currency over all (deduplicated) order events."""
    return gold.order_window_metrics(first_copies(_orders(spark, data_dir)), "5 minutes")


def payment_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly payment outcomes and success rate per payment method."""
    return gold.payment_window_metrics(first_copies(_payments(spark, data_dir)), "1 hour")


def historical_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order KPIs per currency from latest order states."""
    return commerce.historical_kpis(_orders(spark, data_dir))


def merchant_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, cancellations and net revenue per merchant, day and currency."""
    return commerce.merchant_daily_revenue(_orders(spark, data_dir))


def join_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-payment reconciliation per order_id."""
    return commerce.join_orders_payments(_orders(spark, data_dir), _payments(spark, data_dir))


def order_payment_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reconciliation of order net value against paid amounts per currency."""
    return commerce.order_payment_reconciliation_daily(_orders(spark, data_dir), _payments(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten SKUs by line revenue per currency."""
    return commerce.top_products_by_revenue(_orders(spark, data_dir))


def order_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first event to first delivery per delivered order."""
    return commerce.order_lifecycle_durations(_orders(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean hours of consecutive order status transitions."""
    return commerce.order_status_transitions(_orders(spark, data_dir))


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments, recoveries and mean attempts per payment method."""
    return commerce.payment_retry_outcomes(_payments(spark, data_dir))


def payment_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failures by method and reason with each reason's share."""
    return commerce.payment_failure_reasons(_payments(spark, data_dir))


def refund_chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund and chargeback rates per merchant."""
    return commerce.refund_chargeback_rates(_payments(spark, data_dir))


def payment_provider_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway latency percentiles per payment provider."""
    return nested.payment_provider_latency(_payments(spark, data_dir))


def unpaid_orders_within_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders requiring payment with no payment event within an hour of their first event."""
    return commerce.unpaid_orders_within(_orders(spark, data_dir), _payments(spark, data_dir), 3600)


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows whose distinct order count departs from the trailing twenty windows of the currency."""
    windows = first_copies(_orders(spark, data_dir)).groupBy(
        "order_currency", F.window("event_time", "5 minutes").start.alias("window_start")
    ).agg(F.count_distinct("order_id").alias("order_count"))
    return detect_anomalies(windows, ["order_currency"], "window_start", "order_count", 20, 3.0)


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products found in one order, how often, and how much more often than by chance."""
    return baskets.products_ordered_together(_orders(spark, data_dir))


def refine_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains silver_orders by merging order events in two ingestion-time batches, the second merged twice.

    The merge is latest-wins and idempotent, so the table equals a one-shot build; it is returned as read back.
    """
    events = _orders(spark, data_dir)
    return _merge_in_batches(spark, events, "order_id", silver.silver_orders, "silver_orders")


def refine_silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains silver_payments by the same latest-wins, idempotent merge."""
    events = _payments(spark, data_dir)
    return _merge_in_batches(spark, events, "payment_id", silver.silver_payments, "silver_payments")


def _merge_in_batches(spark: SparkSession, events: DataFrame, key: str, build, name: str) -> DataFrame:
    root = run_folder(spark, name)
    cut = events.agg(F.percentile_approx("ingestion_time", 0.5).alias("c"))
    first = events.join(F.broadcast(cut), F.col("ingestion_time") < F.col("c"), "left_semi")
    second = events.join(F.broadcast(cut), F.col("ingestion_time") >= F.col("c"), "left_semi")
    stored_events = stored_entities = None
    for i, batch in enumerate([first, second, second]):
        ev, ent = silver.upsert_latest(stored_entities, stored_events, batch, key, build)
        ev.write.parquet(f"{root}/events/v{i}")
        ent.write.parquet(f"{root}/{name}/v{i}")
        stored_events = spark.read.parquet(f"{root}/events/v{i}")
        stored_entities = spark.read.parquet(f"{root}/{name}/v{i}")
    return stored_entities


def backfill_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds five-minute order windows that received late events and recomputes them completely.

    The gold table as the stream left it (late events dropped) is written partitioned by window date; the
    dates holding late windows are then rebuilt from all events and overwritten, and only those.
    """
    events = _orders(spark, data_dir)
    root = run_folder(spark, "backfill_late_windows")
    flagged = repair.late_flags(events, delay_seconds=5.0)
    repair.write_gold(gold.order_window_metrics(first_copies(flagged.filter(~F.col("is_late")))), f"{root}/gold_order_metrics_5m")
    late = repair.late_windows(flagged)
    repair.overwrite_dates(spark, first_copies(events), late.select(F.col("window_start")), f"{root}/gold_order_metrics_5m")
    return late


def replay_and_repair_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds gold order metrics for [2026-03-04, 2026-03-05) from all stored events, replacing only that range."""
    start = datetime(2026, 3, 4, tzinfo=timezone.utc)
    end = datetime(2026, 3, 5, tzinfo=timezone.utc)
    events = _orders(spark, data_dir)
    root = run_folder(spark, "replay_and_repair_gold")
    path = f"{root}/gold_order_metrics_5m"
    flagged = repair.late_flags(events, delay_seconds=5.0)
    repair.write_gold(gold.order_window_metrics(first_copies(flagged.filter(~F.col("is_late")))), path)
    repair.repair_range(spark, first_copies(events), start, end, path)
    stored = spark.read.parquet(path)
    return stored.filter((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))).drop("window_date")
