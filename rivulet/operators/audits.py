"""Audits: the broken invariants of each event, as a sorted list of rule names.

Audits flag and never reject: the cross-field rules are not part of the event contracts. Each audit is one
projection (plus a broadcast of the fixed metric catalog for telemetry).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import null_safe_differs, sorted_names, utc_date
from rivulet.operators import rules

# Commerce channel -> platforms it may run on.
CHANNEL_PLATFORMS = {
    "web": ["web"],
    "mobile_app": ["android", "ios"],
    "call_center": ["backend_api"],
    "partner_api": ["backend_api"],
    "in_store": ["pos"],
}
# Payment methods accepted in store.
IN_STORE_METHODS = ("cash", "debit_card", "credit_card", "pix")

# Activity platform -> allowed channels and device types.
ACTIVITY_PLATFORM_CHANNELS = {
    "web": ["web", "email", "paid_media", "organic"],
    "android": ["mobile_app", "push_notification", "paid_media", "organic"],
    "ios": ["mobile_app", "push_notification", "paid_media", "organic"],
}
ACTIVITY_PLATFORM_DEVICES = {
    "web": ["desktop", "mobile", "tablet"],
    "android": ["mobile", "tablet"],
    "ios": ["mobile", "tablet"],
}
# Pages without a referrer; channels that carry a campaign.
LANDING_PAGES = ("/", "/home")
CAMPAIGN_CHANNELS = ("paid_media", "email", "push_notification")

# Telemetry: desktop operating systems and the networks of web and desktop clients.
DESKTOP_OS = ("windows", "macos", "linux")
WIRED_NETWORKS = ("wifi", "ethernet", "offline")


def _lookup(table: dict[str, list[str]], key: Column) -> Column:
    """The allowed list for ``key`` in a small literal table; null for a null or unknown key."""
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in table]), F.array(*[F.array(*[F.lit(v) for v in vs]) for vs in table.values()]))
    return F.when(key.isNotNull(), F.try_element_at(m, key))


def _in_list(value: Column, allowed: Column) -> Column:
    """True when value is in allowed; false for null value or null list."""
    return F.coalesce(F.array_contains(allowed, value), F.lit(False))


def _in(value: Column, *options: str) -> Column:
    """Null-safe membership: a null value is in no list."""
    return F.coalesce(value.isin(*options), F.lit(False))


def _channel_platform_broken(channel: Column, platform: Column) -> Column:
    allowed = _lookup(CHANNEL_PLATFORMS, channel)
    return allowed.isNotNull() & ~_in_list(platform, allowed)


def audit_orders(orders: DataFrame) -> DataFrame:
    """List the broken order invariants of each order event."""
    gross = rules.items_gross()
    expected_net = rules.floor_at_zero(
        (rules.items_gross(nulls_as_zero=True) - rules.items_discount() + rules.effective_shipping() + F.coalesce(F.col("tax_amount"), F.lit(0)))
        .cast(rules.SUM_MONEY)
    )
    required = F.col("payment_required")
    status_fits = _in_list(F.col("payment_status"), rules.allowed_payment_statuses())
    checks = [
        (
            "totals_mismatch",
            null_safe_differs(F.col("order_amount").cast(rules.SUM_MONEY), gross)
            | (F.col("net_amount").isNotNull() & null_safe_differs(F.col("net_amount").cast(rules.SUM_MONEY), expected_net)),
        ),
        ("item_count_mismatch", null_safe_differs(F.col("item_count").cast("bigint"), rules.items_quantity())),
        ("no_items", F.size("items") == 0),
        (
            "payment_status_mismatch",
            ((required == F.lit(True)) & ~status_fits) | ((required == F.lit(False)) & F.col("payment_status").isNotNull()),
        ),
        ("payment_skipped", (required == F.lit(False)) & ~_in(F.col("fulfilment_type"), "digital")),
        (
            "method_presence",
            (F.col("payment_method").isNull() & (required == F.lit(True))) | (F.col("payment_method").isNotNull() & (required == F.lit(False))),
        ),
        ("channel_platform", _channel_platform_broken(F.col("channel"), F.col("platform"))),
        ("in_store_method", (F.col("channel") == "in_store") & ~_in(F.col("payment_method"), *IN_STORE_METHODS)),
    ]
    return orders.select("event_id", "order_id", sorted_names(*checks).alias("violations"))


def audit_payments(payments: DataFrame) -> DataFrame:
    """List the broken payment invariants of each payment event."""
    authorised, captured, refunded = rules.derived_amounts()
    status, method = F.col("payment_status"), F.col("payment_method")
    is_cash = _in(method, "cash")
    days_ahead = F.datediff(F.col("settlement_date"), utc_date("event_time"))
    checks = [
        (
            "amounts_mismatch",
            null_safe_differs(F.col("authorised_amount"), authorised)
            | null_safe_differs(F.col("captured_amount"), captured)
            | null_safe_differs(F.col("refunded_amount"), refunded),
        ),
        ("refund_status", (F.col("is_refund") == F.lit(True)) & ~_in(status, *rules.REVERSED)),
        ("failure_reason_presence", F.col("failure_reason").isNotNull() != _in(status, "failed")),
        ("attempt_without_failure", (F.col("payment_attempt") > 1) & ~_in(status, "failed")),
        ("installments_presence", F.col("installments").isNotNull() != _in(method, "credit_card")),
        ("card_brand_presence", F.col("card_brand").isNotNull() != _in(method, "credit_card", "debit_card")),
        ("settlement_presence", F.col("settlement_date").isNotNull() != _in(status, "settled", "refunded", "chargeback")),
        ("settlement_range", F.col("settlement_date").isNotNull() & ~days_ahead.between(0, 2)),
        (
            "provider_presence",
            (F.col("payment_provider").isNull() != is_cash) | (F.col("gateway_transaction_id").isNull() != is_cash),
        ),
        ("channel_platform", _channel_platform_broken(F.col("channel"), F.col("platform"))),
        ("in_store_method", (F.col("channel") == "in_store") & ~_in(method, *IN_STORE_METHODS)),
    ]
    return payments.select("event_id", "payment_id", "order_id", sorted_names(*checks).alias("violations"))


def audit_user_activity(activity: DataFrame) -> DataFrame:
    """List the broken activity invariants of each user activity event."""
    platform, channel = F.col("platform"), F.col("channel")
    ids = F.transform("experiment_assignments", lambda x: x["experiment_id"])
    checks = [
        ("platform_channel", ~_in_list(channel, _lookup(ACTIVITY_PLATFORM_CHANNELS, platform))),
        ("platform_device", ~_in_list(F.col("device_type"), _lookup(ACTIVITY_PLATFORM_DEVICES, platform))),
        ("referrer_presence", F.col("referrer").isNull() != _in(F.col("page"), *LANDING_PAGES)),
        ("campaign_presence", F.col("campaign_id").isNotNull() != _in(channel, *CAMPAIGN_CHANNELS)),
        ("repeated_experiment", F.size(ids) != F.size(F.array_distinct(ids))),
    ]
    return activity.select("event_id", "user_id", sorted_names(*checks).alias("violations"))


def audit_device_telemetry(telemetry: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the broken telemetry invariants of each measurement."""
    df = rules.with_catalog(telemetry, catalog)
    sev = rules.severity_of()
    platform, device, os_name = F.col("platform"), F.col("device_type"), F.col("os_name")
    mobile = _in(platform, "android", "ios")
    platform_ok = (
        F.when(mobile, _in(device, "mobile", "tablet") & F.coalesce(os_name == platform, F.lit(False)))
        .when(platform == "web", _in(device, "desktop", "mobile", "tablet") & _in(os_name, *DESKTOP_OS))
        .when(platform == "desktop", _in(device, "desktop") & _in(os_name, *DESKTOP_OS))
        .otherwise(F.lit(True))
    )
    checks = [
        ("negative_value", F.col("metric_value") < 0),
        (
            "catalog_mismatch",
            F.col("catalog_name").isNull()
            | null_safe_differs(F.col("metric_type"), F.col("catalog_type"))
            | null_safe_differs(F.col("metric_unit"), F.col("catalog_unit")),
        ),
        ("severity_mismatch", null_safe_differs(F.col("severity"), sev)),
        ("breach_mismatch", F.coalesce(F.col("threshold_breached"), F.lit(False)) != rules.breach_of(sev)),
        ("platform_device_os", ~platform_ok),
        (
            "network_type",
            _in(platform, "web", "desktop") & F.col("network_type").isNotNull() & ~_in(F.col("network_type"), *WIRED_NETWORKS),
        ),
    ]
    return df.select("event_id", "device_id", sorted_names(*checks).alias("violations"))
