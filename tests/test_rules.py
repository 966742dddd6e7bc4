"""Rule tables and their boundaries, on rows built here (values chosen for the boundaries, not real data)."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import types as T

from rivulet.operators import audits, rules

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("sku", T.StringType()), T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
])
ORDER = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("order_id", T.StringType()), T.StructField("fulfilment_type", T.StringType()),
    T.StructField("shipping_amount", T.DecimalType(18, 2)), T.StructField("tax_amount", T.DecimalType(18, 2)), T.StructField("items", T.ArrayType(ITEM)),
])


def _lines():
    return [("a", "s1", None, None, 2, Decimal("40.00"), Decimal("5.00")), ("b", "s2", None, None, 1, Decimal("20.00"), None)]


def test_order_totals_examples(spark):
    rows = [
        ("e1", "o1", "delivery", Decimal("7.50"), None, _lines()),
        ("e2", "o2", "pickup", Decimal("7.50"), None, _lines()),
        ("e3", "o3", "delivery", Decimal("0.00"), None, [("a", "s1", None, None, 1, Decimal("10.00"), Decimal("50.00"))]),
        ("e4", "o4", "delivery", None, None, []),
        ("e5", "o5", "delivery", None, None, [("a", "s1", None, None, None, Decimal("10.00"), None)]),
    ]
    out = {r["event_id"]: r for r in rules.order_totals(spark.createDataFrame(rows, ORDER)).collect()}
    assert (out["e1"]["gross_amount"], out["e1"]["discount_amount"], out["e1"]["net_amount"], out["e1"]["item_count"]) == (
        Decimal("100.00"), Decimal("5.00"), Decimal("102.50"), 3)
    assert out["e2"]["shipping_amount"] == Decimal("0.00") and out["e2"]["net_amount"] == Decimal("95.00")
    assert out["e3"]["net_amount"] == Decimal("0.00")
    assert out["e4"]["gross_amount"] == Decimal("0.00") and out["e4"]["item_count"] == 0
    assert out["e5"]["gross_amount"] is None and out["e5"]["net_amount"] is None


def _catalog(spark):
    return spark.createDataFrame(
        [("network_latency_ms", "gauge", "ms", 450.0, 900.0), ("battery_level_pct", "gauge", "pct", None, None), ("crash_count", "counter", "count", 1.0, 5.0)],
        "metric_name string, metric_type string, metric_unit string, warning_threshold double, critical_threshold double",
    )


def test_severity_boundaries(spark):
    rows = [("e1", "network_latency_ms", 449.99), ("e2", "network_latency_ms", 450.0), ("e3", "network_latency_ms", 899.99),
            ("e4", "network_latency_ms", 900.0), ("e5", "battery_level_pct", 1.0), ("e6", "unknown_metric", 5.0),
            ("e7", "network_latency_ms", None), ("e8", "network_latency_ms", -3.0)]
    tel = spark.createDataFrame(rows, "event_id string, metric_name string, metric_value double")
    out = {r["event_id"]: (r["severity"], r["threshold_breached"]) for r in rules.classify_severity(tel, _catalog(spark)).collect()}
    assert out == {"e1": ("info", False), "e2": ("warning", True), "e3": ("warning", True), "e4": ("critical", True),
                   "e5": (None, False), "e6": (None, False), "e7": (None, False), "e8": ("info", False)}


def test_expected_payment_status_table(spark):
    rows = [("e1", "created", "pending", True), ("e2", "cancelled", "refunded", True), ("e3", "cancelled", "captured", True),
            ("e4", "delivered", None, True), ("e5", "delivered", None, False), ("e6", "Delivered", "captured", True)]
    df = spark.createDataFrame(rows, "event_id string, order_status string, payment_status string, payment_required boolean")
    out = {r["event_id"]: (r["allowed"], r["status_ok"]) for r in rules.expected_payment_status(df).collect()}
    assert out["e1"] == (["pending"], True)
    assert out["e2"] == (["failed", "refunded"], True)
    assert out["e3"] == (["failed", "refunded"], False)
    assert out["e4"] == (["captured"], False)
    assert out["e5"] == (None, None)
    assert out["e6"] == (None, None)


def test_payment_amounts_table(spark):
    a = Decimal("10.00")
    rows = [("e1", "refunded", False, a), ("e2", "chargeback", None, a), ("e3", "captured", True, a), ("e4", "authorised", False, a),
            ("e5", "settled", False, a), ("e6", "pending", False, a), ("e7", None, None, a)]
    df = spark.createDataFrame(rows, "event_id string, payment_status string, is_refund boolean, payment_amount decimal(18,2)")
    out = {r["event_id"]: (r["authorised_amount"], r["captured_amount"], r["refunded_amount"]) for r in rules.payment_amounts(df).collect()}
    assert out == {"e1": (a, a, a), "e2": (a, a, a), "e3": (a, None, a), "e4": (a, None, None), "e5": (a, a, None),
                   "e6": (None, None, None), "e7": (None, None, None)}


def test_audit_user_activity_rules(spark):
    t = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [
        ("e1", "u", "web", "web", "desktop", "/", None, None, [("x", "a")], t),
        ("e2", "u", "android", "web", "desktop", "/p", None, "c1", [("x", "a"), ("x", "b")], t),
        ("e3", "u", None, "organic", "mobile", "/home", "r", None, [], t),
    ]
    schema = ("event_id string, user_id string, platform string, channel string, device_type string, page string, referrer string, "
              "campaign_id string, experiment_assignments array<struct<experiment_id:string,variant:string>>, event_time timestamp")
    out = {r["event_id"]: r["violations"] for r in audits.audit_user_activity(spark.createDataFrame(rows, schema)).collect()}
    assert out["e1"] == []
    assert out["e2"] == ["campaign_presence", "platform_channel", "platform_device", "referrer_presence", "repeated_experiment"]
    assert out["e3"] == ["platform_channel", "platform_device", "referrer_presence"]
