"""Business rules of the four domains, applied to whole tables.

Each rule is a column expression over one row, so a rule costs one projection and no shuffle. The metric catalog
is a fixed ten-row dimension and is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import col

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"

# Fulfilment types that never pay shipping.
NO_SHIPPING = ("pickup", "digital")

# Order status -> payment statuses it allows when a payment is required.
ORDER_PAYMENT_STATUS = {
    "created": ["pending"],
    "submitted": ["pending"],
    "confirmed": ["authorised"],
    "packed": ["captured"],
    "shipped": ["captured"],
    "delivered": ["captured"],
    "cancelled": ["failed", "refunded"],
    "returned": ["refunded"],
    "failed": ["failed"],
}

# Order statuses that earn no revenue.
NON_REVENUE_STATUSES = ("cancelled", "returned", "failed")

# Payment status families.
SUCCEEDED = ("authorised", "captured", "settled")
FAILED = ("failed", "cancelled")
OPEN = ("initiated", "pending")
REVERSED = ("refunded", "chargeback")


def _zero(dtype: str = SUM_MONEY) -> Column:
    return F.lit(0).cast(dtype)


def items_gross(items: Column | str = "items", nulls_as_zero: bool = False) -> Column:
    """Sum of unit_price x quantity over the lines; 0 for no lines. A null price or quantity makes it null
    unless ``nulls_as_zero``."""

    def line(x: Column) -> Column:
        if nulls_as_zero:
            return F.coalesce(x["unit_price"], _zero(MONEY)) * F.coalesce(x["quantity"], F.lit(0))
        return x["unit_price"] * x["quantity"]

    return F.aggregate(col(items), _zero(), lambda acc, x: (acc + line(x)).cast(SUM_MONEY))


def items_discount(items: Column | str = "items") -> Column:
    """Sum of the line discounts (per line, not per unit), a null read as 0."""
    return F.aggregate(col(items), _zero(), lambda acc, x: (acc + F.coalesce(x["discount_amount"], _zero(MONEY))).cast(SUM_MONEY))


def items_quantity(items: Column | str = "items") -> Column:
    return F.aggregate(col(items), F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"])


def effective_shipping(fulfilment: Column | str = "fulfilment_type", shipping: Column | str = "shipping_amount") -> Column:
    return F.when(col(fulfilment).isin(*NO_SHIPPING), _zero(MONEY)).otherwise(F.coalesce(col(shipping), _zero(MONEY))).cast(MONEY)


def floor_at_zero(amount: Column, dtype: str = SUM_MONEY) -> Column:
    """max(amount, 0), keeping null (``greatest`` alone would turn null into 0)."""
    return F.when(amount.isNotNull(), F.greatest(amount, _zero(dtype))).cast(dtype)


def computed_net(nulls_as_zero: bool = False) -> Column:
    """max(gross - line discounts + shipping + tax, 0) of an order event, from its lines."""
    gross = items_gross("items", nulls_as_zero)
    tax = F.coalesce(F.col("tax_amount"), _zero(MONEY))
    return floor_at_zero((gross - items_discount("items") + effective_shipping() + tax).cast(SUM_MONEY))


def order_net(dtype: str = SUM_MONEY) -> Column:
    """An order event's net: the stated net_amount, else the one computed from its lines with nulls as 0."""
    return F.coalesce(F.col("net_amount").cast(dtype), computed_net(nulls_as_zero=True).cast(dtype))


def order_totals(orders: DataFrame) -> DataFrame:
    """Recompute each order event's gross, discount, shipping, tax, net and item count from its lines."""
    gross = items_gross()
    discount = items_discount()
    shipping = effective_shipping()
    tax = F.coalesce(F.col("tax_amount"), _zero(MONEY)).cast(MONEY)
    return orders.select(
        "event_id",
        "order_id",
        gross.alias("gross_amount"),
        discount.alias("discount_amount"),
        shipping.alias("shipping_amount"),
        tax.alias("tax_amount"),
        floor_at_zero((gross - discount + shipping + tax).cast(SUM_MONEY)).alias("net_amount"),
        items_quantity().alias("item_count"),
    )


def _status_table() -> Column:
    keys, values = [], []
    for status, allowed in ORDER_PAYMENT_STATUS.items():
        keys.append(F.lit(status))
        values.append(F.array(*[F.lit(s) for s in allowed]))
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def allowed_payment_statuses(status: Column | str = "order_status") -> Column:
    """The payment statuses an order status allows; null for a null or unknown status."""
    s = col(status)
    return F.when(s.isNotNull(), F.try_element_at(_status_table(), s))


def expected_payment_status(orders: DataFrame) -> DataFrame:
    """Map each order event's status to its allowed payment statuses and tell whether the stated one fits."""
    allowed = F.when(F.col("payment_required") == F.lit(True), allowed_payment_statuses())
    return orders.select(
        "event_id",
        "order_status",
        "payment_status",
        allowed.alias("allowed"),
        F.when(allowed.isNotNull(), F.coalesce(F.array_contains(allowed, F.col("payment_status")), F.lit(False))).alias("status_ok"),
    )


def derived_amounts(status: Column | str = "payment_status", is_refund: Column | str = "is_refund", amount: Column | str = "payment_amount") -> tuple[Column, Column, Column]:
    """Expected (authorised, captured, refunded) amounts from status and refund flag."""
    s, a = col(status), col(amount)
    refund = F.coalesce(col(is_refund), F.lit(False))
    none = F.lit(None).cast(MONEY)
    reversed_ = s.isin(*REVERSED)
    authorised = F.when(reversed_, a).when(refund, a).when(s == "authorised", a).when(s.isin("captured", "settled"), a).otherwise(none)
    captured = F.when(reversed_, a).when(refund, none).when(s.isin("captured", "settled"), a).otherwise(none)
    refunded = F.when(reversed_, a).when(refund, a).otherwise(none)
    return authorised.cast(MONEY), captured.cast(MONEY), refunded.cast(MONEY)


def payment_amounts(payments: DataFrame) -> DataFrame:
    """Derive the expected authorised, captured and refunded amounts of each payment event."""
    authorised, captured, refunded = derived_amounts()
    return payments.select(
        "event_id",
        "payment_status",
        "is_refund",
        authorised.alias("authorised_amount"),
        captured.alias("captured_amount"),
        refunded.alias("refunded_amount"),
    )


def with_catalog(telemetry: DataFrame, catalog: DataFrame, prefix: str = "catalog_") -> DataFrame:
    """Left-join the metric catalog on the exact metric name; unknown and null names get nulls.

    The catalog is a fixed dimension of ten metrics, so it is broadcast and the telemetry side never shuffles.
    """
    cat = catalog.select(
        F.col("metric_name").alias(f"{prefix}name"),
        F.col("metric_type").alias(f"{prefix}type"),
        F.col("metric_unit").alias(f"{prefix}unit"),
        F.col("warning_threshold").alias(f"{prefix}warning"),
        F.col("critical_threshold").alias(f"{prefix}critical"),
    )
    return telemetry.join(F.broadcast(cat), telemetry["metric_name"] == cat[f"{prefix}name"], "left")


def severity_of(value: Column | str = "metric_value", warning: Column | str = "catalog_warning", critical: Column | str = "catalog_critical") -> Column:
    """info, warning or critical by inclusive thresholds; null without thresholds or value."""
    v, w, c = col(value), col(warning), col(critical)
    known = v.isNotNull() & w.isNotNull() & c.isNotNull()
    return F.when(known & (v >= c), "critical").when(known & (v >= w), "warning").when(known, "info")


def breach_of(severity: Column) -> Column:
    """True for warning and critical, false otherwise; never null."""
    return F.coalesce(severity.isin("warning", "critical"), F.lit(False))


def enrich_metric_catalog(telemetry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each measurement's metric type and unit in the catalog by exact metric name."""
    return with_catalog(telemetry, catalog).select(
        "event_id", "metric_name", F.col("catalog_type").alias("metric_type"), F.col("catalog_unit").alias("metric_unit")
    )


def classify_severity(telemetry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each measurement by the catalog's thresholds, ignoring the stated severity and flag."""
    sev = severity_of()
    return with_catalog(telemetry, catalog).select(
        "event_id", "metric_name", "metric_value", sev.alias("severity"), breach_of(sev).alias("threshold_breached")
    )


def fill_item_discounts(items: Column | str = "items") -> Column:
    """Lines kept in order, with a null line discount made 0.00."""
    return F.transform(col(items), lambda x: x.withField("discount_amount", F.coalesce(x["discount_amount"], _zero(MONEY))))


def apply_order_defaults(orders: DataFrame) -> DataFrame:
    """Fill absent order amounts with their contract defaults at order and item level; net stays as given."""
    return orders.withColumns(
        {
            "discount_amount": F.coalesce(F.col("discount_amount"), _zero(MONEY)),
            "shipping_amount": F.coalesce(F.col("shipping_amount"), _zero(MONEY)),
            "tax_amount": F.coalesce(F.col("tax_amount"), _zero(MONEY)),
            "items": fill_item_discounts(F.coalesce(F.col("items"), F.array().cast(orders.schema["items"].dataType))),
        }
    )


def apply_payment_defaults(payments: DataFrame) -> DataFrame:
    """A missing payment_attempt is the first attempt."""
    return payments.withColumn("payment_attempt", F.coalesce(F.col("payment_attempt"), F.lit(1)))


def apply_telemetry_defaults(telemetry: DataFrame) -> DataFrame:
    """A missing breach flag is false."""
    return telemetry.withColumn("threshold_breached", F.coalesce(F.col("threshold_breached"), F.lit(False)))


def apply_defaults(orders: DataFrame) -> DataFrame:
    """The order-level view of the defaults: amounts and lines after filling."""
    return apply_order_defaults(orders).select("event_id", "discount_amount", "shipping_amount", "tax_amount", "net_amount", "items")
