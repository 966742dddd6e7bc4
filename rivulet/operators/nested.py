"""Arrays, maps and free-form JSON properties: flattening and typed extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.functions.columns import let
from rivulet.operators.dedup import first_copies
from rivulet.operators.percentiles import exact_percentiles, join_on_keys
from rivulet.operators.rules import MONEY

# Typed payment properties: name -> kind (boolean, integer, number).
PAYMENT_PROPERTIES = {
    "anti_fraud_passed": "boolean",
    "latency_ms": "integer",
    "risk_score": "number",
    "pix_qr_dynamic": "boolean",
    "tokenized_card": "boolean",
}


def explode_order_items(orders: DataFrame) -> DataFrame:
    """One row per order line with its 0-based position, line gross and line net (not floored)."""
    lines = orders.select("event_id", "order_id", F.posexplode("items").alias("position", "x"))
    discount = F.coalesce(F.col("x.discount_amount"), F.lit(0).cast(MONEY)).cast(MONEY)
    gross = (F.col("x.unit_price") * F.col("x.quantity")).cast("decimal(28,2)")
    return lines.select(
        "event_id",
        "order_id",
        F.col("position").cast("int"),
        F.col("x.item_id").alias("item_id"),
        F.col("x.sku").alias("sku"),
        F.col("x.quantity").alias("quantity"),
        F.col("x.unit_price").alias("unit_price"),
        discount.alias("line_discount"),
        gross.alias("line_gross"),
        (gross - discount).cast("decimal(29,2)").alias("line_net"),
    )


def explode_experiments(activity: DataFrame) -> DataFrame:
    """One row per experiment assignment of each activity event."""
    return activity.select("event_id", "user_id", "session_id", F.posexplode("experiment_assignments").alias("position", "x")).select(
        "event_id",
        "user_id",
        "session_id",
        F.col("position").cast("int"),
        F.col("x.experiment_id").alias("experiment_id"),
        F.col("x.variant").alias("variant"),
    )


def extract_properties(df: DataFrame, spec: dict[str, str], column: str = "event_properties", key_columns: Sequence[str] = ("event_id",)) -> DataFrame:
    """Lifts named members of a JSON-object text column into typed columns, and counts the other members.

    A member is taken only when its JSON type fits (true/false for boolean, an integral number for integer,
    any number for number); absent, null, ill-typed members and non-object text give null.
    """

    def read(props: Column) -> Column:
        cols = []
        for name, kind in spec.items():
            m = J.member(props, name)
            t = J.type_of(m)
            if kind == "boolean":
                c = F.when(J.is_boolean(t), F.try_variant_get(m, "$", "boolean"))
            elif kind == "integer":
                c = F.when(J.is_integral(m, t), F.try_variant_get(m, "$", "bigint"))
            else:
                c = F.when(J.is_number(t), J.as_double(m))
            cols.append(c.alias(name))
        extra = F.size(F.array_except(J.object_keys(props), F.array(*[F.lit(n) for n in spec])))
        cols.append(F.when(props.isNotNull(), extra).cast("int").alias("extra_keys"))
        return F.struct(*cols)

    df = df.withColumn("_props", let(J.parse_object(F.col(column)), read))
    return df.select(*key_columns, *[F.col(f"_props.{n}").alias(n) for n in spec], F.col("_props.extra_keys").alias("extra_keys"))


def extract_payment_properties(payments: DataFrame) -> DataFrame:
    return extract_properties(payments, PAYMENT_PROPERTIES)


def payment_provider_latency(payment_events: DataFrame) -> DataFrame:
    """Per payment provider: count, interpolated median and 95th percentile, and maximum gateway latency."""
    props = extract_properties(first_copies(payment_events), {"latency_ms": "integer"}, key_columns=("payment_provider",))
    readings = props.filter(F.col("latency_ms").isNotNull())
    stats = readings.groupBy("payment_provider").agg(F.count(F.lit(1)).alias("events"), F.max("latency_ms").alias("max_ms"))
    quantiles = exact_percentiles(readings, ["payment_provider"], "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return join_on_keys(stats, quantiles, ["payment_provider"]).select("payment_provider", "events", "p50_ms", "p95_ms", "max_ms")
