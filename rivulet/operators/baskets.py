"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 64


def products_ordered_together(order_events: DataFrame) -> DataFrame:
    """Every pair of products held by a common order: in how many orders, and how much more often than by chance.

    An order holds a product if any of its events lists it. The products of a long order are dealt into parts of about 64, and each
    part meets all products of the order in a task of its own.
    """
    held = order_events.select("order_id", F.explode("items.sku").alias("sku")).filter("sku is not null").distinct()
    parts = held.groupBy("order_id").agg(F.floor(1 + F.count("*") / PART).cast("int").alias("parts"))
    sized = held.join(parts, "order_id")
    left = sized.select("order_id", F.col("sku").alias("sku_a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    right = sized.select("order_id", F.col("sku").alias("sku_b"), F.pmod(F.hash("sku"), "parts").alias("part"))
    pairs = left.join(right, ["order_id", "part"]).filter("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together"))
    sold = held.groupBy("sku").agg(F.count("*").alias("orders"))
    orders = parts.agg(F.count("*").alias("n"))
    counted = pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
    counted = counted.join(sold.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b").crossJoin(F.broadcast(orders))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
