"""What was known at a point in time.

Features for a model may only use what happened before the moment they describe, and an order belongs to the last campaign before
it. Both are running values over a user's past. A busy user's past is cut into blocks of time: totals per block, a prefix over the
small table of blocks, and a window inside each block, so that no task holds a whole user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators import rules, silver

BLOCK_SECONDS = 3600
NO_REVENUE = ("cancelled", "returned", "failed")


def running_past(points: DataFrame, sums: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """Per user_id and time of ``points``: the sums and greatest values over all points of the user at earlier times.

    A sum over no points is 0, a greatest value null.
    """
    totals = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in latest]
    moments = points.groupBy("user_id", "time").agg(*totals).withColumn("_block", F.floor(F.unix_seconds("time") / BLOCK_SECONDS))
    before = Window.partitionBy("user_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("user_id", "_block").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("user_id", "_block").agg(*totals).select(
        "user_id", "_block", *[F.sum(c).over(before).alias(f"_{c}") for c in sums], *[F.max(c).over(before).alias(f"_{c}") for c in latest]
    )
    zero = F.lit(0).cast("bigint")
    return moments.join(carried, ["user_id", "_block"]).select(
        "user_id",
        "time",
        *[(F.coalesce(f"_{c}", zero) + F.coalesce(F.sum(c).over(inside), zero)).alias(c) for c in sums],
        *[F.greatest(f"_{c}", F.max(c).over(inside)).alias(c) for c in latest],
    )


def payment_risk_features(payments: DataFrame, orders: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per payment: what was known about its payer before it began, and whether it failed.

    A thing counts once, from its first event on, so the distinct things before a moment are the firsts before it and can be
    summed. Repeated rows change nothing, and no feature looks at or past the start of the payment.
    """
    counts = ("prior_payments", "prior_failures", "prior_chargebacks", "prior_orders", "prior_sessions")

    def firsts(events: DataFrame, key: str, name: str) -> DataFrame:
        first = events.filter("user_id is not null").groupBy("user_id", key).agg(F.min("event_time").alias("time"))
        return first.select("user_id", "time", *[F.lit(int(c == name)).cast("bigint").alias(c) for c in counts], F.lit(None).cast("timestamp").alias("seen"))

    status = F.col("payment_status")
    first_row = F.min(F.struct("event_time", F.col("user_id").isNull().alias("unknown"), "user_id"))
    started = payments.groupBy("payment_id").agg(first_row.alias("first"), F.coalesce(F.bool_or(status == "failed"), F.lit(False)).alias("failed"))
    started = started.select("payment_id", "first.user_id", F.col("first.event_time").alias("time"), "failed")
    none = [F.lit(0).cast("bigint").alias(c) for c in counts]
    active = activity.filter("user_id is not null").select("user_id", F.col("event_time").alias("time"), *none, F.col("event_time").alias("seen"))
    asked = started.filter("user_id is not null").select("user_id", "time", *none, F.lit(None).cast("timestamp").alias("seen"))
    points = asked.unionByName(active)
    for events, key, name in (
        (payments, "payment_id", "prior_payments"),
        (payments.filter(status == "failed"), "event_id", "prior_failures"),
        (payments.filter(status == "chargeback"), "event_id", "prior_chargebacks"),
        (orders, "order_id", "prior_orders"),
        (activity, "session_id", "prior_sessions"),
    ):
        points = points.unionByName(firsts(events, key, name))
    known = started.join(running_past(points, counts, ["seen"]), ["user_id", "time"], "left")
    since = F.floor((F.unix_micros("time") - F.unix_micros("seen")) / 1_000_000).cast("bigint")
    return known.select(
        "payment_id", "user_id", F.col("time").alias("started_at"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        since.alias("seconds_since_activity"), "failed",
    )


def campaign_attribution(activity: DataFrame, order_events: DataFrame) -> DataFrame:
    """Orders, buyers and net revenue per campaign and currency, each revenue order credited to the last campaign that its buyer
    touched at or before the order's first event; of several at that time, to the least campaign_id."""
    orders = silver.silver_orders(order_events).filter(~F.coalesce(F.col("order_status").isin(*NO_REVENUE), F.lit(False)))
    touches = activity.filter("campaign_id is not null and user_id is not null").groupBy("user_id", F.col("event_time").alias("time")).agg(F.min("campaign_id").alias("campaign_id"))
    touch = F.struct("time", "campaign_id")
    kind = "struct<time: timestamp, campaign_id: string>"
    asked = orders.filter("user_id is not null").select("user_id", F.col("first_event_time").alias("time"), F.lit(None).cast(kind).alias("touch"))
    past = running_past(touches.select("user_id", "time", touch.cast(kind).alias("touch")).unionByName(asked), latest=["touch"])
    at = ["user_id", "time"]
    credited = orders.withColumnRenamed("first_event_time", "time").join(past, at, "left").join(touches, at, "left")
    campaign = F.coalesce("campaign_id", "touch.campaign_id").alias("campaign_id")
    return credited.select(campaign, "order_currency", "user_id", "net_amount").groupBy("campaign_id", "order_currency").agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("net_amount").cast(rules.SUM_MONEY).alias("net_revenue")
    )
