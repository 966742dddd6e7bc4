"""User-activity analytics: funnels, active users, retention, search terms, experiments.

No analysis collects a session's or a user's events into one list: one crawler user makes about a tenth of all
rows in long sessions, so every step is an aggregation with map-side combine, or a join on the session key
whose one-row-per-session side keeps a hot session cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import json as J
from rivulet.functions.columns import let, safe_ratio, utc_date
from rivulet.operators.dedup import LATEST_ORDER, first_copies
from rivulet.operators.gold import normalized_region

SESSION = ("user_id", "session_id")
FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout_start", "purchase_complete")


def _order_key() -> Column:
    return F.struct(*[F.col(c) for c in LATEST_ORDER])


def activity_funnel(activity_events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions reaching each step in order (other actions allowed between), with conversion per step.

    Step k is reached at the earliest event of action k that follows the point where step k-1 was reached,
    which is the greedy rule for an ordered subsequence. Each step is a join of that action's events with the
    previous step's one-row-per-session table, then a min per session.
    """
    events = first_copies(activity_events).select(*SESSION, "action_type", _order_key().alias("k"))
    reached = None
    counts = []
    for i, action in enumerate(steps, start=1):
        step_events = events.filter(F.col("action_type") == action)
        if reached is not None:
            step_events = step_events.join(reached, list(SESSION)).filter(F.col("k") > F.col("prev"))
        reached = step_events.groupBy(*SESSION).agg(F.min("k").alias("prev"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("sessions")).select(F.lit(i).alias("step_index"), F.lit(action).alias("action_type"), "sessions"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    ordered = Window.orderBy("step_index")
    first = F.first("sessions").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return result.select(
        F.col("step_index").cast("int"),
        "action_type",
        "sessions",
        safe_ratio(F.col("sessions"), F.lag("sessions").over(ordered)).alias("conversion_from_previous"),
        safe_ratio(F.col("sessions"), first).alias("conversion_from_start"),
    )


def user_days(activity_events: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs of activity, with each user's first day."""
    days = activity_events.select("user_id", utc_date("event_time").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    return days.join(first, "user_id")


def daily_active_users(activity_events: DataFrame) -> DataFrame:
    """Per day: distinct active users, split into new (first activity that day) and returning users."""
    return user_days(activity_events).groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
    ).withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def user_retention_cohorts(activity_events: DataFrame, days: int = 6) -> DataFrame:
    """Daily cohorts by first activity and the share active on each of the following ``days`` days."""
    ud = user_days(activity_events)
    cohorts = ud.filter(F.col("day") == F.col("first_day")).groupBy(F.col("first_day").alias("cohort_day")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    grid = cohorts.select("cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_offset"))
    retained = (
        ud.withColumn("day_offset", F.datediff("day", "first_day"))
        .filter(F.col("day_offset").between(0, days))
        .groupBy(F.col("first_day").alias("cohort_day"), "day_offset")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    return grid.join(retained, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def normalized_term(c: Column) -> Column:
    """Trimmed, Unicode lower-cased, with each run of white space made one space."""
    ws = r"[\p{IsWhite_Space}]"
    trimmed = F.regexp_replace(c, rf"^{ws}+|{ws}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{ws}+", " "))


def top_search_terms(activity_events: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent normalised search terms with searches and distinct users."""
    searches = first_copies(activity_events).filter(F.col("action_type") == "search")

    def search_term(props: Column) -> Column:
        m = J.member(props, "search_term")
        return F.when(J.is_string(J.type_of(m)), J.as_string(m))

    term = let(J.parse_object(F.col("event_properties")), search_term)
    terms = searches.select("user_id", normalized_term(term).alias("term")).filter(F.col("term").isNotNull() & (F.col("term") != ""))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    # Top-k is the feature here: a per-partition top-k merged on the driver side of the plan.
    best = counts.orderBy(F.col("searches").desc(), F.col("term").asc()).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.col("searches").desc(), F.col("term").asc())).cast("int").alias("rank"),
        "term",
        "searches",
        "users",
    )


def experiment_conversion(activity_events: DataFrame) -> DataFrame:
    """Per experiment and variant: exposed users and sessions, purchasing sessions and session conversion."""
    events = first_copies(activity_events)
    exposures = (
        events.select(*SESSION, F.explode("experiment_assignments").alias("x"))
        .select(*SESSION, F.col("x.experiment_id").alias("experiment_id"), F.col("x.variant").alias("variant"))
        .distinct()
    )
    purchased = events.groupBy(*SESSION).agg(F.bool_or(F.col("action_type") == "purchase_complete").alias("purchased"))
    j = exposures.join(purchased, list(SESSION))
    agg = j.groupBy("experiment_id", "variant").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("purchased").alias("purchasing_sessions"),
    )
    return agg.withColumn("conversion", safe_ratio(F.col("purchasing_sessions"), F.col("sessions")))


def cart_abandonment(activity_events: DataFrame) -> DataFrame:
    """Per day: sessions, sessions with a cart, carts never purchased, and the abandonment rate."""
    a = F.col("action_type")
    sessions = first_copies(activity_events).groupBy(*SESSION).agg(
        F.min("event_time").alias("start"),
        F.bool_or(a == "add_to_cart").alias("cart"),
        F.bool_or(a == "purchase_complete").alias("purchase"),
    )
    agg = sessions.groupBy(utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("cart").alias("carts"),
        F.count_if(F.col("cart") & ~F.col("purchase")).alias("abandoned"),
    )
    return agg.withColumn("abandonment_rate", safe_ratio(F.col("abandoned"), F.col("carts")))


def approx_active_users_by_region(activity_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily active users per normalised region as a HyperLogLog++ estimate, with exact distinct events."""
    return activity_events.groupBy(utc_date("event_time").alias("day"), normalized_region().alias("region")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users_estimate"),
        F.count_distinct("event_id").alias("events"),
    )

