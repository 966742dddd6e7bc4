"""Jobs over user-activity events. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet import tables
from rivulet.operators import activity, audits, gold, nested, silver
from rivulet.operators.dedup import first_copies
from rivulet.session import run_folder


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.ACTIVITY)


def audit_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken activity invariants per activity event."""
    return audits.audit_user_activity(_activity(spark, data_dir))


def explode_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per experiment assignment."""
    return nested.explode_experiments(_activity(spark, data_dir))


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching page_view, add_to_cart, checkout_start and purchase_complete in order."""
    return activity.activity_funnel(_activity(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users split into new and returning."""
    return activity.daily_active_users(_activity(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily first-activity cohorts and their retention over six days."""
    return activity.user_retention_cohorts(_activity(spark, data_dir))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent normalised search terms."""
    return activity.top_search_terms(_activity(spark, data_dir))


def experiment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and session conversion per experiment and variant."""
    return activity.experiment_conversion(_activity(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cart sessions, abandoned carts and abandonment rate."""
    return activity.cart_abandonment(_activity(spark, data_dir))


def user_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly active users, sessions, events and purchases per normalised region."""
    return gold.activity_window_metrics(first_copies(_activity(spark, data_dir)), "1 hour")


def approx_active_users_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active-user estimates per region with bounded relative error."""
    return activity.approx_active_users_by_region(_activity(spark, data_dir))


def refine_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and writes silver_user_sessions; returns the table as read back."""
    path = f"{run_folder(spark, 'silver_user_sessions')}/silver_user_sessions"
    silver.silver_user_sessions(_activity(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
