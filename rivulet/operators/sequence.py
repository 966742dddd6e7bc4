"""Order-dependent values over very large groups, computed in blocks.

A running maximum or a row position over a whole log partition, or over all events in ingestion order, would
put the whole group in one task if written as one window. Here a group is cut into blocks by a value that rises
with the order (an offset range, an ingestion-time bucket): a per-block summary, an exclusive prefix over the
small block table, and a window inside each block. Every step spreads over as many tasks as there are blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_running_max(df: DataFrame, groups: Sequence[str], block: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over rows of the same group strictly before each row in ``order``.

    ``block`` must rise with ``order`` (every row of an earlier block comes earlier in the order).
    """
    groups = list(groups)
    summary = df.groupBy(*groups, block).agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*groups, block, F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*groups, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(carry, [*groups, block])
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inside))).drop("_carry")


def blocked_row_number(df: DataFrame, groups: Sequence[str], block: Column | str, order: Sequence[str], out: str) -> DataFrame:
    """Adds ``out``: the 0-based position of each row within its group by ``order``."""
    groups = list(groups)
    df = df.withColumn("_blk", F.col(block) if isinstance(block, str) else block)
    counts = df.groupBy(*groups, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(*groups, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(*groups, "_blk").orderBy(*order)
    joined = df.join(carry, [*groups, "_blk"])
    return joined.withColumn(out, (F.row_number().over(inside) - 1 + F.col("_carry")).cast("bigint")).drop("_carry", "_blk")
