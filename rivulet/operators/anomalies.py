"""Anomaly detection on series: z-scores against a trailing baseline.

A series is first aggregated to one row per period (a five-minute window, an hour), so the window function
that computes the baseline sorts only that small table; its partitions grow with the time span, not with the
number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def detect_anomalies(df: DataFrame, keys: Sequence[str], order: str, value: str, lookback: int = 20, z: float = 3.0) -> DataFrame:
    """Flags values more than ``z`` sample standard deviations from the mean of the ``lookback`` rows before.

    The baseline is null until a full ``lookback`` rows precede; the z-score is null when the baseline is
    undefined or its deviation is 0, and such rows are never anomalies.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-lookback, -1)
    full = F.count(F.lit(1)).over(w) == lookback
    mean = F.when(full, F.avg(value).over(w))
    sd = F.when(full, F.stddev_samp(value).over(w))
    out = df.withColumn("baseline_mean", mean).withColumn("baseline_stddev", sd)
    zscore = F.when(F.col("baseline_stddev") != 0, (F.col(value) - F.col("baseline_mean")) / F.col("baseline_stddev"))
    out = out.withColumn("z_score", zscore)
    return out.withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > z, F.lit(False)))
