"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a DataFrame into the shared checkpoint folder and reads it back: later steps start from files that
    survive the loss of an executor, and nothing above is computed twice."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node that has a link; ``component`` is the least node reachable.

    Every round hangs the neighbours of each node under its least neighbour, first the larger ones, then the
    smaller ones, until each component is a star around its least node. The number of rounds grows with the
    logarithm of the longest chain. Only pairs of ids move; a hub is an ordinary skewed join key.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges = stored(edges, "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).filter("u > v").distinct()
        edges = stored(small, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
