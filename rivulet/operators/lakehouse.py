"""The lakehouse catalog: bronze, silver and gold namespaces over Parquet tables, and schema evolution.

Tables are external Parquet tables registered in the session catalog under the three databases, so ad-hoc
SQL reads them with partition pruning and column pruning like any other scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMESPACES = ("bronze", "silver", "gold")


def register_tables(spark: SparkSession, root: str, tables: dict[str, str]) -> list[str]:
    """Registers ``{"namespace.table": path}`` as external Parquet tables; returns the qualified names.

    An external table of the same name is registered anew, which leaves its files alone. A managed table is never
    replaced, since dropping it would delete its data.
    """
    names = []
    for ns in sorted({name.split(".")[0] for name in tables}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{root}/{ns}.db'")
    for name, path in tables.items():
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is a managed table and is not replaced")
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        schema = spark.read.parquet(path).schema
        partitions = [f.name for f in schema.fields if f.name in ("ingest_date", "window_date", "batch_id")]
        if partitions:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        names.append(name)
    return names


def lakehouse_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Answers ad-hoc SQL over the registered tables."""
    return spark.sql(sql)


def evolve_schema(frames: Sequence[DataFrame]) -> DataFrame:
    """Reads several schema versions of one domain as one table.

    Columns added by later versions appear as nullable columns, null for older rows. A column whose type
    differs between versions is a conflict and raises, rather than being silently widened.
    """
    seen: dict[str, object] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name in seen and seen[f.name] != f.dataType:
                raise ValueError(f"type conflict for column {f.name}: {seen[f.name].simpleString()} vs {f.dataType.simpleString()}")
            seen.setdefault(f.name, f.dataType)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    order = list(seen)
    return out.select(*[F.col(c) for c in order])
