"""Builds a training corpus from raw documents, stage by stage.

Low-quality texts go, one document of each group of near duplicates stays, documents with benchmark passages go, the
rest is mixed to target weights and dealt into shards. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm import decontamination, mixing, quality, sharding, shingle_join
from rivulet.llm.components import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train(docs, tables.read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near duplicates, and every document without a doc_id.
    Rows that share a doc_id stay if any of them leads its group."""
    groups = shingle_join.near_duplicate_groups(docs).filter("doc_id is not null")
    copies = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("leads")).filter("not leads")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, tables.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target weights."""
    return mixing.mix_documents(docs)


# What sharding says of each document; columns of the same names give way.
PLACE = ("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every document its shard and its place there, before its own columns."""
    return sharding.shard_documents(docs, carried=[c for c in docs.columns if c not in PLACE])


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents. Each stage's result is written before the next one reads it."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
