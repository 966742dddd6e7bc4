"""Balanced sharding by label propagation: linked documents gather in one shard while all shards stay even.

Links are given over hubs, rows (node, hub): two nodes are linked when they share a hub. So a group of a million
equal texts is a million rows, not a trillion pairs. Every node starts in a shard of its own hash. In each round a
hub favours the shard that holds most of its nodes, and its nodes move there as far as the shard's quota allows. A
hub too large for one shard is split beforehand. In the end nodes over the quota, then the nodes without links, fill
the shards exactly: the numbers of rows differ by one at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.components import stored
from rivulet.operators.sequence import blocked_row_number

SHARDS = 16
ROUNDS = 6
# A hub is split into parts of at most this share of a shard.
LARGEST_PART = 0.5


def _numbered(rows: DataFrame, groups: list[str], out: str) -> DataFrame:
    """Positions from 0 within each group, nodes of one hub close together. Blocks of hashed hubs, each cut again by
    node, keep any one hub from filling a task."""
    rows = rows.withColumn("_at", F.shiftrightunsigned(F.xxhash64("hub"), 52) * 16 + F.shiftrightunsigned(F.xxhash64("node"), 60))
    return blocked_row_number(rows, groups, "_at", ["hub", "node"], out).drop("_at")


def place_nodes(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Places every node of ``nodes`` (column node, unique) into a shard: (node, shard, slot), slots from 0 without gaps.

    ``links`` has rows (node, hub); nodes in no link and links of unknown nodes are allowed.
    """
    total = nodes.count()
    quota = max(total / shards, 1.0)
    parts = links.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / (quota * LARGEST_PART)).alias("parts"))
    split = links.join(parts, "hub").select("node", F.xxhash64("hub", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("hub"))
    links = stored(split.distinct(), "shard-links")
    labels = stored(links.select("node").distinct().join(nodes, "node").select("node", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).cast("bigint").alias("hub")), "shard-labels")
    sizes = links.groupBy("hub").agg(F.count(F.lit(1)).alias("size"))
    for turn in range(rounds):
        votes = links.join(labels.select("node", "shard"), "node").groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("n")).join(sizes, "hub")
        votes = stored(votes, "shard-votes")
        # What whole hubs already hold of each shard; the rest of it is open to others. One row per shard.
        whole = {r["shard"]: r["n"] for r in votes.filter("n = size").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = votes.sparkSession.createDataFrame([(s, quota - whole.get(s, 0)) for s in range(shards)], "shard int, room double")
        fits = (F.col("n") == F.col("size")) | (F.col("size") <= F.col("room"))
        choice = F.struct(fits.alias("fits"), "n", F.xxhash64("hub", "shard", F.lit(turn)).alias("tie"), "shard")
        favour = votes.join(F.broadcast(room), "shard").groupBy("hub").agg(F.max(choice).alias("best"), F.max("size").alias("size"))
        wish = links.join(favour, "hub").groupBy("node").agg(F.max(F.struct("best.fits", "best.n", "size", "hub", "best.shard")).alias("to"))
        wish = labels.select("node", "shard").join(wish, "node").select("node", "shard", F.col("to.shard").alias("to"), F.col("to.hub").alias("hub"))
        wish = stored(wish, "shard-wishes")
        moves = {r["to"]: r["n"] for r in wish.filter("shard != to").groupBy("to").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not moves:
            labels = wish.select("node", "shard", "hub")
            break
        share = wish.sparkSession.createDataFrame([(s, max(quota - whole.get(s, 0), 0.0) / moves.get(s, 1)) for s in range(shards)], "to int, share double")
        drawn = F.shiftrightunsigned(F.xxhash64("hub", F.lit(turn)), 11) / float(1 << 53)
        moved = wish.join(F.broadcast(share), "to").select("node", F.when(drawn < F.col("share"), F.col("to")).otherwise(F.col("shard")).alias("shard"), "hub")
        labels = stored(moved, "shard-labels")
    placed = _numbered(labels, ["shard"], "slot")
    size = F.floor((F.col("shard") + 1) * total / shards) - F.floor(F.col("shard") * total / shards)
    placed = stored(placed.withColumn("kept", F.col("slot") < size), "shard-placed")
    kept = placed.filter("kept").select("node", "shard", "slot")
    # One row per shard: how many places are left, and the numbers of the nodes that take them.
    counts = {r["shard"]: r["n"] for r in kept.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    free, start = [], 0
    for s in range(shards):
        held = counts.get(s, 0)
        places = (s + 1) * total // shards - s * total // shards - held
        free.append((s, held, start, start + places))
        start += places
    free = nodes.sparkSession.createDataFrame(free, "shard int, held bigint, low bigint, high bigint")
    rest = nodes.select("node").join(kept.select("node"), "node", "left_anti").join(placed.select("node", "hub"), "node", "left")
    rest = _numbered(rest.select("node", F.coalesce("hub", "node").alias("hub"), F.lit(0).alias("one")), ["one"], "at")
    filled = rest.join(F.broadcast(free), (F.col("at") >= F.col("low")) & (F.col("at") < F.col("high")))
    return kept.union(filled.select("node", "shard", (F.col("held") + F.col("at") - F.col("low")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, carried: Sequence[str] = ()) -> DataFrame:
    """Shards documents so that equal texts stay together where they fit.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('rows'), shard,
    slot, grown_shard (null: places depend on all rows). A null text counts as empty; doc_id may be null or repeat.
    The columns named in ``carried`` follow; others are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("node"), "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.length(text)).alias("hub"),
                       *([F.struct(*carried).alias("carried")] if carried else []))
    rows = stored(rows, "shard-rows")
    shared = rows.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hub")
    placed = place_nodes(rows.select("node"), rows.select("node", "hub").join(shared, "hub"), shards)
    placed = rows.join(placed, "node").withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", *[F.col("carried")[c].alias(c) for c in carried])


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies together."""
    return shard_documents(tables.read(spark, data_dir, "documents"))
