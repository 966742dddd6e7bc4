"""The trie of all beginnings that conversations share.

Conversations that begin with the same turns can share their work, such as cached model states. Every distinct sequence of first
turns is a node, known by a 128-bit digest that is chained from turn to turn. Sums over subtrees come from shards of whole
conversations: a shard gives its nodes the slots of a minimal perfect hash, keeps counts and parents in flat arrays and adds them
up from the deepest level to the root. What is to be counted once stands with one conversation only, so the sums of all shards
add up, and a beginning common to most conversations needs no large shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import stored
from rivulet.llm.perfect_hash import PerfectHash

ROOT = bytes(16)
NODE, PARENT = ["hi", "lo"], ["parent_hi", "parent_lo"]
PREFIX_COLUMNS = "conv_id long, depth long, hi long, lo long, parent_hi long, parent_lo long, size long, is_end boolean"
SUM_COLUMNS = "hi long, lo long, n_leaves long, saved long"
IDS_PER_PIECE = 1 << 16


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) over all conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns follow by their number, null first, those with equal numbers by their
    digests. A null role or text is empty; a repeated row is a further turn; rows without a conv_id belong to no conversation.
    ``conversations`` may list further conv_ids, so that those without turns count. Without conversations there are no rows.

    Returns conv_id (the smallest that begins so) and depth, which together identify a node; parent_conv_id, that of the node one
    turn shorter (null at the root); n_convs, n_children; n_leaves, nodes without children below or at it; saved_tokens, the UTF-8
    bytes of text that need not be read again below or at it when every node is read once; and ends_sha256, the digest of the
    comma-joined ascending conv_ids that end there.
    """
    prefixes = stored(_prefixes(turns, conversations), "prefixes")
    nodes = stored(_nodes(prefixes), "prefix-nodes")
    none = F.lit(None).cast("bigint")
    zero = F.lit(0).cast("bigint")
    own = nodes.select(*NODE, *PARENT, "conv_id", "depth", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved"))
    as_child = nodes.filter("depth > 0").select(
        F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo"), *[none.alias(c) for c in (*PARENT, "conv_id", "depth", "n_convs")],
        F.lit(1).cast("bigint").alias("n_children"), zero.alias("n_leaves"), zero.alias("saved"))
    sums = _subtree_sums(prefixes, nodes).select(
        *NODE, *[none.alias(c) for c in (*PARENT, "conv_id", "depth", "n_convs")], zero.alias("n_children"), "n_leaves", "saved")
    counted = own.unionByName(as_child).unionByName(sums).groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in (*PARENT, "conv_id", "depth", "n_convs")], *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    parents = nodes.select(F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"), F.col("conv_id").alias("parent_conv_id"))
    joined = counted.join(parents, PARENT, "left").join(_end_digests(prefixes), NODE, "left")
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return joined.select("conv_id", "depth", above, "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                         F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and number of first turns, from none to all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    if conversations is not None:
        nothing = conversations.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "size")])
        rows = rows.unionByName(nothing)
    rows = rows.filter("conv_id is not null").repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "digest")
    return ordered.drop("turn").mapInPandas(_chain, PREFIX_COLUMNS)


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chains the digests of each conversation's turns. Only one turn is held back, to know whether it is the last."""
    last = None  # conv_id, depth, node, parent, size

    def row(is_end: bool) -> tuple:
        ids = [int.from_bytes(x[i : i + 8], "big", signed=True) for x in last[2:4] for i in (0, 8)]
        return (*last[:2], *ids, last[4], is_end)

    for batch in batches:
        out = []
        for conv, digest, size in zip(batch["conv_id"].tolist(), batch["digest"], batch["size"].tolist()):
            if last is None or last[0] != conv:
                if last:
                    out.append(row(True))
                last = conv, 0, ROOT, ROOT, 0
            if digest is not None:
                out.append(row(False))
                last = conv, last[1] + 1, blake2b(last[2] + digest, digest_size=16).digest(), last[2], int(size)
        yield _frame(out, PREFIX_COLUMNS)
    if last:
        yield _frame([row(True)], PREFIX_COLUMNS)


def _frame(rows: list[tuple], columns: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])


def _nodes(prefixes: DataFrame) -> DataFrame:
    same = [F.max(c).alias(c) for c in (*PARENT, "depth", "size")]
    return prefixes.groupBy(*NODE).agg(*same, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_end").alias("n_ends"))


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved bytes below or at each node, one row per node and shard.

    A node's own leaf and bytes go with the conversation of the smallest id that holds it. Every conversation adds what it was
    given to all its nodes above, so that each node gets everything below it once.
    """
    given = nodes.select("conv_id", "depth", *NODE, *PARENT, (F.col("n_convs") == F.col("n_ends")).cast("bigint").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved")).filter("n_leaves > 0 or saved > 0")
    zero = F.lit(0).cast("bigint")
    rows = prefixes.select("conv_id", "depth", *NODE, *PARENT, zero.alias("n_leaves"), zero.alias("saved")).unionByName(given)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).mapInPandas(_sum_shards, SUM_COLUMNS)


def _sum_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums whole conversations batch by batch. One that is longer than a batch is summed in sections from its end; what a
    section adds up to is carried into the next."""
    held, carried = None, (0, 0)
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        conv, depth = rows["conv_id"].to_numpy(), rows["depth"].to_numpy()
        alone = conv[0] == conv[-1]
        ready = depth > depth[-1] if alone else conv != conv[-1]
        held = rows[~ready]
        if ready.any():
            sums = subtree_sums(rows[ready], carried)
            carried = tuple(sums.loc[sums["depth"].idxmin(), ["n_leaves", "saved"]]) if alone else (0, 0)
            yield sums.drop(columns="depth")
    if held is not None:
        yield subtree_sums(held, carried).drop(columns="depth")


def subtree_sums(rows: pd.DataFrame, carried: tuple[int, int] = (0, 0)) -> pd.DataFrame:
    """Per distinct node of ``rows`` the sums of n_leaves and saved over all rows below or at it. ``carried`` is added to the first
    row's node."""
    hi, lo, parent_hi, parent_lo = (rows[c].to_numpy().astype(np.uint64) for c in (*NODE, *PARENT))
    factor = np.uint64(1)
    while True:  # a second try is needed only if two nodes agree in 64 bits
        keys = hi + factor * lo
        index = PerfectHash(np.unique(keys))
        slots = index.slots(keys)
        of_slot = np.empty((2, len(index)), np.uint64)
        of_slot[:, slots] = hi, lo
        if (of_slot[0, slots] == hi).all() and (of_slot[1, slots] == lo).all():
            break
        factor += np.uint64(2)
    depth, parent = np.empty(len(index), np.int64), np.empty(len(index), np.int64)
    depth[slots] = rows["depth"]
    parent[slots] = np.where(rows["depth"] > 0, index.slots(parent_hi + factor * parent_lo), -1)
    sums = np.zeros((2, len(index)), np.int64)
    for total, column, more in zip(sums, ("n_leaves", "saved"), carried):
        np.add.at(total, slots, rows[column].to_numpy())
        total[slots[0]] += more
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in sums:
            np.add.at(total, parent[level], total[level])
    return pd.DataFrame({"hi": of_slot[0].astype(np.int64), "lo": of_slot[1].astype(np.int64), "n_leaves": sums[0], "saved": sums[1], "depth": depth})


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Digests of the conversations that end at each node. Ids are joined in pieces of a fixed range of ids, so any number of
    copies is hashed in bounded memory."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = prefixes.filter("is_end").groupBy(*NODE, piece.alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInPandas(_hash_ids, "hi long, lo long, ends_sha256 string")


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for batch in batches:
        out = []
        for hi, lo, ids in zip(batch["hi"].tolist(), batch["lo"].tolist(), batch["ids"]):
            if node == (hi, lo):
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (hi, lo), sha256(ids.encode())
        yield _frame(out, "hi, lo, ends_sha256")
    if node:
        yield _frame([(*node, digest.hexdigest())], "hi, lo, ends_sha256")
