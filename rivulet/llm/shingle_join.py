"""Near-duplicate documents: an exact Jaccard join on word shingles, answered as connected groups.

Shingle sets are hashed into groups and indexed by their group counts. The search runs in four steps:

1. Documents with equal sets are one node from here on, however many there are.
2. Two sets similar enough differ in at most k members, and so in at most k groups. If each lists its k + 1 first groups
   in one common order, they list one with the same members in both. Sets meet in a block for each group they both list. No
   link can be missed, and only sets that are really alike in some group ever meet.
3. In each block the count-vector tree leaves out the pairs whose summed coordinate minima rule out enough
   overlap. What remains is kept as a spanning forest, never as all pairs.
4. The whole sets of each remaining group are compared exactly, again found over the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.components import connected_components, stored
from rivulet.llm.count_tree import GROUPS, CountTree, needed_overlap
from rivulet.llm.words import mix, shingles, split_words

BATCH_BYTES = 4_000_000
# Size of the chunks that a large group is cut into, in shingles (eight bytes each); a task compares two of them.
CHUNK_SHINGLES = 4_000_000
# Sets with so many members together are compared with one in a single step, or a single larger set.
COMPARED_AT_ONCE = 500_000
# Size of the chunks that a large block is cut into, in sets; a task searches two of them at a time.
CHUNK_SETS = 20_000

SETS = "doc_id bigint, n_shingles bigint, set_hash bigint, counts binary"


def batches(rows: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds a few megabytes of text, or a single longer text."""
    for batch in rows:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            spent = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, spent + BATCH_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _levels(percent: int, largest: int) -> np.ndarray:
    """Rising set sizes. Two sets meet at the level that holds the size of the smaller one."""
    least = max(1, -(-percent // max(1, 100 - percent)))  # smaller sets are similar to equal ones only
    out = [least]
    while out[-1] <= largest:
        out.append(max(out[-1] + 1, out[-1] * 8 // 5))
    return np.array(out, dtype=np.int64)


def group_keys(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Block keys of every set and the first of each set: equal keys mean equal contents of one group.

    At each level all sets are dealt into the same number of groups. Sets that differ in d members hold the same in all but
    d groups, so if each lists its groups in one common order, they share one of the first d + 1. Fullest groups come first,
    since unrelated texts hardly ever hold the same members there.
    """
    sizes = np.diff(first)
    levels = _levels(percent, int(sizes.max(initial=0)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    scrambled = mix(values)
    keys, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for level, (low, high) in enumerate(zip(levels[:-1], levels[1:], strict=True)):
        members = np.flatnonzero((sizes >= low) & (-(-sizes * percent // 100) < high))
        if not len(members):
            continue
        # The largest partner of a set that is the smaller one itself, or else the largest set of this level.
        partner = np.where(sizes[members] < high, sizes[members] * 100 // percent, high - 1)
        listed = (sizes[members] + partner) * (100 - percent) // (100 + percent) + 1
        groups = 1 + int(high * (100 - percent) * 8 // (percent * 5))
        rank = np.full(len(sizes), -1, dtype=np.int64)
        rank[members] = np.arange(len(members))
        inside = rank[owner] >= 0
        cell = rank[owner[inside]] * groups + ((values[inside] >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        load = np.bincount(cell, minlength=len(members) * groups)
        filled = np.flatnonzero(load)
        content = np.zeros(len(load), dtype=np.uint64)
        content[filled] = np.add.reduceat(scrambled[inside][order], (np.cumsum(load) - load)[filled])
        place = np.uint64(level << 32) + np.tile(np.arange(groups, dtype=np.uint64), len(members))
        key = mix(content + mix(place))
        whose = np.repeat(np.arange(len(members)), groups)
        order = np.lexsort((key, -load, whose))
        order = order[np.tile(np.arange(groups), len(members)) < listed[whose]]
        keys.append(key[order])
        owners.append(members[whose[order]])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(sizes) + 1))


def set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit hash per whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def count_points(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The group counts of every set, one row each."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    cell = owner * GROUPS + (values & np.uint64(GROUPS - 1)).astype(np.int64)
    return np.bincount(cell, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)


def _describe(words: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            values, first = shingles(split_words(batch["text"]), words)
            points = count_points(values, first)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(np.diff(first), pa.int64()),
                    "set_hash": pa.array(set_hashes(values, first)),
                    "counts": pa.array([p.tobytes() for p in points], pa.binary()),
                }
            )

    return run


def _block_keys(words: int, percent: int):
    """The block keys of every set. They take more room than all else about a set, so they are not kept but made when
    they are dealt out."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            values, first = shingles(split_words(batch["text"]), words)
            keys, key_first = group_keys(values, first, percent)
            keys = pa.ListArray.from_arrays(pa.array(key_first, pa.int32()), pa.array(keys.view(np.int64)))
            yield pa.record_batch({"set_hash": pa.array(set_hashes(values, first)), "keys": keys}).filter(pa.array(np.diff(first) > 0))

    return run


def _runs(rows: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Joins sorted batches so that every table yielded holds whole runs of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in rows:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            if held and held[-1][key][-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _search_blocks(percent: int):
    """Per block: (node, other) rows that connect all nodes within reach of each other by their counts."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(rows, "key"):
            keys, nodes = table["key"].to_numpy(), table["set_hash"].to_numpy()
            points = np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.int32).reshape(-1, GROUPS)
            start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            size = np.diff(np.append(start, len(keys)))
            two = start[size == 2]
            a, b = points[two], points[two + 1]
            near = np.minimum(a, b).sum(axis=1) >= needed_overlap(a.sum(axis=1), b.sum(axis=1), percent)
            left, right = [nodes[two][near]], [nodes[two + 1][near]]
            for at, n in zip(start[size > 2], size[size > 2], strict=True):
                label = CountTree(points[at : at + n], percent).groups()
                joined = np.flatnonzero(label != np.arange(n))
                left.append(nodes[at + joined])
                right.append(nodes[at + label[joined]])
            yield pa.record_batch({"node": pa.array(np.concatenate(left)), "other": pa.array(np.concatenate(right))})

    return run


def linked_sets(sets: list[np.ndarray], points: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], int]:
    """Pairs of similar sets that connect all similar ones (a spanning forest), and the number of comparisons.

    Candidates come from the tree, likeliest first. Two sets already connected need no comparison.
    """
    tree = CountTree(points, percent)
    links, compared = [], 0
    roots = np.arange(len(sets))
    first = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    known, members = np.unique(np.concatenate(sets), return_inverse=True) if len(sets) else (np.zeros(0), np.zeros(0))
    members = members.astype(np.int32)
    held = np.zeros(len(known), dtype=bool)
    for i in range(len(sets)):
        found, bound = tree.near(points[i])
        found, bound = found[found < i], bound[found < i]
        found = found[np.argsort(-bound, kind="stable")]
        held[members[first[i] : first[i + 1]]] = True
        at, many = 0, 1  # one candidate first, since it often settles all others, then more and more at once
        while at < len(found):
            some = found[at : at + many]
            some = some[: max(1, int(np.searchsorted(np.cumsum(first[some + 1] - first[some]), COMPARED_AT_ONCE, side="right")))]
            at, many = at + len(some), many * 8
            some = some[roots[some] != roots[i]]
            if not len(some):
                continue
            compared += len(some)
            size = first[some + 1] - first[some]
            start = np.cumsum(size) - size
            place = np.repeat(first[some] - start, size) + np.arange(size.sum())
            common = np.add.reduceat(held[members[place]], start, dtype=np.int64)
            for j in some[common >= needed_overlap(len(sets[i]), size, percent)]:
                if roots[i] != roots[j]:
                    links.append((i, int(j)))
                    roots[roots == roots[i]] = roots[j]
        held[members[first[i] : first[i + 1]]] = False
    return links, compared


def _verify(words: int, percent: int):
    """Compares the whole sets of one tile of one group and returns links that connect the similar ones."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(rows, "tile"):
            tiles = table["tile"].to_numpy()
            start = np.append(np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]])), len(tiles))
            left, right = [], []
            for at, end in zip(start[:-1], start[1:], strict=True):
                part = table.slice(at, end - at).combine_chunks()
                sets, points, nodes = [], [], []
                for batch in part.to_batches(max_chunksize=256):
                    values, first = shingles(split_words(batch["text"]), words)
                    own = set_hashes(values, first) == batch["set_hash"].to_numpy()
                    points.append(count_points(values, first)[own])
                    nodes.append(batch["set_hash"].to_numpy()[own])
                    sets += [values[first[i] : first[i + 1]] for i in np.flatnonzero(own)]
                nodes = np.concatenate(nodes)
                for i, j in linked_sets(sets, np.concatenate(points), percent)[0]:
                    left.append(nodes[i])
                    right.append(nodes[j])
            yield pa.record_batch({"node": pa.array(left, pa.int64()), "other": pa.array(right, pa.int64())})

    return run


def in_tiles(sets: DataFrame, group: str) -> DataFrame:
    """Cuts each group into its number of ``chunks`` by set_hash. Every two chunks meet in one ``tile``, so that no task holds
    a whole large group and any two sets of a group still meet."""
    chunk = F.pmod(F.xxhash64("set_hash"), F.col("chunks"))
    others = F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1), F.col("chunk"))
    met = sets.withColumn("chunk", chunk).withColumn("other", F.explode(F.when(F.col("chunks") > 1, others).otherwise(F.array(F.col("chunk")))))
    return met.withColumn("tile", F.xxhash64(group, F.least("chunk", "other"), F.greatest("chunk", "other")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by similar shingle sets: (doc_id, n_shingles, component_id), one row per input row.

    Two documents link when 100 * |A and B| >= percent * |A or B| over their distinct ``words``-word shingles; the
    component is the least doc_id reachable over links. A shorter text is one shingle; an empty or null text has
    none, links with nothing and is its own component. Repeated rows stay repeated. Rows without a doc_id are
    returned with a null component_id and link with nothing. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_describe(words), SETS), "shingle-sets")
    rows = sets.select("doc_id", "n_shingles", "set_hash")
    named = sets.filter("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n"))
    keyed = texts.filter("doc_id is not null").mapInArrow(_block_keys(words, percent), "set_hash bigint, keys array<bigint>")
    keyed = keyed.groupBy("set_hash").agg(F.first("keys").alias("keys")).select("set_hash", F.explode("keys").alias("key"))
    # Sets that are much alike meet in many blocks. Blocks with the same members are one from here on.
    block = Window.partitionBy("key")
    met = keyed.withColumns({"met": F.count(F.lit(1)).over(block), "members": F.bit_xor(F.xxhash64("set_hash")).over(block)}).filter("met > 1")
    met = met.select(F.xxhash64("members", "met").alias("key"), "set_hash", F.ceil(F.col("met") / CHUNK_SETS).alias("chunks")).distinct()
    met = in_tiles(met, "key").select(F.col("tile").alias("key"), "set_hash")
    points = named.groupBy("set_hash").agg(F.first("counts").alias("counts"))
    blocks = met.join(points, "set_hash").repartition("key").sortWithinPartitions("key")
    near = connected_components(blocks.mapInArrow(_search_blocks(percent), "node bigint, other bigint"), "node", "other")
    member = near.withColumnRenamed("node", "set_hash").join(first, "set_hash")
    chunks = member.groupBy("component").agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).alias("chunks"))
    member = in_tiles(member.join(chunks, "component"), "component").select("set_hash", F.col("first_id").alias("doc_id"), "tile")
    whole = texts.join(member, "doc_id").repartition("tile").sortWithinPartitions("tile")
    links = whole.select("tile", "set_hash", "text").mapInArrow(_verify(words, percent), "node bigint, other bigint")
    groups = connected_components(links, "node", "other").withColumnRenamed("node", "set_hash")
    least = groups.join(first, "set_hash").groupBy("component").agg(F.min("first_id").alias("least"))
    ids = first.join(groups, "set_hash", "left").join(least, "component", "left")
    ids = ids.select("set_hash", F.coalesce("least", "first_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(ids, "set_hash", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sharing at least 90 % of their three-word shingles, as connected groups."""
    return near_duplicate_groups(tables.read(spark, data_dir, "documents"), words=3, percent=90)
