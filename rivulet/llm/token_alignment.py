"""Token alignment between two tokenizers over a whole corpus.

A first pass aligns every document and counts, for each pair of an A and a B token, in how many documents the two are linked. The
pairs are dealt into shards by A id. In each shard minimal perfect hashes give the distinct pairs their places in dense count
vectors, which are summed in a tree. A second pass aligns the documents again and looks up the counts. Documents go in blocks of
even size, and a block only gets the counts of its own pairs, so nothing is sent to all workers but the tokenizers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.components import stored
from rivulet.llm.perfect_hash import PerfectHash
from rivulet.llm.word_alignment import AlignedWords, TokenizerPair, read_pair, spread

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES = 16 << 20
PART_CHARACTERS = 2 << 20  # read at a time, which bounds the words held as Python strings
SHARDS = 256  # at most 1/256 of all possible pairs each, whatever the corpus
FAN = 16
TABLE = "shard int, block long, keys binary, counts binary"
FOUND = f"{TABLE}, best binary"
_words: dict[int, AlignedWords] = {}


def _aligned_words(pair: TokenizerPair) -> AlignedWords:
    """The words this worker process has met."""
    key = hash(pair)
    if key not in _words:
        _words.clear()
        _words[key] = AlignedWords(pair)
    return _words[key]


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, digests: bool = False) -> DataFrame:
    """Aligns the tokens of every text by two tokenizers: a byte-level BPE file (A) and a sentencepiece model (B).

    A reads the text after a space, as B does by itself. Byte offsets where tokens of both end cut a text into groups; all A and B
    tokens of a group are linked. Returns per row of ``docs``: doc_id; n_a and n_b, the numbers of tokens; n_groups; n_links; n_best,
    the links whose pair of ids is found linked in as many documents as any pair of that A id; count_sum, the sum over all links of
    the number of documents in which their pair is linked; and ``groups``, the ids written as ``a1,a2|b1;a3|b2,b3``, or their SHA-256
    as ``groups_sha256`` with ``digests``. Texts that are null or empty or that either tokenizer does not give back byte by byte have
    no tokens. Each row counts as a document, repeated ones too; other columns are not read.
    """
    spark = docs.sparkSession
    pair = spark.sparkContext.broadcast(read_pair(tokenizer_a, tokenizer_b))  # a few MB, whatever the input
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _aligned_words(pair.value)
        block, keys, counts = None, [], []
        for batch in batches:
            for b, texts in batch.groupby("block", sort=False)["text"]:
                if b != block and keys:
                    yield _sharded(block, *_summed(keys, counts))
                    keys, counts = [], []
                block = b
                for part in _in_parts(texts):
                    found = _pairs_of_documents(words, texts.iloc[part].tolist())
                    keys.append(found[0])
                    counts.append(found[1])
                    if len(keys) == FAN:
                        keys, counts = ([x] for x in _summed(keys, counts))
        if keys:
            yield _sharded(block, *_summed(keys, counts))

    in_blocks = rows.select("block", "text").repartition("block").sortWithinPartitions("block")
    counted = stored(in_blocks.mapInPandas(count_pairs, TABLE), "linked-pairs")
    found = _look_up(counted, _tree_sum(counted, blocks), blocks)
    none = [F.lit(None).cast("binary").alias(c) for c in ("keys", "counts", "best")]
    texts_too = found.select("block", F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), F.lit(None).cast("string").alias("text"), "keys", "counts", "best")
    both = rows.select("block", "doc_id", "text", *none).unionByName(texts_too).repartition("block").sortWithinPartitions("block", F.col("keys").isNull())

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _aligned_words(pair.value)
        block, parts, known = None, [], None
        for batch in batches:
            for b, group in batch.groupby("block", sort=False):
                if b != block:
                    block, parts, known = b, [], None
                is_text = group["keys"].isna()
                parts += group.loc[~is_text, ["keys", "counts", "best"]].itertuples(index=False)
                if is_text.any():
                    known = known or _known_pairs(parts)
                    docs = group.loc[is_text, ["doc_id", "text"]]
                    for part in _in_parts(docs["text"]):
                        yield _aligned_documents(words, docs.iloc[part], *known, digests)

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return both.mapInPandas(align, f"doc_id {doc_id}, {numbers}, {'groups_sha256' if digests else 'groups'} string")


def _in_parts(texts: pd.Series) -> Iterator[slice]:
    """Cuts a row of texts into slices of PART_CHARACTERS characters, or a single text where that is longer."""
    start = size = 0
    for i, length in enumerate(texts.str.len().tolist()):
        if size and size + length > PART_CHARACTERS:
            yield slice(start, i)
            start, size = i, 0
        size += length
    yield slice(start, len(texts))


def _pairs_of_documents(words: AlignedWords, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs linked in ``texts`` and the number of texts that link each."""
    found, starts, whole = words.read(texts)
    lengths = np.diff(np.append(starts, len(found)))
    seen = np.unique((np.repeat(np.arange(len(texts)), lengths) << 32 | found)[np.repeat(whole, lengths)])
    word = seen & 0xFFFFFFFF
    places = spread(words.first[word], words.n_pairs[word])
    pairs, number = np.unique(words.pairs[places], return_inverse=True)
    once = np.unique(np.repeat(seen >> 32, words.n_pairs[word]) << 32 | number)
    return pairs, np.bincount(once & 0xFFFFFFFF, minlength=len(pairs))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Adds up count vectors over different keys in one dense vector over all distinct keys, indexed by a minimal perfect hash."""
    all_keys = np.concatenate(keys)
    index = PerfectHash(np.unique(all_keys))
    total = np.zeros(len(index), np.int64)
    np.add.at(total, index.slots(all_keys), np.concatenate(counts))
    return index.keys.astype(np.int64), total


def _sharded(block: int, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    shard = (keys >> 32) % SHARDS
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    rows = [(int(shard[part[0]]), block, keys[part].tobytes(), counts[part].tobytes()) for part in np.split(order, cuts) if len(part)]
    return pd.DataFrame(rows, columns=["shard", "block", "keys", "counts"])


def _longs(column) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int64) for x in column]


def _tree_sum(counted: DataFrame, blocks: int) -> DataFrame:
    """One table per shard: the tables of up to FAN blocks are summed at a time, level by level."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        keys, total = _summed(_longs(group["keys"]), _longs(group["counts"]))
        return pd.DataFrame([(group["shard"].iloc[0], group["block"].iloc[0], keys.tobytes(), total.tobytes())], columns=["shard", "block", "keys", "counts"])

    level = counted
    while True:
        level = level.withColumn("block", F.floor(F.col("block") / FAN)).groupBy("shard", "block").applyInPandas(add, TABLE)
        blocks = -(-blocks // FAN)
        if blocks == 1:
            return level


def _look_up(counted: DataFrame, total: DataFrame, blocks: int) -> DataFrame:
    """Gives each block the corpus-wide counts of its pairs. A shard's table is repeated once for every FAN blocks."""

    def find(wanted: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _longs(table["keys"])[0], _longs(table["counts"])[0]
        index = PerfectHash(keys)
        by_slot = np.empty(len(keys), np.int64)
        by_slot[index.slots(keys)] = counts
        a, number = np.unique(index.keys.astype(np.int64) >> 32, return_inverse=True)
        most = np.zeros(len(a), np.int64)
        np.maximum.at(most, number, by_slot)
        best = by_slot == most[number]
        slots = [index.slots(k) for k in _longs(wanted["keys"])]
        return wanted.assign(counts=[by_slot[s].tobytes() for s in slots], best=[best[s].tobytes() for s in slots])[["shard", "block", "keys", "counts", "best"]]

    part = F.floor(F.col("block") / FAN).alias("part")
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit((blocks - 1) // FAN).cast("bigint"))).alias("part")
    wanted = counted.select("*", part).groupBy("shard", "part")
    return wanted.cogroup(total.select("shard", "keys", "counts", parts).groupBy("shard", "part")).applyInPandas(find, FOUND)


def _known_pairs(parts: list) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate([np.empty(0, np.int64), *_longs(column)]) for column in ([p.keys for p in parts], [p.counts for p in parts]))
    index = PerfectHash(keys)
    slots = index.slots(keys)
    by_slot, best = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    by_slot[slots] = counts
    best[slots] = np.frombuffer(b"".join(p.best for p in parts), bool)
    return index, by_slot, best


def _aligned_documents(words: AlignedWords, docs: pd.DataFrame, index: PerfectHash, counts: np.ndarray, best: np.ndarray, digests: bool) -> pd.DataFrame:
    found, starts, whole = words.read(docs["text"].tolist())
    used = np.unique(found[np.repeat(whole, np.diff(np.append(starts, len(found))))])
    pairs = spread(words.first[used], words.n_pairs[used])
    slots = index.slots(words.pairs[pairs])
    sums = np.zeros((2, len(words.whole)), np.int64)
    for total, values in zip(sums, (best, counts)):
        np.add.at(total, np.repeat(used, words.n_pairs[used]), values[slots] * words.times[pairs])
    per_word = {"n_a": words.n_a, "n_b": words.n_b, "n_groups": words.n_groups, "n_links": words.n_links, "n_best": sums[0], "count_sum": sums[1]}
    out = docs[["doc_id"]].assign(**{c: np.where(whole, np.add.reduceat(v[found], starts), 0) for c, v in per_word.items()})
    bounds = zip(starts.tolist(), np.append(starts[1:], len(found)).tolist(), whole)
    texts = [";".join(map(words.groups.__getitem__, found[i:j].tolist())) if w else "" for i, j, w in bounds]
    if digests:
        return out.assign(groups_sha256=[sha256(t.encode()).hexdigest() if t else "" for t in texts])
    return out.assign(groups=texts)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The stored documents aligned between two tokenizers, whose files are looked for in TOKENIZER_DIR unless a folder is given."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = tables.read(spark, data_dir, "documents")
    return align_tokens(docs, os.path.join(folder, TOKENIZER_A), os.path.join(folder, TOKENIZER_B), digests=True)
