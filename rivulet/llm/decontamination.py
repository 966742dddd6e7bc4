"""Finding benchmark passages in training documents by q-gram counts in diagonal bands.

Letters and digits count; case, punctuation and spacing don't. Each benchmark item is cut into overlapping regions.
If a region of n characters occurs in a document with at most e edits, the two share at least n + 1 - q - q*e
q-grams, all on diagonals (document position minus item position) at most e apart. So shared q-grams are counted per
region and band of diagonals, bands overlapping by half, and only bands that reach that number are aligned. The
alignment, an edit distance within the band, decides. No copied passage that holds a whole region within its edit
budget is missed; every passage of ``REGION + STRIDE`` characters holds one. Items too short for this are found where
all their words stand in a row, unchanged. Characters are UTF-8 bytes here, so a change to an accented letter can count
as two edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.shingle_join import batches
from rivulet.llm.words import buffers

Q = 12
REGION = 48
# Regions of an item begin at most so many characters apart.
STRIDE = 12
# One edit per so many characters of a region is allowed.
CHARACTERS_PER_EDIT = 20
# Shorter items are searched word for word, without edits.
SHORTEST_EDITED = 40
# Benchmark characters searched in one pass over the documents; a larger benchmark takes several passes.
PASS_CHARACTERS = 4_000_000
_TABLE_BITS = 24

_FOLD = np.zeros(256, dtype=np.uint8)
for _c in range(256):
    _FOLD[_c] = ord(chr(_c).lower()) if _c < 128 and chr(_c).isalnum() else _c if _c >= 128 else 0
# The same for letters of two bytes: Latin with accents, Greek, Cyrillic, Armenian. A letter keeps its length.
_FOLD_TWO = np.arange(0x800)
for _c in range(0x80, 0x800):
    _small = chr(_c).casefold()
    if len(_small) == 1 and 0x80 <= ord(_small) < 0x800:
        _FOLD_TWO[_c] = ord(_small)


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes with one space between words, the offset of each text, and where each byte stood before."""
    data, offsets = buffers(texts)
    folded = _FOLD[data]
    two = np.flatnonzero((folded[:-1] & 0xE0) == 0xC0)
    letter = _FOLD_TWO[(folded[two] & 0x1F).astype(np.int64) << 6 | folded[two + 1] & 0x3F]
    folded[two], folded[two + 1] = 0xC0 | letter >> 6, 0x80 | letter & 0x3F
    word = folded != 0
    keep = word.copy()
    keep[1:] |= word[:-1]
    # Every text ends in a space, so no q-gram without one spans two texts unnoticed.
    at = np.flatnonzero(keep)
    out = folded[at]
    out[out == 0] = 32
    return out, np.searchsorted(at, offsets), at


def _grams(data: np.ndarray) -> np.ndarray:
    """The hash of the q-gram at each position."""
    if len(data) < Q:
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    n = len(data) - Q + 1
    low = np.ndarray((n,), dtype="<u8", buffer=padded, strides=(1,))
    high = np.ndarray((n,), dtype="<u4", buffer=padded, offset=8, strides=(1,))
    return (low ^ (high.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)


class PassageIndex:
    """Regions of benchmark items and their q-grams, and short items as they are."""

    def __init__(self, ids: list, texts: pa.Array):
        data, first, _ = normalised(texts)
        self.ids, starts, lengths, owner = ids, [], [], []
        short: dict[int, dict[bytes, list[int]]] = {}
        for i in range(len(ids)):
            size = int(first[i + 1] - first[i])
            if size < SHORTEST_EDITED:
                words = data[first[i] : first[i + 1]].tobytes().strip(b" ")
                if words:
                    short.setdefault(len(words), {}).setdefault(words, []).append(i)
                continue
            pieces = max(1, -(-(size - REGION) // STRIDE) + 1)
            length = min(size, REGION)
            at = np.linspace(0, size - length, pieces).astype(int)
            starts += (first[i] + at).tolist()
            lengths += [length] * pieces
            owner += [i] * pieces
        self.short = short
        self.length = np.array(lengths, dtype=np.int64)
        self.owner = np.array(owner, dtype=np.int64)
        self.edits = np.maximum(1, self.length // CHARACTERS_PER_EDIT)
        self.needed = self.length + 1 - Q - Q * self.edits
        self.text = np.zeros((len(starts), REGION), dtype=np.uint8)
        region, place = [], []
        for r, (s, n) in enumerate(zip(starts, lengths, strict=True)):
            self.text[r, :n] = data[s : s + n]
            region.append(np.full(n - Q + 1, r))
            place.append(np.arange(n - Q + 1))
        grams = _grams(self.text.ravel()) if starts else np.zeros(0, dtype=np.uint64)
        region = np.concatenate(region) if region else np.zeros(0, dtype=np.int64)
        place = np.concatenate(place) if place else np.zeros(0, dtype=np.int64)
        grams = grams[region * REGION + place] if len(region) else grams
        order = np.argsort(grams, kind="stable")
        self.region, self.place = region[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.known[self.grams >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (text, region, start, edits) of every region found in the texts; start is a position in ``data``."""
        grams = _grams(data)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _TABLE_BITS)])
        if not len(at) or not len(self.grams):
            return np.zeros((0, 4), dtype=np.int64)
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        n = self.count[found]
        entry = np.repeat(self.first[found] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        region = self.region[entry]
        at = np.repeat(at, n)
        text = np.searchsorted(first, at, side="right") - 1
        diagonal = at - self.place[entry] + REGION
        width = self.edits[region] + 1
        band = diagonal // width
        # Each shared q-gram counts in two bands, so that any width-wide range of diagonals lies within one.
        bands = len(data) + 3 * REGION
        key = np.concatenate([region * bands + band, region * bands + band - 1])
        key, where, shared = np.unique(key, return_index=True, return_counts=True)
        text = text[where % len(text)]
        region, band = key // bands, key % bands
        enough = shared >= self.needed[region]
        text, region, band = text[enough], region[enough], band[enough]
        start = band * (self.edits[region] + 1) - REGION
        edits, begin = self.align(data, first[text], first[text + 1], region, start)
        good = edits <= self.edits[region]
        return np.stack([text[good], region[good], begin[good], edits[good]], axis=1)

    def search_short(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (text, item, start, stop) of every short item that stands in the texts as whole words."""
        found = [np.zeros((0, 4), dtype=np.int64)]
        if not self.short or not len(data):
            return found[0]
        border = np.append(data == 32, True)
        begins = ~border[:-1]
        begins[1:] &= data[:-1] == 32
        border[first] = True  # texts follow each other without a space
        starts = first[first < len(data)]
        begins[starts] = data[starts] != 32
        begins = np.flatnonzero(begins)
        for size, items in self.short.items():
            at = begins[begins + size <= len(data)]
            at = at[border[at + size]]
            wanted = np.frombuffer(b"".join(items), dtype=np.uint8).reshape(-1, size)
            for column in range(min(size, 4)):  # rules out most places before whole strings are compared
                known = np.zeros(256, dtype=bool)
                known[wanted[:, column]] = True
                at = at[known[data[at + column]]]
            if not len(at):
                continue
            here = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[at]).view(f"S{size}").ravel()
            keys = wanted.view(f"S{size}").ravel()
            order = np.argsort(keys)
            place = order[np.minimum(np.searchsorted(keys[order], here), len(keys) - 1)]
            text = np.searchsorted(first, at, side="right") - 1
            same = (keys[place] == here) & (at + size <= first[text + 1])
            at, place, text = at[same], place[same], text[same]
            owners = list(items.values())
            n = np.array([len(o) for o in owners])[place]
            owner = np.array([i for k in place for i in owners[k]], dtype=np.int64)
            at, text = np.repeat(at, n), np.repeat(text, n)
            found.append(np.stack([text, owner, at, at + size], axis=1))
        return np.concatenate(found)

    def align(self, data: np.ndarray, low: np.ndarray, high: np.ndarray, region: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least edit distance of each region to any stretch of its text within its band, and where the band
        begins. All candidates are aligned side by side, one region character at a time."""
        if not len(region):
            return region, start
        wide = 2 * (int(self.edits.max()) + 1) + 2 * int(self.edits.max())
        start = start - self.edits[region]
        column = np.arange(wide)
        cost = np.zeros((len(region), wide), dtype=np.int32)
        best = np.zeros(len(region), dtype=np.int32)
        for i in range(REGION):
            place = start[:, None] + column + i
            inside = (place >= low[:, None]) & (place < high[:, None])
            char = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
            step = cost + (char != self.text[region, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - column, axis=1) + column
            ends = self.length[region] == i + 1
            best[ends] = cost[ends].min(axis=1)
        return best, np.maximum(start + self.edits[region], low)


def _scan(index: PassageIndex):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            data, first, origin = normalised(batch["text"])
            hits = index.search(data, first)
            raw, offsets = buffers(batch["text"])
            found: dict[tuple[int, int], list[int]] = {}
            for text, region, begin, edits in hits.tolist():
                end = min(begin + int(index.length[region]), int(first[text + 1])) - 1
                span = found.setdefault((text, int(index.owner[region])), [begin, end, edits])
                span[0], span[1], span[2] = min(span[0], begin), max(span[1], end), min(span[2], edits)
            for text, item, begin, end in index.search_short(data, first).tolist():
                span = found.setdefault((text, item), [begin, end - 1, 0])
                span[0], span[1] = min(span[0], begin), max(span[1], end - 1)
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]) if found else None
            place = lambda text, at: int(characters[origin[at]] - characters[offsets[text]])
            out = [(t, index.ids[i], place(t, s), place(t, e) + 1, d) for (t, i), (s, e, d) in sorted(found.items())]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(columns[0], pa.int64())),
                    **{n: pa.array(c, pa.int64()) for n, c in zip(("item_id", "start", "end", "edits"), columns[1:], strict=True)},
                }
            )

    return run


def _indices(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark in blocks of bounded size, one after the other."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // PASS_CHARACTERS) or 1
    for number in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id").collect()
        yield PassageIndex([r["item_id"] for r in block], pa.array([r["text"] for r in block], pa.string()))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents holding a passage of a benchmark item: (doc_id, item_id, start, end, edits).

    One row per document row and item. ``start`` and ``end`` are code points of the text, from the first region found
    to the last, exact to within the edit budget; ``edits`` is the least over these regions. Items under
    ``SHORTEST_EDITED`` characters are found as whole words without edits, even single words. Null and empty texts have
    no leaks. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
    return reduce(DataFrame.union, [texts.mapInArrow(_scan(index), kind) for index in _indices(benchmark)])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of a benchmark item. Null and empty texts stay."""

    def clean(index: PassageIndex):
        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches(rows):
                data, first, _ = normalised(batch["text"])
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[index.search(data, first)[:, 0]] = False
                kept[index.search_short(data, first)[:, 0]] = False
                yield batch.filter(pa.array(kept))

        return run

    for index in _indices(benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the stored documents."""
    return find_leaks(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
