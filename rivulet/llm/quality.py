"""A quality classifier: a generalised additive model with pairwise interactions.

A text is described by a dozen measures of its form. Each measure is cut into bins, and each bin of a measure, or of a
pair of measures, has a value; a text's score is the logistic of their sum. The values are learnt by cyclic boosting:
shallow trees on one measure at a time, over and over in small steps, then on the pairs that explain most of what is
left. So the whole model is a few lookup tables that can be read and drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.shingle_join import batches
from rivulet.llm.words import buffers, shingles, split_words

MEASURES = ("length", "word_length", "long_words", "upper", "digits", "marks", "symbols", "pipes", "exclamations", "line_length", "fresh_words", "fresh_shingles")
THRESHOLD = 0.3
# At most so many labelled rows are used for training, chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
PAIR_ROUNDS = 60
STEP = 0.1
LEAVES = 3
LEAST_ROWS = 10


def measures(texts: pa.Array) -> np.ndarray:
    """The measures of every text, one row each; an empty text has zeros."""
    data, offsets = buffers(texts)
    size = np.diff(offsets)

    def count(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def which(chars: str) -> np.ndarray:
        kind = np.zeros(256, dtype=bool)
        kind[list(chars.encode())] = True
        return kind

    words = split_words(texts)
    n = np.diff(words.first)
    length = words.end - words.start
    many = np.concatenate([[0], np.cumsum(length > 20)])
    total = np.concatenate([[0], np.cumsum(length)])
    inside = lambda sums: (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(n, 1)
    fresh = [np.diff(shingles(words, k)[1]) / np.maximum(np.where(n >= k, n - k + 1, 1), 1) for k in (1, 3)]
    share = lambda chars: count(which(chars)) / np.maximum(size, 1)
    columns = [np.log1p(size), inside(total), inside(many), share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share("0123456789"), share(".,;:?'\"()-"), share("#$%&*+<=>@^_`{}~\\[]/"), share("|"), share("!"),
               size / (count(which("\n")) + 1), *fresh]
    return np.stack(columns, axis=1).astype(np.float32)


class Model(NamedTuple):
    """Bin borders per measure, values per bin, and values per bin pair."""

    start: float
    borders: list[np.ndarray]
    values: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_values: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for m, border in enumerate(self.borders):
            total += self.values[m][np.searchsorted(border, rows[:, m])]
        for (a, b), value in zip(self.pairs, self.pair_values, strict=True):
            total += value[np.searchsorted(self.coarse[a], rows[:, a]), np.searchsorted(self.coarse[b], rows[:, b])]
        return 1 / (1 + np.exp(-total))


def _borders(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)


def _leaves(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A tree of up to ``LEAVES`` leaves on binned sums: splits where the gain is largest, one Newton step per leaf."""
    cuts = [0, len(gradient)]
    g, h, n = (np.concatenate([[0], np.cumsum(x)]) for x in (gradient, weight, rows))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    for _ in range(LEAVES - 1):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = np.arange(a + 1, b)
            at = at[(n[at] - n[a] >= LEAST_ROWS) & (n[b] - n[at] >= LEAST_ROWS)]
            if len(at):
                won = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (float(won.max()), int(at[won.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return out


def _halves(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best division of a grid of bin pairs into four by one cut each way, and what it gains."""
    corner = lambda x: np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
    g, h = corner(gradient), corner(weight)
    best, out = 0.0, np.zeros_like(gradient)
    for i in range(1, gradient.shape[0]):
        for j in range(1, gradient.shape[1]):
            rows, columns = ((0, i), (i, gradient.shape[0])), ((0, j), (j, gradient.shape[1]))
            parts = [(a, b, g[a[1], b[1]] - g[a[0], b[1]] - g[a[1], b[0]] + g[a[0], b[0]], h[a[1], b[1]] - h[a[0], b[1]] - h[a[1], b[0]] + h[a[0], b[0]]) for a in rows for b in columns]
            gain = sum(x * x / (y + 1) for _, _, x, y in parts)
            if gain > best:
                best = gain
                out = np.zeros_like(gradient)
                for a, b, x, y in parts:
                    out[a[0] : a[1], b[0] : b[1]] = x / (y + 1)
    return out, best


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Learns the tables from measures and 0/1 labels. Without rows, every text scores one half."""
    n = rows.shape[1]
    borders, coarse = [[_borders(rows[:, m], bins) for m in range(n)] for bins in (BINS, PAIR_BINS)]
    binned = [np.searchsorted(borders[m], rows[:, m]) for m in range(n)]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    total, values = np.full(len(rows), start), np.zeros((n, BINS))
    held = [np.bincount(b, minlength=BINS) for b in binned]
    for _ in range(ROUNDS if len(rows) else 0):
        for m in range(n):
            p = 1 / (1 + np.exp(-total))
            step = STEP * _leaves(np.bincount(binned[m], labels - p, BINS), np.bincount(binned[m], p * (1 - p), BINS), held[m])
            values[m] += step
            total += step[binned[m]]
    grids = {(a, b): np.searchsorted(coarse[a], rows[:, a]) * PAIR_BINS + np.searchsorted(coarse[b], rows[:, b]) for a in range(n) for b in range(a)}
    grid = lambda at, x: np.bincount(at, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    p = 1 / (1 + np.exp(-total))
    gains = {k: _halves(grid(at, labels - p), grid(at, p * (1 - p)))[1] for k, at in grids.items()} if len(rows) else {}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    pair_values = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            p = 1 / (1 + np.exp(-total))
            step = STEP * _halves(grid(grids[pair], labels - p), grid(grids[pair], p * (1 - p)))[0]
            pair_values[k] += step
            total += step.ravel()[grids[pair]]
    return Model(start, borders, values, coarse, pairs, pair_values)


def held_out(doc_id: Column | str) -> Column:
    """The fifth of all ids whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fits the model on at most ``rows`` labelled documents outside the held-out fifth."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            yield pa.record_batch({"quality": batch["quality"], "measures": pa.array([x.tobytes() for x in measures(batch["text"])], pa.binary())})

    known = labels.filter("quality is not null and doc_id is not null").filter(~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id")
    sample = texts.select("quality", "text").mapInArrow(run, "quality double, measures binary").orderBy(F.xxhash64("measures"), "quality").limit(rows).collect()
    found = np.frombuffer(b"".join(r["measures"] for r in sample), dtype=np.float32).reshape(-1, len(MEASURES))
    return fit(found, np.array([r["quality"] for r in sample], dtype=float))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Scores every row of ``docs``: (doc_id, held_out, score, predicted).

    ``predicted`` is 1 from a score of ``THRESHOLD``. Null texts count as empty and are scored like any other. Repeated
    rows score alike. ``held_out`` marks the ids whose labels training never reads; a null doc_id is not held out.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.score(measures(batch["text"])))})

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``THRESHOLD``."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            yield batch.filter(pa.array(model.score(measures(batch["text"])) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every stored document."""
    docs = tables.read(spark, data_dir, "documents")
    return score_quality(docs, train(docs, tables.read(spark, data_dir, "labels")))
