"""Toxicity scores from a bidirectional gated recurrent network with attention, trained in numpy.

Words enter as evidence: how much more often labelled toxic texts than others hold the word itself (the word input) and
words that begin alike, with 3 to 6 letters (the character inputs, which carry over to inflected and compound forms). A
network reads a window of words in both directions, attention picks the telling places, and a logistic unit judges.
Every text is covered by overlapping windows to its end, and scores as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.decontamination import normalised
from rivulet.llm.shingle_join import batches
from rivulet.llm.words import mix, split_words

THRESHOLD = 0.7
# At most so many labelled rows are used for training, chosen by a hash of their id, and so many telling words.
TRAINING_ROWS = 16_000
TELLING_WORDS = 50_000
WINDOW, STRIDE = 24, 16
BEGINNINGS = (3, 4, 5, 6)
INPUTS = 1 + len(BEGINNINGS)
HIDDEN = 8
STEPS, BATCH, RATE = 400, 128, 0.02
NETWORKS = 3
_BITS = 20


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and its beginnings (words x ``INPUTS``), and the first word of each text."""
    data, first, _ = normalised(texts)
    plain = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(data))
    words = split_words(plain)
    padded = np.concatenate([words.data, np.zeros(8, dtype=np.uint8)])
    head = np.ndarray((max(len(padded) - 7, 0),), dtype="<u8", buffer=padded, strides=(1,))[words.start]
    size = words.end - words.start
    out = [words.hashes]
    for n in BEGINNINGS:
        out.append(mix((head << (np.uint64(64) - np.uint64(8) * np.minimum(size, n).astype(np.uint64))) + np.uint64(n)))
    return np.stack(out, axis=1), words.first


class Evidence:
    """Telling words and beginnings with the numbers of toxic and other training texts that hold them."""

    def __init__(self, keys: np.ndarray, toxic: np.ndarray, other: np.ndarray, totals: tuple[float, float]):
        order = np.argsort(keys)
        self.keys, self.toxic, self.other, self.totals = keys[order], toxic[order], other[order], totals
        self.known = np.zeros(1 << _BITS, dtype=bool)
        self.known[self.keys >> np.uint64(64 - _BITS)] = True

    def of(self, hashes: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
        """Log odds per input, 0 where nothing is known. In training, ``label`` (per word) takes the text's own count
        out, so a text never vouches for itself."""
        out = np.zeros(hashes.shape, dtype=np.float32)
        at = np.nonzero(self.known[hashes >> np.uint64(64 - _BITS)])
        if not len(self.keys) or not len(at[0]):
            return out
        found = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[found] == hashes[at]
        at, found = (at[0][same], at[1][same]), found[same]
        own = label[at[0]] if label is not None else np.zeros(len(found))
        a = np.maximum(self.toxic[found] - own, 0)
        b = np.maximum(self.other[found] - (1 - own if label is not None else 0), 0)
        odds = np.log((a + 0.5) / (self.totals[0] + 1)) - np.log((b + 0.5) / (self.totals[1] + 1))
        out[at] = np.clip(odds * (a + b) / (a + b + 2), -3, 6) / 3
        return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first word of every window; the windows of a text overlap and reach its end."""
    n = np.diff(first)
    many = np.maximum(-(-(n - WINDOW) // STRIDE) + 1, 1)
    text = np.repeat(np.arange(len(n)), many)
    number = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    return text, first[text] + np.maximum(np.minimum(number * STRIDE, n[text] - WINDOW), 0)


def window_inputs(values: np.ndarray, first: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Inputs of windows (windows x ``WINDOW`` x ``INPUTS``); a short text is filled up with unknown words."""
    at = start[:, None] + np.arange(WINDOW)
    inside = at < first[text + 1][:, None]
    padded = np.concatenate([values, np.zeros((1, INPUTS), dtype=np.float32)])
    return padded[np.where(inside, at, len(values))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gated recurrent units in both directions, attention over all places, one logistic output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights |= {f"{side} input": draw(INPUTS, 3 * HIDDEN), f"{side} state": draw(HIDDEN, 3 * HIDDEN), f"{side} bias": np.zeros(3 * HIDDEN, dtype=np.float32)}
        self.weights |= {"attention": draw(2 * HIDDEN), "output": draw(2 * HIDDEN), "bias": np.zeros(1, dtype=np.float32)}

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each place, and what the way back needs."""
        w, u, b = (self.weights[f"{side} {k}"] for k in ("input", "state", "bias"))
        fed = x @ w + b
        h = np.zeros((len(x), HIDDEN), dtype=np.float32)
        states, kept = np.zeros((len(x), WINDOW, HIDDEN), dtype=np.float32), []
        for t in range(WINDOW) if side == "forward" else reversed(range(WINDOW)):
            carried = h @ u
            gates = _sigmoid(fed[:, t, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(fed[:, t, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
            kept.append((t, h, carried[:, 2 * HIDDEN :], update, reset, fresh))
            h = update * h + (1 - update) * fresh
            states[:, t] = h
        return states, kept

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heed = states @ self.weights["attention"]
        heed = np.exp(heed - heed.max(axis=1, keepdims=True))
        heed /= heed.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", heed, states)
        return heed, pooled, _sigmoid(pooled @ self.weights["output"] + self.weights["bias"])

    def score(self, x: np.ndarray) -> np.ndarray:
        out = [np.zeros(0, dtype=np.float32)]
        for i in range(0, len(x), 4096):
            part = x[i : i + 4096]
            out.append(self._pool(np.concatenate([self._read(part, s)[0] for s in ("forward", "backward")], axis=2))[2])
        return np.concatenate(out)

    def gradients(self, x: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted mean log loss, by going back through attention and both directions."""
        sides = {s: self._read(x, s) for s in ("forward", "backward")}
        states = np.concatenate([sides[s][0] for s in sides], axis=2)
        heed, pooled, p = self._pool(states)
        error = ((p - labels) * weight / weight.sum()).astype(np.float32)
        out = {"output": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["output"]
        to_heed = np.einsum("bh,bth->bt", to_pooled, states)
        to_heed = heed * (to_heed - (heed * to_heed).sum(axis=1, keepdims=True))
        out["attention"] = np.einsum("bt,bth->h", to_heed, states)
        to_states = heed[:, :, None] * to_pooled[:, None] + to_heed[:, :, None] * self.weights["attention"]
        for k, (side, (_, kept)) in enumerate(sides.items()):
            u = self.weights[f"{side} state"]
            own = to_states[:, :, k * HIDDEN : (k + 1) * HIDDEN]
            to_h, to_u, to_fed = np.zeros_like(own[:, 0]), np.zeros_like(u), np.zeros((len(x), WINDOW, 3 * HIDDEN), dtype=np.float32)
            for t, before, carried, update, reset, fresh in reversed(kept):
                to_h = to_h + own[:, t]
                to_fresh = to_h * (1 - update) * (1 - fresh**2)
                to_update = to_h * (before - fresh) * update * (1 - update)
                to_reset = to_fresh * carried * reset * (1 - reset)
                to_carried = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
                to_fed[:, t] = np.concatenate([to_update, to_reset, to_fresh], axis=1)
                to_u += before.T @ to_carried
                to_h = to_h * update + to_carried @ u.T
            out |= {f"{side} input": np.einsum("bti,btg->ig", x, to_fed), f"{side} state": to_u, f"{side} bias": to_fed.sum(axis=(0, 1))}
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray, seed: int = 3) -> Network:
        """Adam over batches drawn with both labels equally likely, weighted back to their true shares."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels == k) for k in (0, 1)]
        if not all(map(len, sides)):
            self.weights = {k: np.zeros_like(w) for k, w in self.weights.items()}
            self.weights["bias"] += -4 if len(sides[0]) else 0
            return self
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            chosen = np.concatenate([rng.choice(s, BATCH // 2) for s in sides])
            for k, g in self.gradients(x[chosen], labels[chosen], np.where(labels[chosen] == 1, 0.5, 1.0)).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                self.weights[k] = (self.weights[k] - RATE * (1 - step / (STEPS + 1)) * change).astype(np.float32)
        return self


class Committee:
    """Networks that start from different weights and see different batches. With few toxic texts to learn from, single ones differ
    much in their false alarms; their mean does not."""

    def __init__(self, size: int = NETWORKS, seed: int = 5):
        self.seeds = range(seed, seed + size)
        self.members: list[Network] = []

    def fit(self, x: np.ndarray, labels: np.ndarray) -> Committee:
        self.members = [Network(seed).fit(x, labels, seed + 100) for seed in self.seeds]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.mean([network.score(x) for network in self.members], axis=0)


def held_out(doc_id: Column | str) -> Column:
    """The third of all ids whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label per word or beginning, summed over a batch."""
    for batch in batches(rows):
        hashes, first = word_inputs(batch["text"])
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        keys, text = hashes.ravel(), np.repeat(text, INPUTS)
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        once = np.ones(len(keys), dtype=bool)
        once[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text[once]]
        keys, at = np.unique(keys[once], return_inverse=True)
        a = np.bincount(at, toxic, len(keys))
        yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "toxic": pa.array(a), "other": pa.array(np.bincount(at, minlength=len(keys)) - a)})


def _telling_windows(evidence: Evidence):
    """The window of each labelled text with the strongest evidence, for training."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            hashes, first = word_inputs(batch["text"])
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            values = evidence.of(hashes, np.repeat(toxic, np.diff(first)))
            text, start = windows(first)
            inputs = window_inputs(values, first, text, start)
            order = np.lexsort((-inputs.max(axis=2).sum(axis=1), text))
            best = order[np.searchsorted(text[order], np.arange(len(first) - 1))]
            yield pa.record_batch({"toxic": pa.array(toxic), "inputs": pa.array([x.tobytes() for x in inputs[best]], pa.binary())})

    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Evidence, Committee]:
    """Learns evidence and network from at most ``rows`` labelled documents outside the held-out third.

    What reaches the driver is bounded whatever the texts' lengths: the telling words and one window per text.
    """
    known = labels.filter("toxic is not null and doc_id is not null").filter(~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id").select("toxic", "text")
    total, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    counts = texts.mapInArrow(_count_words, "key bigint, toxic double, other double").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = counts.filter((F.col("toxic") >= 2) & (F.col("toxic") * (total - toxic + 1) > 3 * (F.col("other") + 0.5) * (toxic + 1)))
    found = telling.orderBy(F.desc(F.col("toxic") - F.col("other")), "key").limit(TELLING_WORDS).collect()
    columns = [np.array([r[c] for r in found], dtype=kind) for c, kind in (("key", np.int64), ("toxic", float), ("other", float))]
    evidence = Evidence(columns[0].view(np.uint64), columns[1], columns[2], (toxic, total - toxic))
    sample = texts.mapInArrow(_telling_windows(evidence), "toxic double, inputs binary").orderBy(F.xxhash64("inputs"), "toxic").limit(rows).collect()
    inputs = np.frombuffer(b"".join(r["inputs"] for r in sample), dtype=np.float32).reshape(-1, WINDOW, INPUTS)
    marked = np.array([r["toxic"] for r in sample], dtype=np.float32)
    kept = (marked == 0) | (inputs.max(axis=(1, 2), initial=0) > 0)  # a toxic text without any evidence teaches nothing
    return evidence, Committee().fit(inputs[kept], marked[kept])


def toxicity(texts: pa.Array, evidence: Evidence, network: Committee) -> np.ndarray:
    """The score of each text: that of its worst window."""
    hashes, first = word_inputs(texts)
    values = evidence.of(hashes)
    text, start = windows(first)
    # Windows of unknown words only are all alike, so one of them is scored for all.
    telling = np.concatenate([[0], np.cumsum((values != 0).any(axis=1))])
    some = telling[np.minimum(start + WINDOW, first[text + 1])] > telling[start]
    out = np.full(len(text), network.score(np.zeros((1, WINDOW, INPUTS), dtype=np.float32))[0])
    at = np.flatnonzero(some)
    for i in range(0, len(at), 4096):
        part = at[i : i + 4096]
        out[part] = network.score(window_inputs(values, first, text[part], start[part]))
    return np.maximum.reduceat(out, np.searchsorted(text, np.arange(len(first) - 1))).astype(float) if len(out) else np.zeros(0)


def score_toxicity(docs: DataFrame, evidence: Evidence, network: Committee) -> DataFrame:
    """Scores every row of ``docs``: (doc_id, held_out, score, predicted); ``predicted`` is 1 from ``THRESHOLD``.

    Null and empty texts score as unknown words do. Repeated rows score alike. Other columns are ignored.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(toxicity(batch["text"], evidence, network))})

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every stored document."""
    docs = tables.read(spark, data_dir, "documents")
    return score_toxicity(docs, *train(docs, tables.read(spark, data_dir, "labels")))
