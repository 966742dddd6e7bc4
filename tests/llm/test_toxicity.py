"""The toxicity network: its gradients, held-out accuracy on stored documents, windows, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from rivulet import tables
from rivulet.llm.toxicity import INPUTS, WINDOW, Network, score_toxicity, scored_documents, train, windows


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((6, WINDOW, INPUTS)).astype(np.float32)
    labels, weight = np.array([0, 1, 1, 0, 1, 0.0]), np.array([1, 2, 1, 1, 0.5, 1.0])
    net = Network()
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}

    def loss():
        p = net.score(x).astype(np.float64)
        return -(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / weight.sum()

    for name, gradient in net.gradients(x, labels, weight).items():
        w = net.weights[name]
        for at in [tuple(rng.integers(0, w.shape)) for _ in range(4)]:
            held = w[at]
            w[at] = held + 1e-3
            up = loss()
            w[at] = held - 1e-3
            down = loss()
            w[at] = held
            assert abs((up - down) / 2e-3 - gradient[at]) < 2e-3 + 0.02 * abs(gradient[at]), name


def test_windows_cover_texts():
    sizes = [0, 1, WINDOW, WINDOW + 1, 100, 1000]
    first = np.concatenate([[0], np.cumsum(sizes)])
    text, start = windows(first)
    for i, n in enumerate(sizes):
        own = start[text == i] - first[i]
        assert own[0] == 0 and (n <= WINDOW or own[-1] == n - WINDOW) and (np.diff(own) < WINDOW).all()


def test_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.toxic for r in tables.read(spark, sf001, "labels").collect()}
    rows = scored_documents(spark, sf001).collect()
    assert len(rows) == tables.read(spark, sf001, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p for y, p in tested if y == 0]) < 0.05 and np.mean([p for y, p in tested if y == 1]) > 0.7


def test_odd_rows(spark, sf001):
    rows = [(None, None, 1), (1, "", 1), (1, "", 2), (2, "idiot " * 100_000, 1), (3, "\n \t.,", 1), (4, "é", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train(tables.read(spark, sf001, "documents"), tables.read(spark, sf001, "labels"))
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, *model).collect()}
    assert got == {None: 0, 1: 0, 2: 1, 3: 0, 4: 0}
    assert score_toxicity(docs.limit(0), *model).collect() == []
    blind = train(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    assert score_toxicity(docs, *blind).count() == len(rows)
