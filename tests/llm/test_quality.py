"""The quality classifier: held-out accuracy on stored documents, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from rivulet import tables
from rivulet.llm.quality import fit, keep_good, measures, score_quality, scored_documents, train


def test_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in tables.read(spark, sf001, "labels").collect()}
    rows = scored_documents(spark, sf001).collect()
    assert len(rows) == tables.read(spark, sf001, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    tested = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert len(tested) > 50 and np.mean([a == b for a, b in tested]) >= 0.97


def test_interactions_are_learnt():
    """Made-up rows whose label is the exclusive or of two measures, which no sum over single measures can tell."""
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 4)).astype(np.float32)
    labels = ((rows[:, 1] > 0.5) != (rows[:, 3] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == (labels[3000:] == 1)).mean() > 0.95


def test_odd_rows(spark, sf001):
    rows = [(None, None, 0.5), (1, "", 0.5), (1, "", 0.6), (2, "x " * 300_000, 0.1), (3, "\n \t", 0.2), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    model = train(tables.read(spark, sf001, "documents"), tables.read(spark, sf001, "labels"))
    got = score_quality(docs, model).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema and kept.count() == sum(r.predicted for r in got)
    assert score_quality(docs.limit(0), model).collect() == []
    blind = train(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert {r.score for r in score_quality(docs, blind).collect()} == {0.5}


def test_measures_of_empty_texts_are_finite():
    import pyarrow as pa

    assert np.isfinite(measures(pa.array(["", None, "a", " "]))).all()
