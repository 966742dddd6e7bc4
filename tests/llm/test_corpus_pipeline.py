"""The corpus stages one after the other: what each keeps, and odd rows."""

from __future__ import annotations

import corpus_pipeline
from rivulet import tables


def test_stages_over_stored_documents(spark, sf001):
    docs = tables.read(spark, sf001, "documents")
    quality = {r.doc_id: r.quality for r in tables.read(spark, sf001, "labels").collect()}
    kept, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, found = kept, stage(spark, docs, sf001)
        if name == "sharding":
            assert {(r.doc_id, r.text) for r in found.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
            break
        assert found.columns == columns
        docs = corpus_pipeline.stored(found, "test-stage")
        rows = docs.select("doc_id", "text").collect()
        kept = {r.doc_id for r in rows}
        assert kept <= before and len(rows) == len(kept)
        if name == "quality":
            good = [i for i, q in quality.items() if q == 1]
            assert sum(i in kept for i in good) >= 0.97 * len(good)
        if name == "near duplicates":
            assert len({r.text for r in rows}) == len(rows)


def test_run_over_rows_with_gaps(spark, sf001, tmp_path):
    docs = [(None, "no id", None), (1, None, "a"), (2, "", "a"), (3, "The same text of a few words", None), (3, "The same text of a few words", None), (4, "The same text of a few words", "b")]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").selectExpr("doc_id", "text", "cast(null as string) lang", "source", "length(text) n_chars", "1 shard").write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        tables.read(spark, sf001, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= {None, 3}
