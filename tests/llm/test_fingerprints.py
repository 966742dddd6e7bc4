"""Fingerprints against a plain Python reading of the signatures."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from rivulet import tables
from rivulet.llm.fingerprints import CHAIN, COMMON, GAP, LEAST, REACH, fingerprint_edits, fingerprinted_documents, likeness, signatures


def chains(text: str) -> set:
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    if len(words) < 2:
        return {text} if text else set()
    places = [i for i, w in enumerate(words) if w in COMMON or not set(words[max(0, i - GAP) : i]) & set(COMMON)]
    return {(words[i], *[w for w in words[i + 1 : i + 1 + REACH] if w not in COMMON][:CHAIN]) for i in places}


def alike(a: set, b: set) -> float:
    share = len(a & b) / len(a | b) if a | b else 1.0
    return share if share >= LEAST else 0.0


def expected(rows: list[tuple]) -> dict:
    rows = sorted(rows)
    out = {}
    for at, (i, text) in enumerate(rows):
        after = rows[(at + 1) % len(rows)][1]
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        out[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), alike(chains(text), chains(edited)), alike(chains(text), chains(after)))
    return out


def test_stored_documents(spark, sf001):
    texts = [tuple(r) for r in tables.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    wanted = expected(texts)
    rows = fingerprinted_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    wrong = [r.doc_id for r in rows if (r.n_chars, r.edited_sha256) != wanted[r.doc_id][:2] or abs(r.near_edited - wanted[r.doc_id][2]) > 0.02 or abs(r.near_next - wanted[r.doc_id][3]) > 0.02]
    assert wrong == []
    known = dict(texts)
    prints = {}
    assert all(prints.setdefault(known[r.doc_id], r.fingerprint) == r.fingerprint for r in rows)
    assert len(set(prints.values())) > 0.99 * len(prints)
    assert sum(r.near_edited > r.near_next for r in rows) > 0.97 * len(rows)


def test_sets_of_far_lengths_are_not_alike(spark):
    rows = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([1], list(range(200))), ([], []), ([], [1])], "a array<int>, b array<int>")
    assert [r[0] for r in rows.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 0.0, 1.0, 0.0]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "the red house of stone", "x"), (1, None, "x"), (1, "", "y"), (2, "!!!", "x"), (2, "???", "x"), (3, "öé" * 30_000 + " the end", "x"), (4, "same", "x"), (4, "same", "x")],
        "doc_id int, text string, mark string",
    )
    rows = fingerprint_edits(docs.repartition(3)).collect()
    assert sorted(r.n_chars for r in rows) == [0, 0, 3, 3, 4, 4, 22, 60008]
    assert all(r.near_edited == 1.0 for r in rows if r.n_chars < 4)
    assert len({r.fingerprint for r in rows if r.n_chars == 3}) == 2
    assert fingerprint_edits(docs.limit(0)).collect() == []
    one = fingerprint_edits(docs.filter("doc_id = 3")).first()
    assert one.near_next == 1.0
    assert spark.range(1).select(F.size(signatures(F.lit(None).cast("string")))).first()[0] == 0
