"""Raking against plain proportional fitting in Python, and the sample against its targets."""

from __future__ import annotations

from collections import Counter

import pytest

from rivulet import tables
from rivulet.llm import mixing
from rivulet.llm.components import stored
from rivulet.llm.mixing import mix_documents, mixed_documents, rake, topic_of


def fit(cells: dict, targets: list[dict], keep: float, rounds: int) -> dict:
    budget = keep * sum(cells.values())
    weight = {c: n * keep for c, n in cells.items()}
    for _ in range(rounds):
        for m, target in enumerate(targets):
            total = Counter()
            for c, w in weight.items():
                total[c[m]] += w
            weight = {c: min(w * (target.get(c[m], 0) * budget / total[c[m]] if total[c[m]] else 0), cells[c]) for c, w in weight.items()}
    return weight


def test_weights_equal_plain_fitting(spark):
    cells = {("a", "en"): 900, ("a", None): 50, ("b", "en"): 30, ("b", None): 120, ("c", "de"): 7, (None, "en"): 60}
    targets = [{"a": 0.5, "b": 0.3, None: 0.2}, {"en": 0.6, None: 0.4}]
    table = spark.createDataFrame([(*c, n) for c, n in cells.items()], "source string, lang string, tokens bigint")
    given = {m: spark.createDataFrame(list(t.items()), "value string, share double") for m, t in zip(("source", "lang"), targets, strict=True)}
    got = {(r.source, r.lang): r.weight for r in rake(table, given, keep=0.3, rounds=5).collect()}
    assert got == pytest.approx(fit(cells, targets, 0.3, 5))


def test_plans_do_not_grow_with_the_margins(spark, monkeypatch):
    reads = []

    def counted(df, name):
        reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation"))
        return stored(df, name)

    monkeypatch.setattr(mixing, "stored", counted)
    margins = ("source", "lang", "topic")
    cells = spark.createDataFrame([("a", "en", "prose", 9), ("b", "de", "table", 5)], "source string, lang string, topic string, tokens bigint")
    cells = stored(cells, "cells")
    rake(cells, {m: stored(t, "targets") for m, t in mixing.even_targets(cells).items()}, rounds=2).collect()
    assert len(reads) > len(margins) and max(reads) <= 1 + len(margins)


def test_sample_follows_targets(spark, sf001):
    docs = tables.read(spark, sf001, "documents")
    words, kept = Counter(), Counter()
    ids = {r.doc_id for r in mixed_documents(spark, sf001).collect()}
    for r in docs.collect():
        words[r.lang] += len(r.text.split())
        kept[r.lang] += len(r.text.split()) * (r.doc_id in ids)
    assert 0.5 < sum(kept.values()) / sum(words.values()) < 0.7
    power = {k: v**0.9 for k, v in words.items()}
    for lang in words:
        assert kept[lang] / sum(kept.values()) == pytest.approx(power[lang] / sum(power.values()), abs=0.05)


def test_topics_are_read_from_the_whole_text(spark):
    long = "some words " * 100
    texts = {"licence": f"{long}Published under the MIT License.", "contact": f"{long}a@b", "table": long + "x | " * 6, "prose": long}
    docs = spark.createDataFrame(list(texts.items()), "wanted string, text string")
    assert all(r.wanted == r.topic for r in docs.select("wanted", topic_of(docs["text"]).alias("topic")).collect())


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (1, "a b", None, "en", 2), (1, "a b", None, "en", 3), (2, "", "s", None, 4)] + [(i, f"w {i} | x", "s", "en", i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, tokens int")
    kept = mix_documents(docs)
    assert kept.columns == docs.columns
    got = [tuple(r) for r in kept.collect()]
    assert set(got) <= set(rows) and 80 < len(got) < 160
    assert ((1, "a b", None, "en", 2) in got) == ((1, "a b", None, "en", 3) in got)
    assert mix_documents(docs.limit(0)).collect() == []


def test_given_targets_and_clashing_columns(spark):
    rows = [(i, f"word {i} of text", "ab"[i % 10 == 0], "en", 1.0, "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, _rate double, _topic string")
    want = spark.createDataFrame([("a", 0.75), ("b", 0.25)], "value string, share double")
    kept = mix_documents(docs, keep=0.3, targets={"source": want}).collect()
    assert {tuple(r) for r in kept} <= set(rows)
    assert sum(r.source == "b" for r in kept) / len(kept) == pytest.approx(0.25, abs=0.03)
