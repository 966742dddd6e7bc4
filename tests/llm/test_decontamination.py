"""Leaks: planted passages with and without edits, all made up for the test, and verbatim ones in stored documents."""

from __future__ import annotations

import random

from rivulet import tables
from rivulet.llm import decontamination
from rivulet.llm.decontamination import CHARACTERS_PER_EDIT, find_leaks, leaked_passages


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9))) for _ in range(words))


def edited(text: str, rng: random.Random) -> str:
    """One edit in every stretch of a region's edit budget, never two closer together than that allows."""
    chars = list(text)
    for at in range(CHARACTERS_PER_EDIT, len(chars) - 2, CHARACTERS_PER_EDIT + 8):
        at += chars[at] == "é"  # two bytes, which would count as two edits
        chars[at] = rng.choice(["", "q", chars[at] + "q"]) if chars[at] != " " else "q"
    return "".join(chars)


def test_planted_passages_are_found(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randint(12, 70))) for i in range(60)]
    docs, planted = [], {}
    for d in range(240):
        before, after = prose(rng, rng.randint(0, 300)), prose(rng, rng.randint(0, 200))
        if d % 3 == 0:
            i, text = items[d % 60]
            passage = [text, text.upper().replace(" ", ",\n ") + ".", edited(text, rng)][d // 3 % 3]
            planted[(d, i)] = (len(before) + 1, len(before) + 1 + len(passage))
            before = f"{before} {passage}"
        docs.append((d, f"{before} {after}"))
    got = {(r.doc_id, r.item_id): (r.start, r.end) for r in find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert set(got) == set(planted)
    assert all(abs(got[k][0] - planted[k][0]) <= 20 and abs(got[k][1] - planted[k][1]) <= 30 for k in planted)


def test_stored_documents(spark, sf001):
    items = tables.read(spark, sf001, "benchmark").collect()
    docs = tables.read(spark, sf001, "documents").collect()
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in leaked_passages(spark, sf001).collect()}
    assert verbatim <= found and len(found - verbatim) <= 1


def test_several_passes_equal_one(spark, sf001, monkeypatch):
    once = sorted(map(tuple, leaked_passages(spark, sf001).collect()))
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", 3000)
    assert sorted(map(tuple, leaked_passages(spark, sf001).collect())) == once


def test_parts_of_long_items_and_short_items_are_found(spark):
    rng = random.Random(9)
    long = prose(rng, 120)
    items = [(0, long), (1, "Who wrote it, and when?"), (2, "Who wrote it, and when?"), (3, "été 1914")]
    parts = [long[at : at + decontamination.REGION + decontamination.STRIDE + 12] for at in range(0, 400, 7)]
    docs = [(i, f"{prose(rng, 20)} {p} {prose(rng, 20)}") for i, p in enumerate(parts)]
    docs += [(1000, "So: who wrote it and WHEN"), (1001, "who wrote it and whenever"), (1002, "xwho wrote it and when"), (1003, "L'ÉTÉ 1914."), (1004, "who wrote it"), (1005, "and when")]
    got = {tuple(r) for r in find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert {r[:2] for r in got} == {(i, 0) for i in range(len(parts))} | {(1000, 1), (1000, 2), (1003, 3)}
    assert {(1000, 1, 4, 25, 0), (1003, 3, 2, 10, 0)} <= got
    kept = decontamination.without_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id for r in kept.collect()} == {1001, 1002, 1004, 1005}


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog while seven wizards box"
    items = spark.createDataFrame([(1, text), (1, text), (2, "short"), (None, text), (3, None)], "item_id int, text string")
    docs = spark.createDataFrame([(None, text, 1), (7, text, 2), (7, text, 3), (8, "", 4), (9, None, 5), (10, "short", 6)], "doc_id int, text string, item_id int")
    got = sorted({tuple(r)[:2] for r in find_leaks(docs, items).collect()}, key=str)
    assert got == [(10, 2), (7, 1), (None, 1)]
    assert find_leaks(docs.limit(0), items).collect() == [] and find_leaks(docs, items.limit(0)).collect() == []


def test_case_does_not_count_in_other_scripts(spark):
    items = ["Какой город стоял на берегу реки до начала великого пожара", "Ποιος έγραψε το παλιό τραγούδι για τους ναύτες του νησιού", "Žluťoučký kůň úpěl ďábelské ódy celou dlouhou noc"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    docs = spark.createDataFrame([(i, f"w {t.upper()} w") for i, t in enumerate(items)] + [(9, "Какой город")], "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
