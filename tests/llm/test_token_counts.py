"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from rivulet import tables
from rivulet.llm.token_counts import TOKENIZER, count_tokens, documents_with_token_counts
from rivulet.llm.transducer import TokenTransducer, read_tokenizer

PARTS = ["'s", "'re", "'ll", "'d", "'", "''", " ", "  ", "\n", "\t", "\r\n", "a", "the", " The", "日本語", "привет", "1", "23", "!", "--", "=====", "<|endoftext|>",
         "<|endof", "　", "\xa0", "é", "😀", "‍", "x" * 200, "-" * 90, " " * 130, "\x85", "\x1c", "ǅ", "ⅷ", "²", "٣"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_random_texts_in_short_runs(path, library):
    """Runs and tables of any size give the same counts, also where a text is cut and where the table is compiled anew."""
    rng = random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    expected = library(texts)
    for sizes in ({}, {"piece": 7, "run": 50, "most_states": 2000}):
        assert TokenTransducer(read_tokenizer(path), **sizes).count(texts).tolist() == expected


def test_very_long_texts(path, library):
    texts = ["one word after another " * 40_000, "nobreak" * 20_000, " " * 100_000, "é" * 50_001]
    assert TokenTransducer(read_tokenizer(path)).count(texts).tolist() == library(texts)


def test_odd_rows(spark, path, library):
    docs = spark.createDataFrame(
        [(1, None, 9), (2, "", 9), (3, "two words", 9), (3, "two words", 9), (None, "<|endoftext|>x", 9), (5, "word " * 600, 9)],
        "doc_id long, text string, n_tokens int",
    )
    rows = [tuple(r) for r in count_tokens(docs, path).collect()]
    assert rows == [(1, 0, 0, False), (2, 0, 0, False), (3, 9, 2, False), (3, 9, 2, False), (None, 14, 2, False), (5, 3000, library(["word " * 600])[0], True)]
    assert count_tokens(docs.limit(0), path).count() == 0


def test_stored_documents(spark, sf001, library):
    docs = {r.doc_id: r.text or "" for r in tables.read(spark, sf001, "documents").collect()}
    rows = documents_with_token_counts(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == dict(zip(docs, library(list(docs.values())))) and len(rows) == len(docs)
    assert all(r.n_bytes == len(docs[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 512) for r in rows)


def test_the_table_never_grows_by_copies(path):
    """The table has its full size from the start, so its rows take memory only once and only when they are compiled."""
    transducer = TokenTransducer(read_tokenizer(path))
    table = transducer.table
    transducer.count([f"{i} words that are compiled {i * 7919:x}" for i in range(20_000)])
    assert len(transducer.states) > 1 << 12 and transducer.table is table
