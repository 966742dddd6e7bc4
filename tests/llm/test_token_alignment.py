"""Token alignment against a plain reading of its rules over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rivulet import tables
from rivulet.llm import token_alignment
from rivulet.llm.token_alignment import PART_CHARACTERS, TOKENIZER_A, TOKENIZER_B, _in_parts, align_tokens, aligned_documents
from rivulet.llm.transducer import byte_alphabet

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_A, TOKENIZER_B)]
PARTS = ["word", " ", "  ", "\n", " \n", "\n\n", "\t", "日本", "привет", "é", "=" * 70, "<|endoftext|>", "</s>", "1234", "!?", "😀", "\x1c", "\x00", "don't", " the", " a", "　"]


def plain(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    as_byte = byte_alphabet()
    aligned = []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(as_byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = at_a = at_b = 0
            group = [], []
            while i < len(ids_a) or j < len(ids_b):
                if at_a <= at_b:
                    at_a += len(bytes_a[i])
                    group[0].append(ids_a[i])
                    i += 1
                else:
                    at_b += len(bytes_b[j])
                    group[1].append(ids_b[j])
                    j += 1
                if at_a == at_b:
                    groups.append(group)
                    group = [], []
        aligned.append(groups)
    links = [[(x, y) for g in groups for x in g[0] for y in g[1]] for groups in aligned]
    held = Counter(pair for found in links for pair in set(found))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [
        (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(found), sum(held[p] == most[p[0]] for p in found), sum(held[p] for p in found),
         ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
        for groups, found in zip(aligned, links)
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    """Many blocks, so that counts are summed over several levels."""
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(token_alignment, "FAN", 3)


def test_random_texts(spark, small_blocks):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(300)] + [None, "", " ", "  ", "a▁b", "same text", "same text"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *PATHS).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (3, "a b", 1), (3, "a b", 1), (4, None, 1)], "doc_id int, text string, keys int")
    expected = plain(["a b", "a b", "a b", None])
    assert sorted(map(tuple, align_tokens(docs, *PATHS).collect()), key=str) == sorted([(i, *e) for i, e in zip([None, 3, 3, 4], expected)], key=str)
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
    assert align_tokens(docs.filter("text is null"), *PATHS).collect()[0].groups == ""


def test_very_long_texts(spark):
    texts = ["one word after another, " * 20_000, "日本語" * 20_000, "=" * 100_003, " " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *PATHS).collect()} == dict(enumerate(plain(texts)))


def test_stored_documents(spark, sf001):
    docs = tables.read(spark, sf001, "documents").collect()
    expected = {d.doc_id: (*row[:-1], sha256(row[-1].encode()).hexdigest() if row[-1] else "") for d, row in zip(docs, plain([d.text for d in docs]))}
    assert {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, sf001).collect()} == expected


def test_texts_are_read_in_parts_of_bounded_size():
    """Every text is in one part, and only a text that is too long by itself makes a part too long."""
    sizes = [5, PART_CHARACTERS, 0, 7, 2 * PART_CHARACTERS, 1, *[PART_CHARACTERS // 3] * 7]
    parts = [sizes[s] for s in _in_parts(pd.Series(["x" * n for n in sizes]))]
    assert sum(parts, []) == sizes
    assert all(sum(p) <= PART_CHARACTERS or len([n for n in p if n]) == 1 for p in parts)
