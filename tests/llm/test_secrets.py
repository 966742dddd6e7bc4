"""Secret scans against Python's own matches. All keys and tokens here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np

from rivulet import tables
from rivulet.llm.secrets import documents_with_secrets, find_secrets, limits

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def known(text: str) -> list[str]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def assert_known(rows, texts):
    for r in rows:
        wanted = known(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest(), (r, wanted)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(k) for w in wanted) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == wanted


def test_stored_documents(spark, sf001):
    texts = dict(tuple(r) for r in tables.read(spark, sf001, "documents").select("doc_id", "text").collect())
    rows = documents_with_secrets(spark, sf001).collect()
    assert len(rows) == len(texts)
    assert sum(r.n_assign for r in rows) > 0
    assert_known(rows, texts)


def test_odd_texts(spark, tmp_path):
    texts = [None, "", "🎈é token = 'abcdef' 🎈 TOKEN:abc", "secret: token : abcdefgh", "password=token=abcdef api-key=xx api_key = \"a.b/c=d\"", "AKIA" + "B" * 15, "xAKIA" + "B7" * 9 + "c",
             "f" * 23 + " " + "0" * 24, "toKen = abcdefgh ſecret=abcdefgh", "token=\n abcdefgh token  ==abcdef", "a1" * 40_000, " ".join(["token=abcdef0"] * 500), "\\x20 token=$1abcdefg"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(2, texts[2], 1)], "doc_id int, text string, known int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = documents_with_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    assert_known(rows, texts)
    assert find_secrets(docs.limit(0)).collect() == []


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = np.random.default_rng(1)
    keys = [base64.b64encode(rng.bytes(30)).decode() for _ in range(60)] + [base64.b32encode(rng.bytes(25)).decode() for _ in range(60)]
    plain = ["thisIsAnOrdinaryIdentifier2024", "/usr/share/lib/Some-Package_name-12/file", "A1" * 20, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "aB3" * 12, "=" * 40, "onethingafteranotherandsoon", "4316522678525456" * 2, "2026-03-02/Report_Final_version_3"]
    docs = spark.createDataFrame([(i, f"é {t}, end") for i, t in enumerate(keys + plain * 5)], "doc_id int, text string")
    rows = {r.doc_id: r.random for r in find_secrets(docs).collect()}
    assert sum(bool(rows[i]) for i in range(len(keys))) >= 0.85 * len(keys)
    assert all([(s.start, s.stop, s.value) for s in rows[i]] in ([], [(2, 2 + len(k), k)]) for i, k in enumerate(keys))
    assert not any(rows[i] for i in range(len(keys), len(rows)))


def test_values_assigned_without_a_space_are_found(spark):
    """The keys are made up for the test."""
    rng = np.random.default_rng(2)
    names = ["AWS_SECRET_ACCESS_KEY=", "auth=", "export SESSION_SIGNING_KEY_2="]
    keys = [base64.b64encode(rng.bytes(31)).decode() for _ in range(60)]
    docs = spark.createDataFrame([(i, names[i % 3] + k) for i, k in enumerate(keys)], "doc_id int, text string")
    rows = {r.doc_id: [s.value for s in r.random] for r in find_secrets(docs).collect()}
    assert all(rows[i] in ([], [k]) for i, k in enumerate(keys))
    assert sum(bool(found) for found in rows.values()) >= 0.85 * len(keys)


def test_limits_follow_the_number_of_strings(spark):
    """One string as telling as 1/64 is a find alone, and none among a hundred ordinary ones."""
    ordinary, telling = "abcdefghijklmnopqrstuvwx", "aB3dE6gH9jK2mN5pQ8sT1vwx"
    frame = lambda n: spark.createDataFrame([(telling,)] + [(ordinary,)] * n, "value string")
    alone, among = limits(frame(0)), limits(frame(100))
    assert alone and all(among.get(k, 99) >= v for k, v in alone.items())
    assert limits(frame(0).limit(0)) == {}
