"""The raw-log JSON handling checked against Python's json module on the stored log: one object, no repeated
key, typed members only when their JSON type fits, full RFC 3339 times read in UTC."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pytest

from rivulet import tables
from rivulet.plans import log as log_jobs

RFC3339 = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def parse(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=_no_repeats)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def rfc3339(s):
    if not isinstance(s, str) or not RFC3339.match(s):
        return None
    try:
        t = datetime.fromisoformat(s.upper().replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def _naive_utc(t):
    return None if t is None else (t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_telemetry_matches_python(spark, request, which):
    sf001 = request.getfixturevalue(which)
    rows = {(r["partition"], r["offset"]): r for r in log_jobs.parse_telemetry_messages(spark, sf001).collect()}
    raw = tables.read(spark, sf001, tables.LOG).filter("topic = 'events.device_telemetry.v1' AND value IS NOT NULL").collect()
    assert len(rows) == len(raw)
    for r in raw:
        obj = parse(r["value"])
        t = rows[(r["partition"], r["offset"])]
        assert t["parsed"] == (obj is not None)
        if obj is None:
            assert t["device_id"] is None and t["metric_value"] is None
            continue
        v = obj.get("metric_value")
        want_value = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        assert t["metric_value"] == want_value
        b = obj.get("threshold_breached")
        assert t["threshold_breached"] == (b if isinstance(b, bool) else None)
        sv = obj.get("schema_version")
        want_sv = int(sv) if isinstance(sv, (int, float)) and not isinstance(sv, bool) and float(sv).is_integer() and abs(sv) < 2**31 else None
        assert t["schema_version"] == want_sv
        assert t["region"] == (obj.get("region") if isinstance(obj.get("region"), str) else None)
        assert _naive_utc(t["ingestion_time"]) == rfc3339(obj.get("ingestion_time"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_dedup_matches_python(spark, request, which):
    sf001 = request.getfixturevalue(which)
    got = {(r["domain"], r["event_id"]): r for r in log_jobs.deduplicate_log_events(spark, sf001).collect()}
    groups = {}
    for r in tables.read(spark, sf001, tables.LOG).collect():
        obj = parse(r["value"])
        if not obj or not isinstance(obj.get("event_id"), str):
            continue
        ing = rfc3339(obj.get("ingestion_time"))
        if ing is None:
            continue
        domain = r["topic"].split(".")[1]
        groups.setdefault((domain, obj["event_id"]), []).append((ing, _naive_utc(r["log_time"]), r["partition"], r["offset"], bytes(r["value"])))
    assert set(got) == set(groups)
    for k, copies in groups.items():
        first = min(copies)
        g = got[k]
        assert (g["partition"], g["offset"], g["copies"]) == (first[2], first[3], len(copies))
        assert g["byte_identical"] == (len({c[4] for c in copies}) == 1)
