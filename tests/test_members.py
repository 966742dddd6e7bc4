"""Members of JSON objects read in one pass, and times read by a cast."""

from __future__ import annotations

from pyspark.sql import functions as F
from rivulet.functions.columns import parse_rfc3339


def test_plain_times_equal_other_spellings(spark):
    """The usual form is read as the same instant written with an offset, and impossible times stay null."""
    days = ["2026-03-04T10:00:00", "1960-03-04T10:00:00.123456789", "2026-02-30T10:00:00", "2026-03-04T24:00:00", "2026-03-04T23:59:60", "1582-10-10T01:02:03.5"]
    rows = spark.createDataFrame([(d,) for d in days], "d string").select(*[parse_rfc3339(F.concat("d", F.lit(end))) for end in ("Z", "+00:00")]).collect()
    assert all(one == other for one, other in rows) and [r[0] is None for r in rows] == [False, False, True, True, True, False]
