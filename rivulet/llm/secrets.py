"""Secrets in texts: known forms, and strings that pass for random.

Three forms are known by their looks: values assigned to a name such as ``token``, access key ids, and long hexadecimal
strings. Any other long string is examined if it uses the alphabet of an encoding (hexadecimal, base 32 or base 64).
Random strings use all letters of their alphabet evenly (a chi-squared test), go up and down without long runs (a runs
test), and hold no memory from letter to letter (a serial correlation test). Whoever fails a test is no secret.

Short identifiers pass such tests by luck. So each string also gets the probability that an ordinary identifier, which
seldom changes between small letters, capitals and digits, changes as often as it does. The limit for this probability
is set per length over all texts, such that at most ``FALSE_SHARE`` of the finds are expected to be false (Benjamini and
Hochberg's procedure).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet import tables
from rivulet.functions.columns import let
from rivulet.llm.components import stored

# Known forms: kind, pattern, and the least length of group 1. Kinds are listed in their order at equal places.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM = "random"
# An equals sign ends a string, as padding or after a name, so a value assigned to a name is a string of its own.
LONG = r"([A-Za-z0-9+/_-]{20,}=*)"
# Encodings: what a string must look like, its alphabet in order, and at what share of places an ordinary identifier of
# that look changes between small letters, capitals and digits.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.2),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.1),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.25),
)
# A test fails beyond so many standard deviations.
DEVIATIONS = 4.0
FALSE_SHARE = 0.05
# Probabilities are kept as whole powers of one half up to this one.
MOST_HALVINGS = 60

_SPAN = "struct<start:int,place:int,kind:string,stop:int,value:string>"


def spans(text: Column, kind: str, place: int, pattern: str, least: int) -> Column:
    """Where a pattern matches, leftmost first and without overlap, in code points; matches whose group 1 is shorter
    than ``least`` are dropped afterwards."""
    empty = F.array().cast(f"array<{_SPAN}>")

    def step(pieces: Column, matches: Column):
        def add(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(pieces, i))
            found = F.get(matches, i)
            stop = start + F.length(found)
            span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), stop.alias("stop"), found.alias("value"))
            return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).cast(f"array<{_SPAN}>").alias("spans"))

        return add

    def locate(both: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        places = F.sequence(F.lit(0), F.size(both["matches"]) - 1)
        return F.aggregate(places, start, step(both["pieces"], both["matches"]), lambda done: done["spans"])

    both = F.struct(F.split(text, pattern).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], pattern, 1)) >= least
    return F.when(text.rlike(pattern), F.filter(let(both, locate), long_enough)).otherwise(empty)  # most texts have none


def known_spans(text: Column) -> Column:
    """The spans of all known forms, by start and then in the order of ``FORMS``."""
    found = F.concat(*[spans(text, kind, place, pattern, least) for place, (kind, pattern, least) in enumerate(FORMS)])
    return F.sort_array(found)


def passes_tests(value: Column, alphabet: str) -> Column:
    """Whether a string over ``alphabet`` passes the uniformity, runs and serial correlation tests."""
    k = len(alphabet)
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    plain = F.lower(plain) if k == 16 else plain
    total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, x: a + x)

    def judge(s: Column) -> Column:
        n = F.length(s).cast("double")
        squares = total(F.transform(F.array(*map(F.lit, alphabet)), lambda c: F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0))))
        uneven = (k / n * squares - n - (k - 1)) / (2 * (k - 1)) ** 0.5
        halves = F.translate(s, alphabet, "0" * (k // 2) + "1" * (k // 2))
        ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
        runs = F.regexp_count(halves, F.lit("01")) + F.regexp_count(halves, F.lit("10")) + 1
        pairs = 2 * ones * (n - ones)
        spread = pairs * (pairs - n) / (n * n * (n - 1))
        odd_runs = F.abs(runs - pairs / n - 1) / F.sqrt(F.greatest(spread, F.lit(1e-9)))
        middle, variance = (k + 1) / 2, (k * k - 1) / 12
        places = F.transform(F.split(s, ""), lambda c: F.call_function("locate", c, F.lit(alphabet)) - middle)
        memory = let(places, lambda v: total(F.transform(F.sequence(F.lit(0), F.length(s) - 2), lambda i: F.get(v, i) * F.get(v, i + 1))))
        return (uneven <= DEVIATIONS) & (odd_runs <= DEVIATIONS) & (F.abs(memory) / (variance * F.sqrt(n - 1)) <= DEVIATIONS)

    return let(plain, judge)


def halvings(value: Column) -> Column:
    """How improbable the changes between kinds of characters are for an ordinary identifier, in powers of one half."""
    changes = F.regexp_count(value, F.lit("(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])")) - 1
    n = F.length(value) - 1
    q = F.lit(1.0)
    for look, _, rate in reversed(ENCODINGS):
        q = F.when(value.rlike(look), rate).otherwise(q)

    def bound(r: Column) -> Column:
        inside = F.least(r, F.lit(0.999))
        apart = inside * F.log2(inside / q) + (1 - inside) * F.log2((1 - inside) / (1 - q))
        return F.when(r > q, F.least(F.floor(n * apart), F.lit(MOST_HALVINGS))).otherwise(0).cast("int")

    return let(changes / n, bound)


def random_strings(text: Column, known: Column) -> Column:
    """Long strings outside the ``known`` spans that use an encoding's alphabet and pass all tests."""

    def random(s: Column) -> Column:
        checks = F.lit(False)
        for look, alphabet, _ in reversed(ENCODINGS):
            checks = F.when(s["value"].rlike(look), passes_tests(s["value"], alphabet)).otherwise(checks)
        return ~F.exists(known, lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"])) & checks

    return F.filter(spans(text, RANDOM, len(FORMS), LONG, 1), random)


def length_class(value: Column) -> Column:
    """Strings are compared with others of the same class: lengths from one power of two to the next."""
    return F.floor(F.log2(F.length(value))).cast("int")


def limits(strings: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """The least number of halvings per length class that keeps the expected share of false finds.

    ``strings`` has a column ``value``. Only counts per class and number of halvings are looked at together.
    """
    counts = strings.select(length_class(F.col("value")).alias("class"), halvings(F.col("value")).alias("halvings"))
    counts = counts.groupBy("class", "halvings").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("class")
    from_here = whole.orderBy(F.desc("halvings"))
    kept = counts.withColumns({"all": F.sum("n").over(whole), "found": F.sum("n").over(from_here)})
    kept = kept.filter(F.col("all") * F.pow(F.lit(0.5), "halvings") <= false_share * F.col("found"))
    return {r["class"]: r["least"] for r in kept.groupBy("class").agg(F.min("halvings").alias("least")).collect()}


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Secrets of every text: (doc_id, known, random), one row per input row.

    Both are arrays of spans (start, place, kind, stop, value) in code points, stop exclusive. A null text counts as
    empty and has none. Repeated rows have the same spans. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = let(text, lambda t: let(known_spans(t), lambda k: F.struct(k.alias("known"), random_strings(t, k).alias("random"))))
    found = stored(docs.select("doc_id", found.alias("found")).select("doc_id", "found.*"), "secret-spans")
    least = limits(found.select(F.explode("random").alias("s")).select("s.value"), false_share)
    table = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.lit(None).cast("map<int,int>")
    sure = F.filter("random", lambda s: F.coalesce(halvings(s["value"]) >= F.try_element_at(table, length_class(s["value"])), F.lit(False)))
    return found.withColumn("random", sure)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the stored documents: counts per known form, a digest of the known spans, and all spans as text."""
    found = find_secrets(tables.read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind, _, _ in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.sort_array(F.concat("known", "random"))).alias("spans"))
