"""URL filtering against allow and block rules by hashed host-suffix and path-prefix expressions.

A rule is a host and the beginning of a path, such as ``example.org/es/``. It fits its host and all subdomains of
it, where the path starts with the rule's. Each URL is expanded into the expressions that could match: every suffix
of its host with every beginning of its path as long as some rule's path. The rule table is keyed by a short hash
prefix, so the join moves small integers; the full digest then confirms the match. Among the rules that fit a URL
the longest wins, and a block rule wins a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import tables

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _prefix(digest: Column) -> Column:
    """The first 32 bits of a digest as a number."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hashed_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """The rule table: (prefix, digest, rule, action, path_length). A rule given twice with both actions blocks."""
    table = spark.createDataFrame(list(rules), "rule string, action string").groupBy("rule").agg(F.max("action").alias("action"))
    length = F.length("rule") - F.locate("/", F.col("rule")) + 1
    return table.select(_prefix(_digest(F.col("rule"))).alias("prefix"), _digest(F.col("rule")).alias("digest"), "rule", "action", length.alias("path_length"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to rows with a ``url``; columns of those names are replaced.

    ``rules`` comes from ``hashed_rules``. Where no rule fits, rule is null and the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path and fits no rule. Every input row is returned once.
    """
    rows = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    lengths = rules.agg(F.sort_array(F.collect_set("path_length")).alias("lengths"))  # one row; at most one entry per path length
    sites = rows.select("host", "path").filter("host != '' and path != ''").distinct().crossJoin(F.broadcast(lengths))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = sites.withColumn("suffix", F.explode(suffixes))
    sites = sites.withColumn("length", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
    digest = _digest(F.concat("suffix", F.expr("left(path, length)")))
    tried = sites.select("host", "path", digest.alias("tried")).withColumn("prefix", _prefix(F.col("tried")))
    fits = tried.join(rules, "prefix").filter("tried = digest")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "action", "rule")).alias("best"))
    best = best.select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    judged = rows.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return judged.select(*[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with its host, path, deciding rule and verdict."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, hashed_rules(spark, RULES)).drop("url")
