"""URL rules against a plain reading of them in Python."""

from __future__ import annotations

from rivulet import tables
from rivulet.llm.url_filter import RULES, hashed_rules, judge_urls, judged_pages

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judge(url: str | None, rules=RULES) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:ends].translate(UPPER_TO_LOWER), rest[ends:].split("?")[0].split("#")[0]
    best = None
    for rule, action in rules:
        at = rule.index("/")
        fits = (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:])
        if fits and (best is None or (len(rule), action) > (len(best[0]), best[1])):
            best = (rule, action)
    return (host, path, *(best or (None, "allow")))


ODD = [None, "", "no scheme/es/", "http://", "http://example.org", "https://EXAMPLE.org/es/1", "x://a.example.org/en/1?x=/de/", "x://badexample.org/es/",
       "x://a.com/fr", "x://a.com/fr/", "x://a.com/de/#/fr/", "x://a.com?b=c://org/es/", "a b://c\n.org/\n", "x://.org/", "x://a..org//es/", "x://É.org/É"]


def test_odd_urls(spark):
    rows = [(i % 5, u, "old") for i, u in enumerate(ODD + ODD[:4])]
    urls = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    got = sorted(map(tuple, judge_urls(urls, hashed_rules(spark, RULES)).collect()), key=str)
    assert got == sorted([(i, u, *judge(u)) for i, u, _ in rows], key=str)
    assert judge_urls(urls.limit(0), hashed_rules(spark, RULES)).count() == 0


def test_longest_rule_wins_and_block_wins_ties(spark):
    rules = [("a.org/", "allow"), ("a.org/", "block"), ("org/abc/", "allow"), ("b.org/x", "allow")]
    urls = spark.createDataFrame([("x://q.a.org/abc/d",), ("x://b.org/xy",), ("x://a.org/",)], "url string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(urls, hashed_rules(spark, rules)).collect()}
    assert got == {"x://q.a.org/abc/d": ("org/abc/", "allow"), "x://b.org/xy": ("b.org/x", "allow"), "x://a.org/": ("a.org/", "block")}


def test_stored_pages(spark, sf001):
    expected = {(r.page_id, *judge(r.url)) for r in tables.read(spark, sf001, "pages").select("page_id", "url").collect()}
    assert {tuple(r) for r in judged_pages(spark, sf001).collect()} == expected


def test_clashing_columns(spark):
    urls = spark.createDataFrame([("x://a.org/b", 1, 2, 3)], "url string, best int, rule int, digest int")
    assert [tuple(r) for r in judge_urls(urls, hashed_rules(spark, [("org/", "block")])).collect()] == [("x://a.org/b", 1, 3, "a.org", "/b", "org/", "block")]
