"""URL filter: host and path by plain string handling, rules, and templates learnt from a part of the pages."""

from __future__ import annotations

import random

import pyspark.sql.functions as F

from pulseframe.llm.urls import BLOCK, UrlRule, judge_urls

RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"),
         UrlRule("allow", "org", "/fr/")]
ODD = [None, "", "no scheme here", "://", "http://", "http://NET", "http://a.NET/", "http://a.net?x=/", "http://anet/x",
       "http://Example.NET/en/1", "http://x.example.net/en", "http://example.net/EN/1", "https://example.com/de/2#f?g",
       "ftp://www.example.com/de?q", "http://a.org/fr/1", "http://fr.org/de/fr/", "http://ÄB.org/fr/ü?é", "x://y://z/fr/",
       "http://a.org/fr/" + "long/" * 5000, "http://net/\nfr/", "http://a.net/x", "http://a.net/x"]
SCHEMA = "page_id long, url string, host string, verdict int"


def parts(url):
    """Host and path of a URL by string search alone."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[:min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))]
    tail = rest[len(host):]
    path = tail[:min([tail.index(c) for c in "?#" if c in tail], default=len(tail))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash", 7) for i, u in enumerate(ODD)], SCHEMA)
    found = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    assert sorted(found) == list(range(len(ODD)))
    for i, url in enumerate(ODD):
        host, path = parts(url)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule.host + rule.path), url
        assert row["verdict"] == rule.verdict if rule else row["verdict"] in ("allow", "block"), url


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0


def test_templates_generalise_to_pages_of_unknown_verdict(spark):
    """A fifth of the pages is known; the templates must judge the rest, of a large host and of small ones."""
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        host = rng.choice(["big.example"] * 3 + ["small.example", "other.example"])
        kind, bad = rng.choice([("offers/{n}.html", True), ("win/{w}/{n}", True), ("news/{n}.html", False), ("people/{w}", False),
                                ("people/{w}/about", False)])
        word = "".join(rng.choices("abcdefghijklmnop", k=7))
        # On one host the very same paths are fine.
        bad = bad and host != "other.example"
        rows.append((i, f"https://{host}/{kind.format(n=rng.randrange(10 ** 6), w=word)}", bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    known = F.when(F.col("page_id") % 5 == 0, F.col("bad"))
    found = judge_urls(pages, [], known)
    wrong = found.where("page_id % 5 > 0").where((F.col("verdict") == BLOCK) != F.col("bad")).count()
    assert wrong == 0
    names = {r["template"] for r in found.where("host = 'big.example'").select("template").distinct().collect()}
    assert len(names) < 12 and all("#" in n or "*" in n for n in names)
