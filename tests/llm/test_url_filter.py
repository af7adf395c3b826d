"""Cascades and URL verdicts against plain sets and string comparison."""

import os

import numpy as np
import pytest

from shopvalue.llm import url_filter
from shopvalue.llm.url_filter import build_cascade, judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"), ("Shop.example.com", "", "block"),
    ("b.org", "/ab", "allow"), ("a.b.org", "/", "block"), ("org", "/x", "allow"), ("org", "/x", "block"),
    (None, "/", "block"), ("org", None, "block"), ("org", "/", None), ("org", "/", "maybe"),
]
URLS = [
    None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?q=/en/",
    "https://blog.example.com/en/1", "https://example.com/en", "https://xexample.com/en/", "http://a.net/fr/#x",
    "http://a.net/fr", "http://net/es/", "http://a.net?u=http://b.net/es/", "http://shop.example.com?x",
    "x http://shop.example.com/en/", "http://a.b.org/abc", "http://c.b.org/abc", "http://b.org./ab", "http://q.org/xy",
    "http://user@a.com:80/é\nb", "http://" + "a." * 5000 + "com/" + "p" * 100_000, "http://É.com/", "http://a.com/?",
]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for mark in "?#":
            rest = rest.split(mark)[0]
        host, slash, path = rest.partition("/")
        path = slash + path
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for at, under, verdict in rules:
        if at is None or under is None or verdict not in ("allow", "block"):
            continue
        at = at.lower()
        if (host == at or host.endswith("." + at)) and path.startswith(under):
            fits.append((len(at + under), len(at), verdict == "block", at + under, verdict))
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("keys_per_cascade", [50_000_000, 3])
def test_verdicts_equal_plain_comparison(spark, monkeypatch, keys_per_cascade):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    # Other columns may bear the names of the result.
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    pages = pages.union(pages.where("page_id = 8")).union(pages.where("page_id = 9").selectExpr("null", "url", "host", "rule"))
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    wanted = [(i, *expected(u, RULES)) for i, u in enumerate(URLS)]
    wanted += [wanted[8], (None, *wanted[9][1:])]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, wanted))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    got = judge_urls(pages, rules.limit(0), unlisted="block").collect()
    assert [tuple(r) for r in got] == [(1, "a.com", "/", None, "block")]


@pytest.mark.parametrize("n_listed, n_others", [(0, 10), (10, 0), (2000, 60_000), (30_000, 500)])
def test_cascade_is_exact(spark, n_listed, n_others):
    numbers = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, size=(n_listed + n_others, 2))
    frames = [spark.createDataFrame([(int(a), int(b)) for a, b in part], "one long, two long") for part in np.split(numbers, [n_listed])]
    cascade = build_cascade(*frames)
    held = cascade.holds(numbers[:, 0], numbers[:, 1])
    assert held[:n_listed].all() and not held[n_listed:].any()
    # A few bytes for each listed key, however many others there are.
    assert sum(len(f.words) for f in cascade.filters) * 8 <= 8 * n_listed + 100


def test_long_list_over_a_whole_table(spark):
    """Every third host of the table is listed, some with a path."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    urls = [(r.page_id, r.url) for r in pages.select("page_id", "url").collect()]
    hosts = sorted({expected(u, [])[0] for _, u in urls} - {""})
    rules = [(h, "/en/" if i % 2 else "", "allow" if i % 5 else "block") for i, h in enumerate(hosts) if i % 3 == 0]
    by_host = {r[0]: r for r in rules}

    def own(url):
        host = expected(url, [])[0].split(".")
        return [by_host[".".join(host[i:])] for i in range(len(host)) if ".".join(host[i:]) in by_host]

    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {tuple(r) for r in got} == {(i, *expected(u, own(u))) for i, u in urls}
