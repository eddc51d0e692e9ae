"""URL rules against a direct reading of every rule."""

import re

from gamepulse.llm.url_rules import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("com", "/fr/", "allow"),
    ("Shop.com", None, "block"), ("com", "/fr/", "block"), (None, "/", "block"), ("x.com", "/", None),
]
URLS = [
    None, "", "no-scheme.org/es/", "http://example.org", "http://example.org/es/1", "https://EXAMPLE.org/es/ok?x=/fr/",
    "http://a.b.example.org/es/ok/2#f", "http://notexample.org/es/", "http://shop.com", "http://m.shop.com/fr/1", "http://workshop.com/fr/1",
    "http://a.com?u=http://example.org/es/", "http://org/", "ftp://.org/", "http:///es/", "http://Ärzte.org/x", "http://org.com/fr",
]


def _judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(h + (p or "")), len(h), a == "block", h.lower() + (p or ""), a)
        for h, p, a in RULES
        if h and a and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts(spark):
    urls = URLS * 40 + ["http://busy.example.org/es/%d" % i for i in range(400)]
    pages = spark.createDataFrame([(i if i else None, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i if i else None: _judged(u) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.org", "/", None, "allow")]
