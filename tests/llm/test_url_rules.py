import random

import pytest

from tripwright.llm import url_rules
from tripwright.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("a.net", "/", "block"), ("b.a.net", "/x", "allow"), ("a.net", "/x/y", "block"), ("a.net", "/x/y", "allow"),
    ("Example.ORG", "/", "block"), ("org", "/long/path/", "allow"), (None, "/", "block"), ("c.com", None, "block"), ("", "/", "block"),
]
ODD = [None, "", "no scheme", "://", "http://", "http://COM", "http://com/", "http://com?/a", "ftp://user@x.example.com:80/en/a://b", "http://.com/", "http://com./", "http://xcom/", "http://a.net/x/y/z?q#f", "http://é.example.com/en/", "http://b.a.net#/x"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    stop = min([path.find(c) for c in "?#" if c in path], default=len(path))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, path[:stop]


def judged(url, rules):
    host, path = parts(url)
    fits = [
        (len(h) + len(p), len(h), v == "block", h.lower() + p, v)
        for h, p, v in rules
        if h and p and v and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    _, _, _, rule, verdict = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("rows_per_range", [500_000, 20])
def test_matches_trying_every_rule(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(url_rules, "ROWS_PER_RANGE", rows_per_range)
    rng = random.Random(5)
    hosts = ["com", "example.com", "www.example.com", "m.example.com", "a.net", "b.a.net", "c.b.a.net", "net", "example.org", "x.org", "com.net"]
    urls = ODD + [f"http://{rng.choice(hosts)}{rng.choice(['/en/', '/es/', '/x', '/x/y', '/long/path/1', '', '?x'])}{rng.randint(0, 9)}" for _ in range(1500)]
    pages = spark.createDataFrame([(i if i % 50 else None, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, key string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted((tuple(r) for r in judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted(((i if i % 50 else None, *judged(u, RULES)) for i, u in enumerate(urls)), key=repr)


def test_empty_tables_and_default(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, no_rules, default="block").collect()] == [(1, "a.b", "/c", None, "block")]
    assert judge_urls(pages.limit(0), no_rules).count() == 0
