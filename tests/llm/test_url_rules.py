"""Verdicts on web addresses against a plain search through all rules."""

import itertools

from fleetcost.llm.url_rules import judge_urls

COLUMNS = "page_id bigint, url string, verdict string, digest string"
RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("b.org", "/f", "block"), ("b.org", "/f", "allow"), ("org", "", "block"), (None, "/", "block"), ("com", "/de/x", "allow"),
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[end:]
    stop = min([path.find(c) for c in "?#" if c in path] or [len(path)])
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end]), path[:stop]


def plain_verdict(host, path):
    fits = []
    for h, p, v in RULES:
        h = h and h.lower()
        if h and host and (host == h or host.endswith("." + h)) and path.startswith(p):
            fits.append((len(h + p), len(h), v == "block", h + p, v))
    return max(fits)[3:] if fits else (None, "allow")


def test_verdicts_match_a_search_through_all_rules(spark):
    hosts = ["example.net", "WWW.Example.net", "notexample.net", "a.b.org", "b.org", "xorg", "example.com", "net", "É.com", "", "a..org", "net."]
    tails = ["", "/", "/en", "/en/", "/en/5?x=/de/", "/de/x/y#top", "//en/", "?q=1", "#f/en/", "/fr/ü\n/z", "/f"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)]
    urls += [None, "", "no address", "://net/", "a://b.org/f://example.net/", "HTTP://net/en/", urls[0], "x://" + "a." * 300_000 + "net/" + "a/" * 300_000]
    pages = spark.createDataFrame([(k, u, "own", "own") for k, u in enumerate(urls)], COLUMNS)
    rows = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(r.url)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == plain_verdict(host, path), r.url
        assert r.digest == "own"


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], COLUMNS), rules).count() == 0
    twice = spark.createDataFrame([(1, "http://a.net/", None, None)] * 2, COLUMNS)
    assert [(r.rule, r.verdict) for r in judge_urls(twice, rules, "block").collect()] == [(None, "block")] * 2
