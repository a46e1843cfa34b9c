import re

import pytest

from tessera.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")]


def expected(url, rules):
    found = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S) if url and "://" in url else None
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in rules if found and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = min(fits, key=lambda r: (-len(r[0] + r[1]), r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_each_url_gets_its_longest_fitting_rule(spark):
    urls = [
        "http://example.com/en/1", "http://EXAMPLE.com/en/1?x=/fr/", "https://www.example.com/en/", "http://a.www.example.com/en/x#y",
        "http://myexample.com/en/1", "http://x.net/fr/1", "http://x.net/fr", "http://net/fr/", "http://x.com", "http://x.com?a", "x.com/en/",
        "http://example.com/english/", "http://example.com:80/en/", "", None, "://", "http://é.com/ü", "a://b://example.com/en/", "http://x.net/fr/1",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in rows] == [(u, *expected(u, RULES)) for u in urls]


@pytest.mark.parametrize(
    "rule, fitting, other",
    [
        (("", "/ads/*.gif", "block"), "http://a.b/ads/x/1.gif", "http://a.b/ads/1.png"),
        (("", "/", "block"), "http://a.b/", "http://a.b"),
        (("shop.org", "", "block"), "http://shop.org", "http://shop.org.uk/"),
        (("a.b", "/x(1)", "block"), "http://a.b/x(1)y", "http://a.b/x1"),
    ],
)
def test_wildcards_and_rules_without_host_or_path(spark, rule, fitting, other):
    pages = spark.createDataFrame([(fitting,), (other,)], "url string")
    rules = spark.createDataFrame([rule, (None, "/", "block")], "host string, path string, verdict string")
    assert {r.url: r.verdict for r in judge_urls(pages, rules).collect()} == {fitting: "block", other: "allow"}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0), default="block").first().verdict == "block"
