"""The URL filter against a plain loop over rules and list."""

import re

import pytest
from pyspark.sql import functions as F

from snapdiff.llm import url_filter

RULES = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "a.com", "/de/")]
# Made-up addresses: spellings of one page, odd ones, and many plain ones.
URLS = [None, "", "no scheme", "http://", "://x", "http://A.NET/en/1", "http://b.A.net/EN/1", "http://xa.net/en/1", "http://net", "http://net/",
        "https://www.A.com/de/1?x=1#f", "http://a.com/de", "http://a.com:80/p/?b=2&a=1&utm_source=q", "a://a.com/p?a=1&b=2", "http://a.com/p?a=1",
        "http://é.org/ü?ref=1", "http://é.org/ü//", "http://a.com\n/x\ny", "http://c.d?q://e", "http://" + "l" * 50000 + "/" + "m" * 50000]
URLS += [f"http://h{i % 50}.org/{i}" for i in range(3000)]
LISTED = ["https://a.com/p?a=1&b=2", "http://www.é.org/ü", None, "", *[f"http://www.h{i % 50}.org/{i}/#top" for i in range(0, 3000, 3)] * 2, URLS[19], "http://a.net/en/1"]


def split(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda x: x[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def address(url):
    host, path = split(url)
    query = re.match(r"[^?#]*\??([^#]*)", url or "")[1]
    kept = sorted(x for x in query.split("&") if x and not re.match(r"(utm_[^=]*|ref|fbclid|gclid)(=|$)", x))
    host = re.sub(r":(80|443)?$", "", host.removeprefix("www."))
    return host and host + path.rstrip("/") + "?" * bool(kept) + "&".join(kept)


@pytest.mark.parametrize("most", [url_filter.MAX_BLOCKS, 1])  # one block lets nearly everything through
def test_urls_are_judged_like_one_by_one(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", most)
    rows = spark.createDataFrame([(i, url, "old", "x") for i, url in enumerate(URLS)] + [(5, URLS[5], "old", "x")],
                                 "page_id long, url string, host string, address string")
    found = url_filter.judge_urls(rows, "url", spark.createDataFrame([(x,) for x in LISTED], "url string"), RULES)
    assert found.columns == ["page_id", "url", "address", "host", "path", "rule", "verdict"]
    known = {address(url) for url in LISTED} - {""}
    expected = []
    for i, url in [*enumerate(URLS), (5, URLS[5])]:
        host, path = split(url)
        fits = [rule for rule in RULES if ("." + host).endswith("." + rule[1]) and path.startswith(rule[2])]
        best = max(fits, key=lambda rule: len(rule[1] + rule[2]), default=None)
        expected.append((i, url, "x", host, path, best and best[1] + best[2], best[0] if best else "block" if address(url) in known else "allow"))
    key = lambda row: row[0]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert url_filter.judge_urls(rows.where("false"), "url", rows.select("url"), RULES).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(rows, "url", rows.select("url").where("false"), RULES).collect()] == ["allow"]


def test_the_filter_lets_few_others_through(spark):
    known = spark.range(20_000).select(F.concat(F.lit("in"), "id").alias("address"))
    blocks = 20_000 // url_filter.PER_BLOCK
    words = url_filter.bloom_filter(known, blocks)
    held = lambda rows: rows.join(words, F.pmod(F.xxhash64("address"), F.lit(blocks)) == F.col("block")).where(
        " and ".join(f"word{i} & bit{i} <> 0" for i in range(url_filter.WORDS))).count()
    with_bits = lambda rows: rows.select("address", *(bit.alias(f"bit{i}") for i, bit in enumerate(url_filter.bits(F.col("address")))))
    assert held(with_bits(known)) == 20_000
    assert held(with_bits(spark.range(20_000).select(F.concat(F.lit("out"), "id").alias("address")))) < 100
