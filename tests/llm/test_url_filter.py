"""Tests for URL rules, the blocklist and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, format_string, xxhash64

from beatwatch.llm import findings
from beatwatch.llm.bloom import BlockedBloomFilter
from beatwatch.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm import corpus

RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("tie.example", "/", "allow"),
    ("tie.example", "/", "block"),
    ("whole.example", None, "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
BLOCKED_URLS = [
    "http://spam.example/offer?b=2&a=1",
    "https://example.net/en/1",
    "no address",
    None,
]

EXPECTED_BY_URL = {
    "http://a.net/x": ("a.net", "/x", "net/", "block", False),
    "http://a.net": ("a.net", "", None, "allow", False),
    "http://cabinet/x": ("cabinet", "/x", None, "allow", False),
    "https://M.Example.NET/en/7?x#y": (
        "m.example.net",
        "/en/7",
        "example.net/en/",
        "allow",
        False,
    ),
    "https://example.net/EN/7": ("example.net", "/EN/7", "net/", "block", False),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block", False),
    "https://example.net/en/1": (
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        True,
    ),
    "http://tie.example/": ("tie.example", "/", "tie.example/", "block", False),
    "http://É.whole.example?/": (
        "É.whole.example",
        "",
        "whole.example",
        "block",
        False,
    ),
    "ftp://me@WWW.spam.example:80/offer/?a=1&utm_source=x&b=2#top": (
        "me@www.spam.example:80",
        "/offer/",
        None,
        "block",
        True,
    ),
    "http://spam.example/offer?a=1": ("spam.example", "/offer", None, "allow", False),
    "http://a.example/?to=http://a.net/": ("a.example", "/", None, "allow", False),
    "http://a.net/"
    + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block", False),
    "no address": ("", "", None, "allow", False),
    "": ("", "", None, "allow", False),
    None: ("", "", None, "allow", False),
}


def make_urls_df(spark, urls):
    return corpus.frame(spark, "url string", [(url,) for url in urls])


def test_applies_url_rules_and_blocklist(spark):
    pages_df = corpus.add_conflicting_columns(
        make_urls_df(spark, [*EXPECTED_BY_URL, *EXPECTED_BY_URL])
    )
    rules_df = corpus.frame(spark, RULE_SCHEMA, RULES * 2)
    result_df = apply_url_rules(
        pages_df, make_urls_df(spark, BLOCKED_URLS * 2), rules_df
    )
    rows = result_df.select(
        "url", "host", "path", "rule", "verdict", "listed"
    ).collect()
    assert len(rows) == 2 * len(EXPECTED_BY_URL)
    assert {row.url: row[1:] for row in rows} == EXPECTED_BY_URL
    corpus.assert_conflicting_columns_preserved(
        result_df, "host", "path", "rule", "verdict", "listed"
    )


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(findings, "BROADCAST_LIMIT_BYTES", 0)
    pages_df = spark.range(3000).withColumn(
        "url", format_string("http://a.example/%d", "id")
    )
    empty_rules_df = corpus.frame(spark, RULE_SCHEMA, [])
    result_df = apply_url_rules(
        pages_df, pages_df.filter("id % 3 = 0"), empty_rules_df, max_bytes=64
    )
    blocked = result_df.filter("verdict = 'block'").collect()
    assert sorted(row.id for row in blocked) == list(range(0, 3000, 3))


def test_empty_tables(spark):
    empty_rules_df = corpus.frame(spark, RULE_SCHEMA, [])
    assert apply_url_rules(
        make_urls_df(spark, []), make_urls_df(spark, BLOCKED_URLS), empty_rules_df
    ).isEmpty()
    result_df = apply_url_rules(
        make_urls_df(spark, ["http://a.net/"]), make_urls_df(spark, []), empty_rules_df
    )
    assert result_df.first().verdict == "allow"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(220_000).withColumn("key", xxhash64("id"))
    probed_df = BlockedBloomFilter.of(keys_df.filter("id < 20000"), "key").probe(
        keys_df, "key"
    )
    hit_rate = avg(col("possible_hit").cast("int"))
    rates_by_membership = dict(
        probed_df.groupBy(col("id") < 20_000).agg(hit_rate).collect()
    )
    assert rates_by_membership == {True: 1, False: pytest.approx(0.001, abs=0.0005)}
