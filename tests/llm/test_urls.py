"""Tests for URL filtering rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

from pyspark.sql import functions as F

from changequay.execution import session_settings
from changequay.llm.bloom import BlockedBloomFilter
from changequay.llm.urls import ALLOW, BLOCK, Rule, canonical_url, classify_urls
from changequay.workspace import BROADCAST_LIMIT
from tests.helpers import bag, make_df
from tests.llm.texts import assert_no_python_udfs, with_colliding_columns


def make_urls_df(spark, *urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTP://user:pw@WWW.Site.Example.:80/a/./b/../c//?z=1&utm_source=x&a=2#top": "site.example/a/c?a=2&z=1",
        "https://site.example/%7Eme/%41%2f%": "site.example/~me/A%2F%",
        "https://site.example:8080/../A": "site.example:8080/A",
        "https://site.example?ref=x": "site.example",
        "https://site.example/p?next=http://other.example/": "site.example/p?next=http://other.example/",
        **dict.fromkeys([None, "", "site.example/a", "file:///a"]),
    }
    assert (
        dict(
            make_urls_df(spark, *expected)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        Rule(ALLOW, "test"),
        Rule(BLOCK, "a.test", "/en/"),
        Rule(ALLOW, "www.a.test", "/en/"),
    ]
    rules += [Rule(ALLOW, "b.test"), Rule(BLOCK, "test", "/xy")]
    long_path = "/" + "a/" * 100_000
    expected = [
        ("http://A.test/en/1?x", "a.test", "/en/1", "a.test/en/", False, BLOCK),
        (
            "http://m.www.a.test/en/#",
            "m.www.a.test",
            "/en/",
            "www.a.test/en/",
            False,
            ALLOW,
        ),
        ("http://ba.test/en/", "ba.test", "/en/", "test/", True, ALLOW),
        ("http://a.test/EN/", "a.test", "/EN/", "test/", False, ALLOW),
        ("http://b.test/xy", "b.test", "/xy", "test/xy", False, BLOCK),
        ("http://a.test?/en/", "a.test", "", None, False, ALLOW),
        ("http://a.test:80/en/", "a.test:80", "/en/", None, False, ALLOW),
        ("x://Ü.example/a\nb", "Ü.example", "/a\nb", None, False, ALLOW),
        (f"http://c.example{long_path}", "c.example", long_path, None, False, ALLOW),
        *[("https://c.example/bad/#1", "c.example", "/bad/", None, True, BLOCK)] * 2,
        *((url, "", "", None, False, ALLOW) for url in (None, "", "a.test/en/")),
    ]
    pages_df = with_colliding_columns(
        make_urls_df(spark, *(row[0] for row in expected)),
        "key",
        "block",
        "row",
        "found",
        "verdict",
    )
    blocklist_df = make_urls_df(
        spark,
        "http://www.c.example/bad",
        "http://c.example/bad",
        "http://ba.test/en",
        None,
        "",
    )
    classified_df = classify_urls(pages_df, blocklist_df, rules)
    assert_no_python_udfs(classified_df)
    assert bag(
        classified_df.select("url", "host", "path", "rule", "is_listed", "verdict")
    ) == bag(expected)
    assert (
        classified_df.select("key", "block", "row", "found").first() == ("decoy",) * 4
    )


def test_handles_empty_input_or_empty_blocklist(spark):
    assert (
        classify_urls(
            make_urls_df(spark), make_urls_df(spark, "http://a.test/")
        ).collect()
        == []
    )
    assert (
        classify_urls(make_urls_df(spark, "http://a.test/"), make_urls_df(spark))
        .first()
        .verdict
        == ALLOW
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id < 10000 AS is_member", "string(id) AS key"
    )
    probed_df = BlockedBloomFilter.of(keys_df.filter("is_member"), "key").probe(
        keys_df, "key"
    )
    hit_rates = dict(
        probed_df.groupBy("is_member")
        .agg(F.avg(F.col("may_hit").cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
    assert BlockedBloomFilter.of(keys_df, "key", max_bytes=640).blocks.count() == 10


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = (
        spark.range(9_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS n")
        .selectExpr("n", "'http://a.test/' || n AS url")
    )
    with session_settings(spark, {BROADCAST_LIMIT: "0"}):
        classified_df = classify_urls(
            pages_df, pages_df.filter("n % 2 = 0"), bits_per_key=1
        )
    assert bag(classified_df.selectExpr("n % 2", "verdict")) == {
        (0, BLOCK): 6_000,
        (1, ALLOW): 3_000,
    }
