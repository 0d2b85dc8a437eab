"""Tests for URL rule matching, and for the Bloom filter against the exact blocklist."""

import pytest
from pyspark.sql.functions import col, expr

from tests.compare import assert_same_rows, collect_tuples
from tests.llm.rows import table
from tillhouse.llm.urls import Blocklist, Rule, canonicalize_url, classify_urls

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]
BLOCKLIST_URLS = [
    "https://bad.example/a?y=2&x=1",
    "https://bad.example/a?y=2&x=1",
    "http://example.org/fr/1",
    None,
    "no host",
]
LONG_PATH = "/" * 100_000 + "x"
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://A.Example.NET/de/?q=://x", "a.example.net", "/de/", "net/", "block"),
    (
        "http://É.example.net/en/#top",
        "É.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?path=/en/", "example.net", "", None, "allow"),
    ("http://magnet/\nx", "magnet", "/\nx", None, "allow"),
    ("http://example.org/fr/1", "example.org", "/fr/1", "org/fr/", "allow"),
    (
        "http://u@WWW.bad.example:80/a/?x=1&utm_source=f&y=2#z",
        "u@www.bad.example:80",
        "/a/",
        None,
        "block",
    ),
    ("https://bad.example/A?y=2&x=1", "bad.example", "/A", None, "allow"),
    (f"https://bad.example{LONG_PATH}", "bad.example", LONG_PATH, None, "allow"),
]


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    pages = table(
        spark, "page_id long, url string", [(None, case[0]) for case in CASES * 2]
    )
    classified = classify_urls(
        pages, Blocklist(table(spark, "url string", zip(BLOCKLIST_URLS))), RULES
    )
    assert_same_rows(
        collect_tuples(classified.select("url", "host", "path", "rule", "verdict")),
        CASES * 2,
    )
    assert set(collect_tuples(classified.select("canonical", "block", "key"))) == {
        ("extra",) * 3
    }


@pytest.mark.parametrize(
    ("most_blocks", "let_through"),
    [(1 << 20, range(2000, 2100)), (2, range(15_000, 20_001))],
)
def test_bloom_filter_prunes_join_input_without_blocking_false_positives(
    spark, like_a_cluster, most_blocks, let_through
):
    pages = spark.range(20_000).select(
        col("id").alias("page_id"), expr("'http://a.example/' || id AS url")
    )
    blocklist = Blocklist(pages.filter("page_id % 10 = 0"), most_blocks)
    screened = blocklist.screen(pages.withColumn("canonical", canonicalize_url("url")))
    assert screened.filter("possible").count() in let_through
    verdicts = (
        classify_urls(pages, blocklist)
        .groupBy(col("page_id") % 10 == 0, "verdict")
        .count()
    )
    assert_same_rows(
        collect_tuples(verdicts), [(True, "block", 2000), (False, "allow", 18_000)]
    )


def test_handles_empty_blocklist_and_empty_input(spark):
    no_pages, one_page = (
        table(spark, "page_id long, url string", rows)
        for rows in ([], [(1, BLOCKLIST_URLS[0])])
    )
    blocklist = Blocklist(no_pages)
    assert classify_urls(no_pages, blocklist, RULES).isEmpty()
    assert collect_tuples(classify_urls(one_page, blocklist).select("verdict")) == [
        ("allow",)
    ]
