"""Tests that the key Bloom filter has no false negatives and splits rows without dropping or duplicating any."""

import pytest

from tests.compare import collect_tuples
from tillhouse.operators import key_filter
from tillhouse.operators.key_filter import KeyBloomFilter


@pytest.mark.parametrize(
    ("blocks", "most_matches"), [(key_filter.BLOCKS, 1_010), (8, 6_000), (1, 10_000)]
)
def test_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, monkeypatch, blocks, most_matches
):
    monkeypatch.setattr(key_filter, "BLOCKS", blocks)
    df = spark.range(10_000).selectExpr("id", "if(id % 3 = 0, NULL, 'a') AS text")
    keys_df = df.filter("id % 10 = 0").selectExpr("int(id) AS id", "text")
    bloom_filter = KeyBloomFilter(keys_df)
    matched_rows = collect_tuples(bloom_filter.matching(df))
    unmatched_rows = collect_tuples(bloom_filter.others(df))
    assert (
        set(collect_tuples(keys_df)) <= set(matched_rows)
        and len(matched_rows) <= most_matches
    )
    assert sorted(matched_rows + unmatched_rows) == collect_tuples(df)


def test_rows_outside_predicate_bypass_filter(spark):
    df = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS kind")
    filtered_df = KeyBloomFilter(df.select("id").limit(0)).matching(
        df, among=df.kind == 1
    )
    assert sorted(collect_tuples(filtered_df)) == [(0, None), (2, 2), (3, None), (5, 2)]


def test_false_positive_rate_stays_low_with_seven_million_keys(spark):
    bloom_filter = KeyBloomFilter(spark.range(7_000_000))
    assert (
        1_000
        <= bloom_filter.matching(spark.range(6_999_000, 7_100_000)).count()
        <= 1_200
    )
