"""Test that the skew-resistant operators match their single-task equivalents and distribute work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.compare import assert_same_rows, collect_tuples
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import drop_redelivered, keep_first, new_rows
from tillhouse.operators.joins import broadcast_if_small, lookup, with_group_aggregates
from tillhouse.operators.ranking import (
    bottom_k,
    number_rows,
    rank_rows,
    with_running_totals,
    top_k,
    top_k_per_group,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 6,000 skewed rows: half have the key ``hot``, some have a null key, and a third share one value."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 301) END AS key",
        "if(id % 3 = 0, 5, pmod(hash(id), 400) - 50) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_keep_first_respects_order_and_preserves_nulls_in_first_row(spark):
    df = spark.createDataFrame(
        [
            ("k", "b", 0, "late"),
            ("k", "a", 10, "late"),
            ("k", "a", 9, None),
            ("k", "a", 9, None),
            (None, "z", 0, "x"),
        ],
        "key string, source_file string, row_num long, value string",
    )
    assert_same_rows(
        collect_tuples(keep_first(df, ["key"])),
        [("k", "a", 9, None), (None, "z", 0, "x")],
    )


@pytest.mark.parametrize("most_files", [0, 10])
def test_drop_redelivered_removes_exact_duplicates(spark, most_files):
    unique_rows = [
        (file, row_num, "text")
        for file in "abcd"
        for row_num in (*range(-1, 130), 2**40)
    ]
    unique_rows.append(("d", 5, "other text under the same index"))
    delivered_rows = unique_rows + [
        ("a", 63, "text"),
        ("a", 63, "text"),
        ("b", -1, "text"),
    ]
    df = spark.createDataFrame(
        delivered_rows, "source_file string, row_num long, value string"
    )
    assert_same_rows(collect_tuples(drop_redelivered(df, most_files)), unique_rows)


def test_new_rows_compares_all_key_columns(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "x int, y string")
    assert_same_rows(
        collect_tuples(new_rows(df, df.filter("x = 1 AND y = 'a'"), ["x", "y"])),
        [(1, "b"), (2, "a")],
    )


@pytest.mark.parametrize(("most", "broadcast"), [(6000, True), (5999, False)])
def test_broadcast_if_small_respects_row_limit(skewed, capsys, most, broadcast):
    joined_df = skewed.select("id").join(broadcast_if_small(skewed, most), "id")
    assert_same_rows(collect_tuples(joined_df), collect_tuples(skewed))
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("rows_per_salt", [5, 50, 400])
def test_lookup_matches_left_join(skewed, rows_per_salt):
    lookup_df = (
        skewed.filter("key != '1'").groupBy("key").agg(F.sum("id").alias("found"))
    )
    salted_df = lookup(
        skewed, lookup_df, ["key"], spread_by=["id"], rows_per_salt=rows_per_salt
    )
    assert_same_rows(
        collect_tuples(salted_df),
        collect_tuples(
            skewed.join(lookup_df, "key", "left").select(*salted_df.columns)
        ),
    )


def test_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, found int")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_task_share(
            lookup(skewed, lookup_df, ["key"], spread_by=["id"], rows_per_salt=20)
        )
        < 0.2
    )


def test_lookup_keeps_rows_that_fail_join_condition(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("hot", 0, 100), ("hot", 100, 200)], "key string, low long, high long"
    )
    in_range = expr("low <= id AND id < high")
    joined_df = lookup(
        skewed,
        lookup_df,
        ["key"],
        spread_by=["id"],
        condition=in_range,
        rows_per_salt=50,
    )
    assert_same_rows(
        collect_tuples(joined_df.groupBy("low").count()),
        [(0, 50), (100, 50), (None, 5900)],
    )


def test_with_group_aggregates_matches_window_and_distributes_hot_key(skewed):
    window = Window.partitionBy("key")
    actual_df = with_group_aggregates(
        skewed,
        ["key"],
        {"low": (F.min, "value"), "sum": (F.sum, "id")},
        spread_by=["id"],
    )
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(
            skewed.select("*", F.min("value").over(window), F.sum("id").over(window))
        ),
    )
    assert largest_task_share(actual_df.filter("low IS NOT NULL OR sum IS NULL")) < 0.2


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbers_ranks_and_running_totals_match_window_functions(skewed, groups):
    window = Window.partitionBy(*groups)
    order_by = [desc("value"), "id"]
    row_number = F.row_number().over(window.orderBy(*order_by))
    running_total = F.sum("value").over(window.orderBy(*order_by))
    assert_same_rows(
        collect_tuples(number_rows(skewed, groups, order_by, "n")),
        collect_tuples(skewed.select("*", row_number)),
    )
    assert_same_rows(
        collect_tuples(rank_rows(skewed, groups, "value", "id", "rank")),
        collect_tuples(
            skewed.select("*", F.rank().over(window.orderBy(desc("value"))))
        ),
    )
    assert_same_rows(
        collect_tuples(
            with_running_totals(skewed, groups, order_by, "value").select(
                "id", "position", "running_total", "group_total"
            )
        ),
        collect_tuples(
            skewed.select("id", row_number, running_total, F.sum("value").over(window))
        ),
    )


def test_top_k_and_bottom_k_break_ties_by_key_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, 5), ("b", 5), ("a", 5), ("z", 9), ("y", 1)], "key string, value int"
    )
    assert collect_tuples(top_k(df, "value", 3, ["key"])) == [
        ("z", 9),
        ("a", 5),
        ("b", 5),
    ]
    assert collect_tuples(bottom_k(df, "value", 4, ["key"])) == [
        ("y", 1),
        ("a", 5),
        ("b", 5),
        (None, 5),
    ]


def test_top_k_per_group_keeps_ties_and_leaves_rank_gaps(spark):
    df = spark.createDataFrame(
        [("g", value) for value in (9, 9, 7, 7, 1)], "group string, value int"
    )
    assert sorted(
        rank
        for *_, rank in collect_tuples(
            top_k_per_group(df, ["group"], "value", 3, "rank")
        )
    ) == [1, 1, 3, 3]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((node, node + 1) for node in range(1000, 1064)),
    ]
    edges += [(2999, node) for node in range(2000, 2200)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ] * 2
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), "a", "b"
            )
        ),
        expected,
    )
