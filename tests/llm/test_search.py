"""Tests that the threshold algorithm matches brute-force search and terminates early when possible."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.rows import table
from tillhouse.llm.search import Vectors, threshold_search, top_inner_products


def search(rows: list[tuple], n_queries: int, k: int) -> tuple[list[tuple], int]:
    ids, matrix = (np.array(column) for column in zip(*rows))
    top_k, n_scored = threshold_search(
        Vectors(ids[:n_queries], matrix[:n_queries]), Vectors(ids, matrix), k
    )
    expected = brute_force.top_inner_products(rows[:n_queries], rows, k, scale=1)
    assert list(zip(ids[top_k.queries], top_k.ids, top_k.scores)) == [
        (query, *match) for query, _, *match in expected
    ]
    return expected, n_scored


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.integers(1, 4),
)
def test_breaks_ties_by_id_including_unscanned_vectors(vectors, k):
    search([(-index, vector) for index, vector in enumerate(vectors)], 3, k)


def test_prunes_most_vectors_when_sorted_lists_decay_quickly():
    matrix = (np.random.default_rng(0).standard_normal((5000, 4)) * 1000).astype(int)
    _, n_scored = search(list(enumerate(matrix.tolist())), 5, 10)
    assert n_scored < 0.5 * 5 * 5000


def test_handles_query_block_larger_than_batch_size(spark):
    rows = list(
        enumerate((np.random.default_rng(1).integers(-8, 8, (2100, 3)) / 8).tolist())
    )
    queries, candidates = (
        table(spark, "vec_id long, embedding array<float>", subset)
        for subset in (rows, rows[:20])
    )
    result_df = top_inner_products(queries, candidates, k=2)
    assert_same_rows(
        collect_tuples(result_df), brute_force.top_inner_products(rows, rows[:20], 2)
    )


def test_returns_global_top_k_across_blocks_and_shards(spark, like_a_cluster):
    rng = random.Random(5)
    vectors = [[rng.randint(-4096, 4096) / 4096 for _ in range(12)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [
        None,
        [],
        [0.5],
        [1.0] * 500,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    vectors += [[2.0**30, 2.0**-10], [-(2.0**-20)] * 12]
    rows = list(zip(rng.sample(range(-999, 999), len(vectors)), vectors))
    queries = rows[:12] + rows[295:]
    schema = "vec_id long, embedding array<float>"
    candidates = table(spark, schema, [*rows, *rows[:20], (None, vectors[1])])
    result_df = top_inner_products(
        table(spark, schema, queries * 2), candidates, block_rows=10, shard_rows=40
    )
    assert_same_rows(
        collect_tuples(result_df), brute_force.top_inner_products(queries, rows, 10)
    )
