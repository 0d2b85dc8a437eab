"""Test that the Jaccard similarity join finds exactly the same pairs as a brute-force comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.rows import documents, apply_random_edits, generate_text
from tillhouse.llm import jaccard
from tillhouse.llm.arrays import Ragged, lengths_to_offsets
from tillhouse.llm.jaccard import near_duplicates
from tillhouse.llm.set_join import BlockIndex, find_similar_sets
from tillhouse.llm.words import shingle_sets


def to_ragged(sets: list) -> Ragged:
    return Ragged(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets([len(tokens) for tokens in sets]),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aAÉé\0 \t\n\xa0", "x" * 9]), max_size=30).map(
            "".join
        )
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = shingle_sets(Ragged.from_arrow(pa.array(texts, pa.string())), 3)
    hashed = [set(hashed.row(row)) for row in range(len(texts))]
    unhashed = [brute_force.shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_candidate_pruning_has_no_false_negatives(set_specs, threshold):
    sets = [
        shared | {(row, n) for n in range(n_unique)}
        for row, (shared, n_unique) in enumerate(set_specs)
    ]
    shared_tokens = to_ragged([shared for shared, _ in set_specs])
    sizes = np.array([len(tokens) for tokens in sets])
    actual = {
        row: list(matches)
        for row, matches in find_similar_sets(
            shared_tokens, sizes, threshold, np.ones(len(sets), bool)
        )
    }
    for row, query in enumerate(sets):
        expected = [
            index
            for index, candidate in enumerate(sets)
            if brute_force.jaccard(query, candidate) >= threshold
        ]
        assert sorted([row, *actual[row]]) == expected


def test_index_prunes_candidates_by_set_size_and_token_position():
    sets = to_ragged(
        [range(10, 18), range(10, 18), range(10, 40), [1, 2, *range(10, 16)]]
    )
    assert list(BlockIndex(sets, sets.lengths, Fraction(3, 4)).candidates(0)) == [0, 1]


def test_near_duplicates_reuse_a_single_index_probe(monkeypatch):
    probed_rows = []
    original_probe = BlockIndex.candidates
    monkeypatch.setattr(
        BlockIndex,
        "candidates",
        lambda index, row: probed_rows.append(row) or original_probe(index, row),
    )
    sets = to_ragged([set(range(40)) - {missing} for missing in range(30)])
    results = list(
        find_similar_sets(sets, sets.lengths, Fraction(3, 4), np.ones(30, bool))
    )
    assert [len(matches) for _, matches in results] == [29] * 30 and probed_rows == [0]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    frequent_text, footer, long_text, boundary_text = (
        generate_text(rng, n_words) for n_words in (80, 30, 30_000, 11)
    )
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "Two words",
        "two\r\nWORDS",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    # Pairs with similarity exactly at the threshold and just below it.
    texts += [
        boundary_text,
        boundary_text.rpartition(" ")[0] + " other",
        boundary_text.rpartition(" ")[0] + " two more",
    ]
    texts += [frequent_text] * 150 + [
        apply_random_edits(rng, frequent_text, rng.randint(1, 4)) for _ in range(120)
    ]
    # Variants that differ only in unique shingles and match each other, only their base text, or nothing.
    for n_words, n_suffix_words, with_base in (
        (60, 1, False),
        (24, 5, True),
        (24, 5, False),
    ):
        base = generate_text(rng, n_words)
        texts += [
            f"{base} id{n}{n_words}{with_base}" + " x" * (n_suffix_words - 1)
            for n in range(8)
        ] + [base] * with_base
    texts += [f"{generate_text(rng, rng.randint(1, 60))} {footer}" for _ in range(80)]
    chain = generate_text(rng, 200).split()
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 140, 5)]
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "width", "sizes"),
    [("0.75", 5, {"block_sets": 16, "chunk_bytes": 20_000}), ("0.5", 3, {})],
)
def test_link_counts_and_components_match_brute_force(
    spark, like_a_cluster, threshold, width, sizes
):
    docs = make_edge_case_corpus()
    result_df = near_duplicates(
        documents(spark, [*docs, *docs[:20], (None, "no id")]),
        float(threshold),
        width,
        **sizes,
    )
    assert_same_rows(
        collect_tuples(result_df),
        brute_force.find_near_duplicates(docs, threshold, width),
    )


def test_components_match_brute_force_without_link_counts(spark, like_a_cluster):
    docs = make_edge_case_corpus()
    result_df = near_duplicates(documents(spark, docs), count_links=False, block_sets=8)
    assert_same_rows(
        collect_tuples(result_df),
        [row[:3] for row in brute_force.find_near_duplicates(docs, "0.75", 5)],
    )


def test_finds_large_component_without_joining_all_block_pairs(spark, monkeypatch):
    rng = random.Random(2)
    row_counts = []
    original_join = jaccard._join_tiles
    monkeypatch.setattr(
        jaccard,
        "_join_tiles",
        lambda df, threshold: row_counts.append(df.count())
        or original_join(df, threshold),
    )
    body = [f"w{n}" for n in range(60)]
    suffix_words = [f"s{n}" for n in range(12)]
    # Give each near-duplicate a distinct combination of shared words, so no two have the same shared shingles.
    suffixes = rng.sample(list(itertools.combinations(suffix_words, 6)), 800)
    texts = [" ".join([*body, *suffix]) for suffix in suffixes] + [
        " ".join([*body[:30], *suffix_words])
    ]
    result_df = near_duplicates(
        documents(spark, enumerate(texts)),
        shingle_words=1,
        count_links=False,
        block_sets=10,
    )
    assert dict(collect_tuples(result_df.groupBy("component_id").count())) == {
        0: 800,
        800: 1,
    }
    all_block_pairs_row_count = 800 * 80
    assert sum(row_counts) < all_block_pairs_row_count / 5


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates(documents(spark, []), threshold=0)
