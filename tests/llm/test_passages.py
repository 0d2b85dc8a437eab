"""Test suffix arrays against naive sorting, and passage deduplication against a sliding-window reference."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.rows import documents, apply_random_edits, generate_text
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def assert_valid_suffix_and_lcp_arrays(data: bytes) -> None:
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(commonprefix([data[prev:], data[curr:]]))
        for prev, curr in zip([len(data), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff"])).map(b"".join)
)
def test_suffix_and_lcp_arrays_for_short_texts(data):
    assert_valid_suffix_and_lcp_arrays(data)


@pytest.mark.parametrize(
    "data",
    [
        generate_text(random.Random(0), 1500).encode(),
        random.Random(0).randbytes(700) * 3,
        b"a" * 900,
        b"abc" * 500 + b"b" * 300,
    ],
    ids=["prose", "copies", "one byte", "periodic"],
)
def test_suffix_and_lcp_arrays_for_long_texts(data):
    assert_valid_suffix_and_lcp_arrays(data)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(2)
    frequent_text, passage, long_text, intra_doc_repeat = (
        generate_text(rng, n_words) for n_words in (60, 70, 25_000, 40)
    )
    window_a, window_b = (rng.randbytes(25).hex() for _ in range(2))
    texts = [
        None,
        "",
        "short",
        "short",
        window_a,
        window_a,
        window_a[:49],
        window_b,
        f"<{window_a[1:]}>",
        f"{intra_doc_repeat}|{intra_doc_repeat}",
    ]
    # Two adjacent duplicate spans, and a match that ends inside a multibyte character.
    texts += [
        f"<{window_a}{window_b}>",
        "軽" * 20 + "é",
        "軽" * 20 + "è",
        "z" * 40_000,
        "y" + "z" * 70,
    ]
    texts += ["\0" * 60, "\0" * 55]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        *[frequent_text] * 100,
        *(apply_random_edits(rng, frequent_text, 2) for _ in range(60)),
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 20))}{passage}{generate_text(rng, rng.randint(0, 20))}"
        for _ in range(100)
    ]
    ids = [*range(-17, 0), *rng.sample(range(0, 2**62, 2**40), len(texts) - 17)]
    return list(zip(ids, texts))


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(50, {"shard_bytes": 50_000, "crowd": 40, "chunk_bytes": 50_000}), (13, {})],
)
def test_passage_deduplication_matches_brute_force(spark, like_a_cluster, width, sizes):
    docs = make_edge_case_corpus()
    result_df = remove_repeated_passages(
        documents(spark, [*docs, *docs[:20], (None, "no id")]), width, **sizes
    )
    rows = sorted(collect_tuples(result_df))
    actual = [
        (doc_id, size, [tuple(span.values()) for span in spans], retained)
        for doc_id, size, spans, retained, _ in rows
    ]
    assert actual == brute_force.find_repeated_passages(docs, width)
    assert all(text == retained.decode(errors="replace") for *_, retained, text in rows)
