"""Test that MinHash gives unbiased Jaccard estimates for long texts and for short texts that fill few bins."""

import random
from statistics import mean

import pytest

from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.rows import apply_random_edits, generate_text, table
from tillhouse.llm.fingerprints import MinHasher, as_hex


def compare_fingerprints(spark, hasher: MinHasher, pairs: list[tuple]) -> list[tuple]:
    df = table(spark, "one string, other string", pairs)
    df = df.select(*(hasher.fingerprint(name).alias(name) for name in ("one", "other")))
    return collect_tuples(
        df.select(hasher.likeness("one", "other"), as_hex("one"), as_hex("other"))
    )


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=1024, bits=1)], ids=["4 bits", "1 bit"]
)
@pytest.mark.parametrize("words", [14, 80, 1500])
def test_minhash_estimates_jaccard_similarity(spark, hasher, words):
    rng = random.Random(words)
    pairs = [
        (
            text := generate_text(rng, words),
            apply_random_edits(rng, text, rng.randint(1, words // 8)),
        )
        for _ in range(150)
    ]
    expected = [
        brute_force.jaccard(*map(brute_force.shingle_set, pair)) for pair in pairs
    ]
    errors = [
        estimate - exact
        for (estimate, _, _), exact in zip(
            compare_fingerprints(spark, hasher, pairs), expected
        )
    ]
    assert abs(mean(errors)) < 0.012 and mean(map(abs, errors)) < 0.035


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"one {number}", f"other {number}") for number in range(300)]
    assert (
        max(
            estimate
            for estimate, _, _ in compare_fingerprints(spark, MinHasher(), pairs)
        )
        < 0.1
    )


def test_handles_null_empty_duplicate_and_very_long_texts(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 100_000)
    pairs = [
        (None, ""),
        (" \n", None),
        ("Same  words", "same words"),
        ("Same  words", "same words"),
        (long_text, long_text),
    ]
    *exact_matches, (empty_similarity, _, _), (half_overlap_similarity, _, _) = (
        compare_fingerprints(
            spark,
            MinHasher(),
            [
                *pairs,
                ("", "word"),
                (long_text, f"{long_text} {generate_text(rng, 100_000)}"),
            ],
        )
    )
    assert all(
        estimate == 1 and left == right and len(left) == 256
        for estimate, left, right in exact_matches
    )
    assert empty_similarity < 0.1 and half_overlap_similarity == pytest.approx(
        0.5, abs=0.1
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert compare_fingerprints(spark, MinHasher(), []) == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="multiple of 64"):
        MinHasher(bins=100, bits=1)
