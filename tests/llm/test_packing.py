"""Test token chunks against the reference tokenizer, and sequence packing against sequential best-fit decreasing."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.rows import documents, generate_text, table
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.packing import assemble_sequences, best_fit_decreasing, pack
from tillhouse.llm.queries import TOKENIZER_FILE
from tillhouse.llm.tokens import Encoder, tokenize_into_chunks


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0  　à👟軽7.\0",
        "'s",
        "'ll",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [generate_text(rng, 5000), "a" * 50_000, " " * 100_000 + "x"]
    ids = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8")).encode(
        Ragged.from_arrow(pa.array(texts))
    )
    expected = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.row(row).tolist() for row in range(len(texts))] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 16, 100]))
def test_histogram_plan_matches_sequential_packing(data, capacity):
    counts = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 20), max_size=10)
    )
    sequence_lengths = Counter()
    for step in best_fit_decreasing(counts, capacity):
        for index in range(step.stop - step.first):
            sequence_id = step.first_sequence + index // step.each
            assert (
                sequence_lengths[sequence_id]
                == step.used + index % step.each * step.length
            )
            sequence_lengths[sequence_id] += step.length
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_decreasing(
        list(Counter(counts).elements()), capacity
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_plan_size_is_bounded_for_a_trillion_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(list(best_fit_decreasing(counts, 1024))) < 10_000


def test_documents_round_trip_through_packed_sequences(spark, like_a_cluster):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [None, "", " a" * 63, " a" * 64, " a" * 127, generate_text(rng, 10_000)]
    docs = [
        *enumerate(texts + [generate_text(rng, rng.randrange(40)) for _ in range(200)]),
        (None, "no id"),
    ]
    docs += [docs[10]] * 100
    packed_df = pack(
        tokenize_into_chunks(
            documents(spark, docs), get_tokenizer_path(), end_id=2, most_tokens=64
        ),
        capacity=64,
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_tuples(assemble_sequences(packed_df))
    }
    chunks = collect_tuples(
        packed_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )

    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected.update(
            (doc_id, n, start, *ids[start:stop])
            for n, (start, stop) in enumerate(zip([0, *stops], stops))
        )
    assert (
        Counter(
            (*key, *sequences[sequence_id][offset:][:length])
            for *key, length, sequence_id, offset in chunks
        )
        == expected
    )
    assert sorted(map(len, sequences.values())) == brute_force.best_fit_decreasing(
        [row[3] for row in chunks], 64
    )


def test_preserves_extra_columns_and_leaves_null_or_zero_length_chunks_unassigned(
    spark,
):
    chunks_df = table(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, 3), (2, 0, None), (3, 0, 0), (4, None, 5)],
    )
    packed_df = pack(chunks_df, capacity=8)
    expected_assignments = [(1, 0, 5), (2, None, None), (3, None, None), (4, 0, 0)]
    actual = collect_tuples(
        packed_df.select("doc_id", "sequence_id", "offset", "key", "row")
    )
    assert sorted(actual) == [
        (*assignment, "extra", "extra") for assignment in expected_assignments
    ]
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack(chunks_df, capacity=4)
