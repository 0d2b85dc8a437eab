"""Test source mixing targets against the reference implementation and check systematic sampling invariants."""

import math
import random
from collections import Counter

import pytest

from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.rows import table
from tillhouse.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, source string, text string"
# Sorted by Unicode code point, which differs from UTF-16 sort order.
SOURCES = ["", "B", "a", "hot", "wordless", "é", "￮", "👟", None]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(4)
    sources = rng.choices(SOURCES, [1, 8, 3, 20, 1, 5, 9, 1, 4], k=900)
    docs = [
        (n, source, "w\xa0w\x0b" * rng.randrange(30) * (source != "wordless"))
        for n, source in enumerate(sources)
    ]
    return [
        *docs,
        *docs[:30],
        (None, "a", "no id"),
        (-1, None, None),
        (-2, "hot", "long " * 5000),
    ]


def test_each_source_is_within_one_document_of_target(spark, like_a_cluster):
    docs, sizes = make_edge_case_corpus(), Counter()
    for _, source, text in docs:
        sizes[source] += len(brute_force.WORD_PATTERN.findall(text or ""))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5, 2
    )
    plan_df = plan_mix(
        table(spark, SCHEMA, docs), [3, 1, 2], total_share=1.5, most_epochs=2
    )
    rows = plan_df.select(
        "source", "size", "source_size", "target", "copies", "key"
    ).collect()

    assert len(rows) == len(docs) and {row.key for row in rows} == {"extra"}
    for source, target in targets.items():
        source_rows, rate = [row for row in rows if row.source == source], target / max(
            sizes[source], 1
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_preserves_columns_and_is_independent_of_row_order(spark):
    def count_mixed_rows(docs: list[tuple]) -> Counter:
        input_df = table(spark, SCHEMA, docs)
        mixed_df = mix_sources(
            input_df, {"hot": 1, None: 5}, total_share=0.4, most_epochs=3
        )
        assert mixed_df.columns == input_df.columns
        return Counter(collect_tuples(mixed_df.select("doc_id", "source", "copies")))

    row_counts = count_mixed_rows(make_edge_case_corpus())
    assert row_counts == count_mixed_rows(make_edge_case_corpus()[::-1])
    assert {row[1:] for row in row_counts} == {
        ("hot", "extra"),
        (None, "extra"),
    } and row_counts[-1, None, "extra"] == 3


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(table(spark, SCHEMA, []), [1, -1])
