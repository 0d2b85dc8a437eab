"""Tests for the named corpus queries and the pipeline on sample, all-null and empty tables."""

import random
from collections import Counter
from functools import partial

import duckdb
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.rows import apply_random_edits, generate_text, table
from tillhouse.llm import queries
from tillhouse.llm.tables import CORPUS_TABLES, read_corpus
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import table_path
from tillhouse.storage import materialize

# Expected row count per query when every table has a single row that is null except for its ID.
BLANK_DOC_ROW_COUNTS = {
    queries.near_duplicate_groups: 1,
    queries.personal_data: 1,
    queries.repeated_passages: 1,
    queries.packed_sequences: 1,
    queries.main_texts: 1,
    queries.source_mix: 1,
    queries.nearest_vectors: 0,
    queries.toxicity_grades: 1,
}


def write_corpus(spark, folder, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_TABLES.items():
        table(spark, schema, tables.get(name, [])).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["near duplicates", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, shop_dir, query, statement):
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.read_parquet(table_path(shop_dir, name)).create_view(name)
    assert_same_rows(
        collect_tuples(query(spark, shop_dir)), connection.sql(statement).fetchall()
    )


@pytest.mark.parametrize("rows", [[], [(0,)]], ids=["empty", "nulls"])
def test_queries_handle_empty_and_all_null_tables(spark, tmp_path, rows):
    folder = write_corpus(spark, tmp_path, **dict.fromkeys(CORPUS_TABLES, rows))
    jobs = {
        query: partial(
            lambda query_fn: len(collect_tuples(query_fn(spark, folder))), query
        )
        for query in BLANK_DOC_ROW_COUNTS
    }
    assert run_concurrently(spark, jobs) == {
        query: count * len(rows) for query, count in BLANK_DOC_ROW_COUNTS.items()
    }


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic word and the email address are synthetic.
    rng = random.Random(8)
    clean = {n: generate_text(rng, 60) for n in range(60)} | {
        60: None,
        61: "",
        62: generate_text(rng, 3000),
    }
    toxic = {n: f"{generate_text(rng, 60)} grumx" for n in range(100, 120)}
    duplicates = {200: clean[0], 201: apply_random_edits(rng, clean[1], 1)}
    texts = clean | toxic | duplicates | {300: "write to someone@example.org today"}
    docs = [(n, text, None, [None, "a"][n % 2], None) for n, text in texts.items()]
    labels = [(n, None, int(n in toxic)) for n in [*range(40), *range(100, 115)]]
    folder = write_corpus(spark, tmp_path, documents=docs + docs[:3], labels=labels)

    results = [read_corpus(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, non_toxic, deduplicated, redacted, mixed = (
        collect_tuples(df.select("doc_id", "text", "n_chars")) for df in results[:-1]
    )
    assert {row[0] for row in non_toxic} == texts.keys() - toxic.keys()
    assert sorted(row[0] for row in deduplicated) == [*clean, 300]
    expected = clean | {300: "write to [EMAIL] today"}
    assert sorted(redacted) == [
        (n, text, None if text is None else len(text)) for n, text in expected.items()
    ]
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    first_pieces = collect_tuples(results[-1].filter("piece = 0").select("doc_id"))
    assert sorted(first_pieces) == sorted(row[:1] for row in mixed)
