"""End-to-end tests that chain the corpus CLI jobs, from crawled pages to training sequences."""

import os
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.compare import collect_tuples
from tests.llm.rows import generate_text, table
from tillhouse.llm import cli
from tillhouse.llm.queries import TOKENIZER_FILE


@pytest.fixture
def write(spark, tmp_path):
    def write_table(name: str, schema: str, rows) -> str:
        table(spark, schema, rows).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a CLI job on an input table and reads its output table, named after the job."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(job_name: str, input_table: str, *options: str):
        cli.main(
            [job_name, f"{tmp_path}/{input_table}", f"{tmp_path}/{job_name}", *options]
        )
        return spark.read.parquet(f"{tmp_path}/{job_name}")

    return run_job


def test_converts_allowed_pages_to_redacted_documents(write, run):
    # The hostnames and email address are synthetic.
    article = (
        f"{generate_text(random.Random(0), 80)}. Write to someone@example.org today."
    )
    html = f"<nav><a href='/'>Home</a></nav><article><p>{article}</p></article>"
    urls = [
        "https://a.example/en/1",
        "https://a.example/de/1",
        "https://b.example/listed",
        "https://b.example/",
    ]
    write(
        "pages",
        "page_id long, url string, html string",
        [(n, url, html) for n, url in enumerate(urls)],
    )
    blocklist_path = write("listed", "url string", [("http://www.b.example/listed/",)])
    run(
        "filter-urls",
        "pages",
        "--blocklist",
        blocklist_path,
        "--block",
        "A.example",
        "--allow",
        "a.example/en/",
    )
    run("extract", "filter-urls")
    redacted = dict(collect_tuples(run("redact", "extract").select("doc_id", "text")))
    assert redacted == dict.fromkeys(
        [0, 3], article.replace("someone@example.org", "[EMAIL]")
    )
    assert run("fingerprint", "redact").select("fingerprint").distinct().count() == 1


def test_converts_documents_to_training_sequences(write, run):
    # "grumx" is a synthetic toxic term.
    rng = random.Random(1)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    clean = [generate_text(rng, 30) for _ in range(30)]
    texts = [*clean, clean[0], f"{generate_text(rng, 30)} #{clean[1]}"]
    texts += [f"{generate_text(rng, 30)} grumx" for _ in range(10)]
    write(
        "docs",
        "doc_id long, text string, source string",
        [(n, text, "web") for n, text in enumerate(texts)],
    )
    labels_path = write(
        "labels",
        "doc_id long, toxic int",
        [(n, int("grumx" in text)) for n, text in enumerate(texts)],
    )
    run("drop-toxic", "docs", "--labels", labels_path)
    run("deduplicate", "drop-toxic")
    run("cut-repeats", "deduplicate")
    run("mix", "cut-repeats", "--weight", "web=1", "--total-share", "2")
    sequences_df = run(
        "pack", "mix", "--tokenizer", tokenizer_path, "--end-id", "50256"
    )
    ids = np.frombuffer(
        b"".join(ids for (ids,) in collect_tuples(sequences_df.select("ids"))), "<u4"
    )
    decoded = Tokenizer.from_file(tokenizer_path).decode(
        ids.tolist(), skip_special_tokens=False
    )
    assert sorted(decoded.split("<|endoftext|>")[:-1]) == sorted(
        [*clean, texts[31].removesuffix(clean[1])] * 2
    )


def test_job_does_not_overwrite_existing_table(write, run):
    vectors_path = write(
        "vectors",
        "vec_id long, embedding array<float>",
        [(0, [1.0]), (1, [0.5]), (2, [-1.0])],
    )
    result_df = run("search", "vectors", "--queries", vectors_path, "-k", "1")
    with pytest.raises(AnalysisException, match="already exists"):
        run("search", "vectors", "--queries", vectors_path)
    assert dict(collect_tuples(result_df.select("query_id", "vec_id"))) == {
        0: 1,
        1: 0,
        2: 1,
    }
