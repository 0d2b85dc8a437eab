"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm.jaccard import near_duplicates
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.packing import pack
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.pii.kinds import HIGH_CONFIDENCE_TYPES
from tillhouse.llm.pii.model import train_span_classifier
from tillhouse.llm.pii.spans import detect_pii_spans
from tillhouse.llm.search import top_inner_products
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.tokens import tokenize_into_chunks
from tillhouse.llm.toxicity import ToxicityModel, train_toxicity
from tillhouse.llm.webpages.extract import train_extractor

MIXTURE_CONFIG = {"weights": (3, 1, 2), "total_share": 1.5, "most_epochs": 2}
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenize(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` into chunks. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH, carry
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    return train_toxicity(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate cluster and number of direct matches."""
    return near_duplicates(
        read_corpus(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the high-confidence spans identified by format."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_spans = docs.select(
        "doc_id", detect_pii_spans("text", train_span_classifier(docs)).alias("found")
    )
    high_confidence = {
        kind: expr(f"filter(found, span -> span.kind = '{kind}')")
        for kind in HIGH_CONFIDENCE_TYPES
    }
    predicted = sort_array(
        F.filter("found", lambda span: ~span["kind"].isin(HIGH_CONFIDENCE_TYPES))
    )
    return doc_spans.select(
        "doc_id",
        *(
            size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in high_confidence.items()
        ),
        sha2(_format_spans(concat(*high_confidence.values())), 256).alias(
            "base_sha256"
        ),
        _format_spans(concat(*high_confidence.values(), predicted)).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents, returning removal counts and a hash of what remains."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize(read_corpus(spark, data_dir, "documents"))
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with its length in code points."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", train_extractor(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"), **MIXTURE_CONFIG)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each embedding whose ``vec_id`` is a multiple of 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10, scale=1024
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, probability and expected severity from 0 (clean) to 2 (severe)."""
    assessment = (
        build_toxicity_model(spark, data_dir).assess("text").alias("assessment")
    )
    scored_docs = read_corpus(spark, data_dir, "documents").select("doc_id", assessment)
    return scored_docs.select(
        "doc_id", "assessment.toxic", "assessment.p_toxic", "assessment.severity"
    )


# DuckDB SQL reference implementations of two queries, used in tests to validate the Spark results.

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS list
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(list) - 4, 1) + 1), lambda i: array_to_string(list[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(list) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT c.doc_id, other FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.target
)
SELECT doc_id, size AS n_shingles, (SELECT min(target) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""
