"""Corpus pipeline that filters, deduplicates, redacts, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is written as Parquet
to the shared checkpoint directory and read back, so executor loss never causes an earlier stage to be recomputed.

Every stage processes texts in full and returns an empty result for empty input. All stages but the last pass extra
columns through unchanged, regardless of their names; the last stage ignores them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, crc32, length

from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.partitions import store
from tillhouse.llm.pii.model import train_span_classifier
from tillhouse.llm.pii.spans import detect_pii_spans, redact
from tillhouse.llm.queries import (
    MIXTURE_CONFIG,
    SEQUENCE_LENGTH,
    tokenize,
    build_toxicity_model,
)
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Classification depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate cluster.

    Texts that are null or contain no words never match other texts, so they are all kept. Duplicate rows are reduced
    to one, and rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def with_personal_data_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder for its type and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text remains null and gets a null ``n_chars``.
    """
    redacted_text = redact(
        "text", detect_pii_spans("text", train_span_classifier(docs))
    )
    return docs.withColumn("text", redacted_text).withColumn(
        "n_chars", length("text").cast("long")
    )


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each document zero, one or two times with the same ID.

    Null is treated as a separate source, null texts count as zero words, and duplicate rows are sampled separately.
    """
    return mix_sources(docs, **MIXTURE_CONFIG)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids``, ``sequence_id`` and sequence ``offset``.

    Duplicate rows are tokenized once and packed once per occurrence. A null or empty text yields only the EOS token.
    """
    distinct_docs = docs.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    chunks = tokenize(distinct_docs, carry=["doc_id", "copies"]).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack(chunks, SEQUENCE_LENGTH, copies="copies").drop("copies")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", with_personal_data_redacted),
    ("source_mix", mixed_to_target_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Write the training sequences of a corpus as a new Parquet table."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
