"""Command-line interface for the corpus operators. Each job reads Parquet tables and writes one new Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.fingerprints import MinHasher
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.pii.model import train_span_classifier
from tillhouse.llm.pii.spans import detect_pii_spans, redact
from tillhouse.llm.search import top_inner_products
from tillhouse.llm.tokens import tokenize_into_chunks
from tillhouse.llm.toxicity import drop_toxic, train_toxicity
from tillhouse.llm.urls import Blocklist, Rule, classify_urls
from tillhouse.llm.webpages.extract import train_extractor
from tillhouse.session import build_session

Job = Callable[[DataFrame, argparse.Namespace], DataFrame]


def _filter_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out pages whose URL is blocked by a rule or the blocklist."""
    rules = [
        Rule.parse(verdict, pattern)
        for verdict in ("allow", "block")
        for pattern in getattr(args, verdict)
    ]
    classified = classify_urls(
        pages, Blocklist(pages.sparkSession.read.parquet(args.blocklist)), rules
    )
    return classified.filter("verdict = 'allow'")


def _extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Extract the main text of each web page as a document."""
    return pages.select(
        col("page_id").alias("doc_id"),
        "url",
        train_extractor(pages).main_text("html").alias("text"),
    )


def _drop_toxic(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity(docs, docs.sparkSession.read.parquet(args.labels), args.grade),
    )


def _deduplicate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, args.threshold, args.shingle_words)


def _cut_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(docs, args.min_bytes).select(
        "doc_id", "text"
    )
    return docs.drop("text").join(deduplicated, "doc_id")


def _redact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each PII span with its entity type."""
    return docs.withColumn(
        "text", redact("text", detect_pii_spans("text", train_span_classifier(docs)))
    )


def _fingerprint(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute a MinHash fingerprint of each document for similarity estimation."""
    return docs.select(
        "doc_id",
        MinHasher(args.bins, args.bits).fingerprint("text").alias("fingerprint"),
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Resample documents according to their source weights."""
    return mix_sources(
        docs, dict(args.weight), args.total_share, args.most_epochs, args.seed
    )


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return assemble_sequences(
        pack(
            tokenize_into_chunks(docs, args.tokenizer, args.end_id, args.tokens),
            args.tokens,
        )
    )


def _search(candidates: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the highest inner product for each query."""
    return top_inner_products(
        candidates.sparkSession.read.parquet(args.queries), candidates, args.k
    )


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Job) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a path that does not exist yet")
        return subparser.add_argument

    add_option = add_command("filter-urls", _filter_urls)
    add_option("--blocklist", required=True, help="a table with the column url")
    add_option("--allow", action="append", default=[], metavar="HOST/PATH")
    add_option("--block", action="append", default=[], metavar="HOST/PATH")

    add_command("extract", _extract)

    add_option = add_command("drop-toxic", _drop_toxic)
    add_option(
        "--labels",
        required=True,
        help="a table of doc_id and a grade, where 0 is clean",
    )
    add_option("--grade", default="toxic", help="the column with the grade")

    add_option = add_command("deduplicate", _deduplicate)
    add_option("--threshold", type=float, default=0.75)
    add_option("--shingle-words", type=int, default=5)

    add_option = add_command("cut-repeats", _cut_repeats)
    add_option("--min-bytes", type=int, default=50)

    add_command("redact", _redact)

    add_option = add_command("fingerprint", _fingerprint)
    add_option("--bins", type=int, default=MinHasher.bins)
    add_option("--bits", type=int, default=MinHasher.bits)

    add_option = add_command("mix", _mix)
    add_option(
        "--weight",
        type=_parse_source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option("--total-share", type=float, default=1.0)
    add_option("--most-epochs", type=float, default=2.0)
    add_option("--seed", type=int, default=0)

    add_option = add_command("pack", _pack)
    add_option(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    add_option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add_option("--tokens", type=int, default=1024, help="the length of a sequence")

    add_option = add_command("search", _search)
    add_option("--queries", required=True, help="a table of vec_id and embedding")
    add_option("-k", type=int, default=10)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(build_session().read.parquet(args.input), args).write.parquet(args.output)
