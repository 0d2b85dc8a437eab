"""Mix the sources of a corpus to target weights using systematic sampling.

Within each source, documents are sorted by size and a running total of their expected copy counts is computed. After
adding a single random offset, a document is sampled once for each integer its interval of the running total crosses.
Each copy count is therefore the expected count rounded up or down, and each source deviates from its target by less
than the size of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from tillhouse.llm.columns import restore_input_columns, nest_input_columns
from tillhouse.llm.partitions import store
from tillhouse.operators.joins import broadcast_if_small, null_safe_left_join
from tillhouse.operators.ranking import number_rows, with_running_totals

Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale for expected copy counts. Summing integers makes the result independent of summation order.
_STEPS_PER_COPY = 1 << 24


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    ranked_sources = number_rows(sources, [], [asc_nulls_last("source")], "place")
    return ranked_sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("place")


def _with_targets(
    sources: DataFrame, total_share: float, most_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing any excess over a source's epoch cap."""
    max_words = most_epochs * col("source_size")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            total_share * F.sum("source_size")
            - most_epochs * F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28,12)"))),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = max(
            words_per_weight, remaining_words / float(remaining_weight)
        )
        prev_n_capped = n_capped


def _sample_copy_counts(
    docs: DataFrame, weights: Weights, total_share: float, most_epochs: float, seed: int
) -> DataFrame:
    """Return ``docs`` nested in a ``row`` struct, with ``size``, ``source_size``, ``target`` and ``copies``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, most_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, share or number of epochs may be negative"
        )
    nested_docs = nest_input_columns(
        docs,
        source=col("source"),
        size=word_count("text"),
        tie=xxhash64("doc_id", lit(seed)),
        key=monotonically_increasing_id(),
    )
    nested_docs = store(nested_docs, "sized-documents", compression="zstd")
    sources = store(
        _assign_weights(
            nested_docs.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
        ),
        "sources",
    )
    sources = _with_targets(
        sources, float(total_share), float(most_epochs)
    ).withColumns(
        {
            "expected": expr(
                f"bigint(round(coalesce(try_divide(target, source_size), 0) * {_STEPS_PER_COPY}))"
            ),
            "offset": pmod(xxhash64("source", lit(seed)), lit(_STEPS_PER_COPY)),
        }
    )
    docs_with_targets = null_safe_left_join(
        nested_docs.drop("row"), broadcast_if_small(sources), ["source"]
    )
    copy_counts = with_running_totals(
        docs_with_targets, ["source"], ["size", "tie", "key"], "expected"
    ).selectExpr(
        "key",
        "source_size",
        "target",
        f"""(offset + running_total) DIV {_STEPS_PER_COPY}
            - (offset + running_total - expected) DIV {_STEPS_PER_COPY} AS copies""",
    )
    return nested_docs.join(copy_counts, "key")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    most_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for its ``source`` to reach its target word count in the mix.

    A null source is treated as a separate source. Null text counts as zero words, and a source with no words gets no
    copies. Ties on size are broken by a hash of ``doc_id`` and ``seed``, so results are reproducible. Every row counts
    as a document, even if its id is null or duplicated. Empty input produces empty output.

    Args:
        weights: a mapping from source name to weight, where unlisted sources get 0; or a list of weights assigned
            round-robin to the sources in code point order, nulls last.
        total_share: the size of the mix as a multiple of the corpus size.
        most_epochs: the cap on each source's target, as a multiple of its size.

    Returns:
        The rows of ``docs`` with ``size``, their source's ``source_size`` and ``target``, and ``copies``. These
        overwrite any existing columns with the same names.
    """
    return restore_input_columns(
        _sample_copy_counts(docs, weights, total_share, most_epochs, seed),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    most_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count from :func:`plan_mix`, leaving all columns unchanged."""
    docs_with_copies = _sample_copy_counts(
        docs, weights, total_share, most_epochs, seed
    )
    return restore_input_columns(
        docs_with_copies.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )
