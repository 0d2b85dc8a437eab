"""Toxicity scoring with ordinal regression on bag-of-words features.

Each text is tokenized into lowercase words and their prefixes, so a stem learned from some word forms generalizes to
the others, in any language. Each term yields two features: log count and density. There is no built-in word list.
Spark selects the terms that separate toxic from clean examples, and the regression fits their weights with an adaptive
elastic net (Zou and Zhang, 2009): the more likely a term is to correlate with toxicity by chance, the more heavily its
weight is penalized. This matters most when labels are scarce.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    make_valid_utf8,
    xxhash64,
)

from tillhouse.llm.arrays import (
    ArrowColumn,
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    stable_argsort,
)
from tillhouse.llm.ordinal import SparseFeatures, fit_cumulative_logit, sigmoid
from tillhouse.llm.partitions import store
from tillhouse.llm.words import find_words, hash_spans

_STEM_BYTES = range(3, 9)
# A term ID is the high bits of a hash, leaving the low bits free to pack in the row index within a slice of texts.
_ROW_BITS = 24
# Density is the term count per this many words. Shorter texts are treated as having this length.
_DENSITY_WORDS = 100
_MAX_DENSITY = 2.0
# Roughly the highest log-likelihood ratio expected by chance among a thousand or so terms.
# A term with this ratio gets the base penalty.
_CHANCE_LLR = 8.0
_L2_PENALTY = 0.1


class _TermCounts(NamedTuple):
    """Sparse document-term counts: row index, vocabulary index, term count and the document's word count."""

    row: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    words: np.ndarray

    def features(self) -> np.ndarray:
        density = (
            self.occurrences * _DENSITY_WORDS / np.maximum(self.words, _DENSITY_WORDS)
        )
        return np.stack([np.log1p(self.occurrences), np.minimum(density, _MAX_DENSITY)])


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of a-z, 0-9 and non-ASCII bytes, excluding the symbol ranges U+0080-U+00BF and U+2000-U+2FFF."""
    mask = (
        ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def _extract_terms(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term ID and row index of every term occurrence, and the word count of each text."""
    words = find_words(texts, _is_word_byte(texts.values))
    word_rows = Ragged(words.starts, words.bounds).owners()
    hashes = [hash_spans(texts.values, words.starts, words.lengths)]
    term_rows = [word_rows]
    for length in _STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= length)
        hashes.append(
            ~hash_spans(
                texts.values,
                words.starts[long_enough],
                np.full(len(long_enough), length),
            )
        )
        term_rows.append(word_rows[long_enough])
    return (
        (np.concatenate(hashes) >> _ROW_BITS).view(np.int64),
        np.concatenate(term_rows),
        np.diff(words.bounds),
    )


def _iter_lowercase_slices(
    texts: ArrowColumn, max_bytes: int
) -> Iterator[tuple[int, Ragged]]:
    for rows, _ in Ragged.from_arrow(texts).slices(max_bytes):
        yield rows.start, Ragged.from_arrow(pc.utf8_lower(texts[rows]))


def _count_terms(texts: ArrowColumn, vocabulary: np.ndarray) -> _TermCounts:
    chunk_counts = []
    for row_offset, chunk in _iter_lowercase_slices(texts, 1 << 18):
        terms, rows, n_words = _extract_terms(chunk)
        indices = (
            pc.index_in(pa.array(terms), pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        pairs, counts = np.unique(
            rows[indices >= 0] * len(vocabulary) + indices[indices >= 0],
            return_counts=True,
        )
        rows, indices = np.divmod(pairs, len(vocabulary))
        chunk_counts.append((row_offset + rows, indices, counts, n_words[rows]))
    return _TermCounts(*map(np.concatenate, zip(*chunk_counts)))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Ordinal regression model with two ``weights`` per ``vocabulary`` term and ``thresholds`` between ``grades``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, texts: ArrowColumn) -> np.ndarray:
        """Return each text's predicted probability distribution over ``grades``."""
        counts = _count_terms(texts, self.vocabulary)
        scores = np.bincount(
            counts.row,
            (self.weights[:, counts.term] * counts.features()).sum(axis=0),
            len(texts),
        )
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), prepend=0.0, append=1.0
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of expected ``severity``, ``p_toxic`` (the probability of a grade above 0) and ``toxic``.

        ``toxic`` is true when ``p_toxic`` exceeds 0.5. Null and empty texts have no terms, so they get the model's
        lowest severity. This is a column expression: it preserves all rows and leaves other columns unchanged.
        """

        @arrow_udf("struct<severity: double, p_toxic: double, toxic: boolean>")
        def toxicity(texts: pa.Array) -> pa.Array:
            probabilities = self.chances(texts)
            p_toxic = probabilities[:, self.grades > 0].sum(axis=1)
            fields = {
                "severity": probabilities @ self.grades,
                "p_toxic": p_toxic,
                "toxic": p_toxic > 0.5,
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return toxicity(make_valid_utf8(text))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_rows: int
) -> DataFrame:
    """Sample ``text`` and ``grade`` for up to ``max_rows`` labeled documents, deduplicated to the highest grade."""
    graded = labels.select("doc_id", col(grade_col).cast("int").alias("grade")).dropna()
    sample = (
        graded.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return store(
        texts.filter("text <> ''").groupBy("text").agg(F.max("grade").alias("grade")),
        "toxicity-examples",
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["grade"].to_numpy() > 0
        for row_offset, chunk in _iter_lowercase_slices(batch["text"], 1 << 21):
            terms, rows, _ = _extract_terms(chunk)
            pairs = np.sort(terms << _ROW_BITS | rows)
            pairs = pairs[find_run_starts(pairs)]
            terms = pairs.view(np.uint64) >> _ROW_BITS
            in_toxic_doc = is_toxic[row_offset + pairs % (1 << _ROW_BITS)]
            starts = find_run_starts(terms)
            yield pa.record_batch(
                {
                    "term": terms[starts].view(np.int64),
                    "texts": np.diff(starts, append=len(terms)),
                    "toxic": np.add.reduceat(in_toxic_doc, starts, dtype=np.int64),
                }
            )


def _select_toxic_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most significant terms among those that more than double the odds of a text being toxic.

    Returns:
        The terms and their log-likelihood ratios against the null hypothesis of independence from toxicity.
    """
    if toxic_rate in (0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    prior = f"{toxic_rate}D"
    llr_expr = f"toxic * ln(toxic / texts / {prior}) + if(clean = 0, 0, clean * ln(clean / texts / (1 - {prior})))"
    top_terms = (
        examples.mapInArrow(
            _count_document_frequencies, "term long, texts long, toxic long"
        )
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum("toxic").alias("toxic"),
            expr("sum(texts - toxic) AS clean"),
        )
        .filter(f"toxic > 1 AND toxic * (1 - {prior}) > 2 * clean * {prior}")
        .select("term", expr(llr_expr).alias("surprise"))
        .orderBy(desc("surprise"), "term")
        .take(max_terms)
    )
    return np.array([row.term for row in top_terms], np.int64), np.array(
        [row.surprise for row in top_terms]
    )


def _collect_term_counts(
    examples: DataFrame, keys: np.ndarray, vocabulary: np.ndarray
) -> _TermCounts:
    """Collect vocabulary term counts to the driver, indexing each example by its position in the sorted ``keys``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _count_terms(batch["text"], vocabulary)
            yield pa.record_batch(
                counts._replace(row=batch["key"].to_numpy()[counts.row])._asdict()
            )

    table = examples.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in _TermCounts._fields)
    ).toArrow()
    counts = _TermCounts(
        *(column.to_numpy() for column in table.sort_by("row").columns)
    )
    return counts._replace(row=np.searchsorted(keys, counts.row))


def _fit(
    vocabulary: np.ndarray,
    counts: _TermCounts,
    grades: np.ndarray,
    penalties: np.ndarray,
) -> ToxicityModel:
    order = stable_argsort(counts.term)
    doc_freqs = np.bincount(counts.term, minlength=len(vocabulary))
    rows_by_feature = Ragged(
        np.tile(counts.row[order], 2), lengths_to_offsets(np.tile(doc_freqs, 2))
    )
    classes, levels = np.unique(grades, return_inverse=True)
    features = SparseFeatures(rows_by_feature, counts.features()[:, order].ravel())
    weights, thresholds = fit_cumulative_logit(
        features, levels, np.tile(penalties, 2), _L2_PENALTY
    )
    weights = weights.reshape(2, len(vocabulary))
    used = weights.any(axis=0)
    return ToxicityModel(
        vocabulary[used],
        weights[:, used],
        thresholds,
        classes if len(classes) else np.zeros(1, int),
    )


def _infer_severity_grades(
    vocabulary: np.ndarray,
    counts: _TermCounts,
    labels: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Assign grade 2 to toxic examples with an above-median count of the terms selected by a binary fit."""
    is_predictive = np.isin(
        vocabulary, _fit(vocabulary, counts, labels, penalties).vocabulary
    )
    toxic_term_counts = np.bincount(
        counts.row, counts.occurrences * is_predictive[counts.term], len(labels)
    )
    return labels * (
        1 + (toxic_term_counts > np.median(toxic_term_counts[labels == 1]))
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Train a severity model on the integer grades in the ``grade_col`` column of ``labels``, where 0 is clean.

    Binary labels carry no severity, so their toxic examples are graded 1 (mild) or 2 (severe) by toxic term count.
    Labels with no grade or text are ignored, and duplicates keep their highest grade. With no examples, the model
    predicts clean for every text. With a single distinct grade, it always predicts that grade.

    Args:
        max_examples: maximum number of labeled documents to train on, sampled by a hash of ``doc_id``.
        max_terms: maximum number of candidate terms. Together with ``max_examples``, this bounds training memory.
        l1_penalty: base L1 penalty, applied to a term whose association with toxicity is at the chance threshold.
    """
    examples = _sample_examples(docs, labels, grade_col, max_examples).withColumn(
        "key", xxhash64("text")
    )
    keys, grades = (
        column.to_numpy()
        for column in examples.select("key", "grade").toArrow().sort_by("key").columns
    )
    vocabulary, llrs = _select_toxic_terms(
        examples, np.count_nonzero(grades > 0) / max(len(grades), 1), max_terms
    )
    penalties = l1_penalty * (_CHANCE_LLR / llrs) ** 2
    counts = _collect_term_counts(examples, keys, vocabulary)
    if set(grades) == {0, 1}:
        grades = _infer_severity_grades(vocabulary, counts, grades, penalties)
    return _fit(vocabulary, counts, grades, penalties)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows whose ``text`` the model classifies as toxic, preserving all columns."""
    return docs.filter(~model.assess("text")["toxic"])
