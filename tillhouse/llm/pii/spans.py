"""Column expressions for detecting and redacting PII in text.

Each expression operates on the full text of a single row, so all rows, including duplicates, are preserved and other
columns are unaffected.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tillhouse.llm.pii.expressions import let, prefix_scan
from tillhouse.llm.pii.kinds import HIGH_CONFIDENCE_TYPES
from tillhouse.llm.pii.labelers import candidates
from tillhouse.llm.pii.model import SpanClassifier


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def detect_pii_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """Return the PII spans in a text as ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start.

    Well-formed spans of high-confidence types are always included, even if they overlap. Spans of other types are
    included if the classifier accepts them and no preceding span contains them. Null or empty text has no spans.
    """

    def build_sort_key(span: Column) -> Column:
        is_predicted = ~span["kind"].isin(HIGH_CONFIDENCE_TYPES)
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return struct(
            start,
            (-span["end"]).alias("shorter"),
            is_predicted.alias("added"),
            kind,
            end,
        )

    def is_pii(span: Column) -> Column:
        return span["kind"].isin(HIGH_CONFIDENCE_TYPES) | (
            classifier.log_odds(span) > 0
        )

    def drop_nested_predictions(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda x, i: ~x["added"] | (x["end"] > max_ends[i])
            ),
        )

    accepted = F.filter(candidates(text), is_pii)
    pii_spans = let(
        sort_array(transform(accepted, build_sort_key)), drop_nested_predictions
    )
    return transform(
        pii_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span from :func:`detect_pii_spans` with an entity type placeholder, such as ``[EMAIL]``.

    Overlapping spans are merged and use the type of the first span. Null text returns null.
    """

    def build_redacted_text(
        bound_spans: Column, max_ends: Column, utf32: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), label),
            )

        tail = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(bound_spans, redact_segment), ""), tail)

    def replace_spans(bound_spans: Column) -> Column:
        # Fixed-width UTF-32 allows constant-time indexing. With UTF-8, every slice would scan from the start.
        encoded = encode(make_valid_utf8(text), "UTF-32")
        redacted = let(
            encoded,
            lambda utf32: let(
                _running_max_end(bound_spans),
                lambda max_ends: build_redacted_text(bound_spans, max_ends, utf32),
            ),
        )
        return coalesce(when(size(bound_spans) > 0, redacted), text)

    return let(spans, replace_spans)
