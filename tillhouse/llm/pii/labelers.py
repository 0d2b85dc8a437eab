"""Extract candidate spans with their context, and compute their labeling function votes and shape features."""

import operator
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.pii.expressions import let, prefix_scan
from tillhouse.llm.pii.kinds import (
    HIGH_CONFIDENCE_TYPES,
    ENTITY_TYPES,
    any_of,
    match_entity_type,
)

# Words that indicate organisations, places or placeholder values, and keywords that precede non-PII numbers or codes.
NON_PERSON_WORDS = """
    Airport Bank Center Centre City College Company County Foundation Hospital Inc Institute Library Ltd Museum Prize
    School Station The University changeme placeholder redacted xxxx
""".split()
NEGATIVE_CONTEXT_WORDS = "build chapter checksum commit doi hash invoice isbn model order revision serial sha sku version".split()

_MARK, _STAND_IN = "\x01", "\x02"
_CONTEXT_CHARACTERS = 40


def _build_context_pattern(keywords: str) -> str:
    """Build a regex matching text that ends with one of ``keywords`` plus at most two more words on the same line."""
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})(?:[^\p{{L}}0-9\n]++\p{{L}}++){{0,2}}[^\p{{L}}0-9]*+\z"


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _form(span: Column) -> Column:
    return coalesce(2 * span["well_formed"].cast("int") - 1, lit(0))


def _vote_embedded_in_identifier(span: Column) -> Column:
    return _vote(
        span["before"].rlike(r"(?:[\w/#]|[0-9][ .-])\z")
        | span["after"].rlike(r"^(?:[\w/]|[.-][0-9])"),
        -1,
    )


def _vote_repetitive(span: Column) -> Column:
    return _vote(span["text"].rlike(r"^\W*+(\w)(?:\W*+\1)++$|(?i)^(\p{L}++) \2\b"), -1)


def _vote_known_value(span: Column) -> Column:
    return _vote(
        match_entity_type(
            span["kind"], lambda entity_type: span["text"].rlike(entity_type.known)
        ),
        1,
    )


def _vote_non_person(span: Column) -> Column:
    return _vote(span["text"].rlike(rf"\b{any_of(NON_PERSON_WORDS)}\b"), -1)


def _vote_positive_context(span: Column) -> Column:
    return _vote(
        match_entity_type(
            span["kind"],
            lambda entity_type: span["before"].rlike(
                _build_context_pattern(entity_type.cues)
            ),
        ),
        1,
    )


def _vote_negative_context(span: Column) -> Column:
    return _vote(
        span["before"].rlike(_build_context_pattern(any_of(NEGATIVE_CONTEXT_WORDS))), -1
    )


# Each labeling function votes 1 for PII, -1 for non-PII, or 0 to abstain.
LABELING_FUNCTIONS = {
    "regex: form": _form,
    "regex: part of a longer code": _vote_embedded_in_identifier,
    "regex: monotonous": _vote_repetitive,
    "gazetteer: known": _vote_known_value,
    "gazetteer: impersonal": _vote_non_person,
    "context: cue": _vote_positive_context,
    "context: counter-cue": _vote_negative_context,
}

# Classifier features used alongside the votes, as (span field, regex) pairs.
FEATURE_PATTERNS = (
    ("text", ".{12}"),
    ("text", ".{24}"),
    ("text", "[().-]"),
    ("text", " .* "),
    ("before", r"""[=:]["' ]*\z"""),
    ("before", r"(?:^|[.!?\n]) *\z"),
    ("after", r"""^[,"']"""),
)


def _delimit_candidates(text: Column) -> Column:
    """Return one copy of ``text`` per matching entity type, with that type's candidates wrapped in delimiters."""
    entries_by_prefilter = defaultdict(list)
    for entity_type in ENTITY_TYPES:
        delimited = regexp_replace(text, entity_type.pattern, f"{_MARK}$0{_MARK}")
        entries_by_prefilter[entity_type.needs].append(
            struct(lit(entity_type.name).alias("kind"), delimited.alias("text"))
        )
    prefiltered = (
        when(text.rlike(prefilter), array(*entries)).otherwise(array())
        for prefilter, entries in entries_by_prefilter.items()
    )
    return F.filter(concat(*prefiltered), lambda entry: entry["text"].contains(_MARK))


def _extract_candidates(type_name: Column, parts: Column) -> Column:
    """Build candidate structs from ``parts``, which alternates between unmatched text and candidates."""

    def build_candidate(ends: Column, i: Column) -> Column:
        return struct(
            type_name.alias("kind"),
            ends[i - 1].alias("start"),
            ends[i].alias("end"),
            parts[i].alias("text"),
            right(parts[i - 1], lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(parts[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            match_entity_type(
                type_name, lambda entity_type: entity_type.well_formed(parts[i])
            ).alias("well_formed"),
        )

    candidate_indices = sequence(lit(1), size(parts) - 2, lit(2))
    part_ends = prefix_scan(transform(parts, lambda part: length(part)), operator.add)
    return let(
        part_ends,
        lambda ends: transform(candidate_indices, lambda i: build_candidate(ends, i)),
    )


def candidates(text: Column | str) -> Column:
    """Return all candidate spans in ``text``, with offsets in code points. Null text yields an empty array."""
    sanitized_text = replace(
        coalesce(make_valid_utf8(text), lit("")), lit(_MARK), lit(_STAND_IN)
    )
    spans_by_type = transform(
        let(sanitized_text, _delimit_candidates),
        lambda entry: let(
            split(entry["text"], _MARK),
            lambda parts: _extract_candidates(entry["kind"], parts),
        ),
    )
    return F.filter(
        flatten(spans_by_type),
        lambda span: ~span["kind"].isin(HIGH_CONFIDENCE_TYPES) | span["well_formed"],
    )


def build_span_features(span: Column) -> Column:
    """Return a candidate's ``LABELING_FUNCTIONS`` votes, followed by a 0/1 flag for each of ``FEATURE_PATTERNS``."""
    votes = (labeling_fn(span) for labeling_fn in LABELING_FUNCTIONS.values())
    return array(
        *votes,
        *(
            span[field].rlike(pattern).cast("int")
            for field, pattern in FEATURE_PATTERNS
        ),
    )
