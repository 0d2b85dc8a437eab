"""Pure Python reference implementations of the corpus operators, used to verify Spark results."""

import math
import re
from collections import defaultdict
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> Fraction:
    return (
        Fraction(len(left & right), len(left | right)) if left or right else Fraction(1)
    )


def find_near_duplicates(
    docs: list[tuple], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) rows by comparing all document pairs that share a shingle."""
    sets = {doc_id: shingle_set(text, width) for doc_id, text in docs}
    inverted_index = defaultdict(set)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    neighbors = {}
    for doc_id, shingles in sets.items():
        candidates = set().union(*(inverted_index[shingle] for shingle in shingles)) - {
            doc_id
        }
        neighbors[doc_id] = [
            other
            for other in candidates
            if jaccard(shingles, sets[other]) >= Fraction(threshold)
        ]
    components = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in sets
    ]


def find_repeated_passages(docs: list[tuple], width: int = 50) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, retained bytes) after removing byte windows seen in earlier documents."""
    seen_windows, rows = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + width] = b"x" * width
        seen_windows.update(windows)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained,
            )
        )
    return rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time with best-fit decreasing and return the sequence lengths in ascending order."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def compute_mix_targets(
    sizes: dict, weights: dict, total_share: float, max_epochs: float
) -> dict:
    capped = set()
    while True:
        word_budget = total_share * sum(sizes.values()) - max_epochs * sum(
            sizes[source] for source in capped
        )
        total_weight = sum(weights[source] for source in sizes.keys() - capped) or 1
        targets = {
            source: word_budget * weights[source] / total_weight
            for source in sizes.keys() - capped
        }
        over_cap = {
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def top_inner_products(
    queries: list[tuple], candidates: list[tuple], k: int, scale: int = 1024
) -> list[tuple]:
    def quantize(rows):
        valid = [
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return {
            vec_id: [math.floor(scale * x) for x in vector] for vec_id, vector in valid
        }

    rows, candidate_vectors = [], quantize(candidates)
    for query_id, query in quantize(queries).items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_vectors.items()
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_RULE_BASED_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_rule_based_pii_spans(text: str | None) -> list[tuple]:
    """Return (type, start, end) for PII identifiable by format alone, grouped by type and ordered by start offset."""
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _RULE_BASED_PII_TYPES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
