"""Vectorized 64-bit hashing of words and shingles, computed on the raw bytes of batches of UTF-8 texts."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    ODD_MULTIPLIER,
    Ragged,
    sliding_uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in a batch. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and the control characters from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(texts: Ragged, word_mask: np.ndarray) -> WordSpans:
    """Find the maximal runs of bytes selected by ``word_mask`` within each text."""
    is_start = word_mask.copy()
    is_end = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    is_end[:-1] &= ~word_mask[1:]
    inner_bounds = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(word_mask))]
    is_start[inner_bounds], is_end[inner_bounds - 1] = (
        word_mask[inner_bounds],
        word_mask[inner_bounds - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts,
        np.flatnonzero(is_end) + 1 - starts,
        np.searchsorted(starts, texts.bounds),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    blocks = sliding_uint64_windows(data)
    hashes = mix64(
        (blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * ODD_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = mix64(
            blocks[starts[span_ids] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tails + offsets.astype(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return hashes


def shingles(texts: Ragged, width: int) -> Ragged:
    """Hash each text's shingles of ``width`` words, in order. A shorter text with at least one word yields one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data = texts.values
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    words = find_words(texts, ~is_space(data))
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    text_starts = words.bounds[:-1] + np.arange(texts.n_rows) * width
    padded = np.zeros(len(words.starts) + (texts.n_rows + 1) * width, np.uint64)
    padded[concat_ranges(text_starts, n_words)] = hash_spans(
        lowercased, words.starts, words.lengths
    )
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift - width]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return Ragged(
        mix64(rolling_hashes[concat_ranges(text_starts, n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def _deduplicate_within_rows(rows: Ragged) -> Ragged:
    values, bounds = rows
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(values[unique_indices], np.searchsorted(unique_indices, bounds))


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct :func:`shingles`, in ascending order."""
    return Ragged.concatenate(
        _deduplicate_within_rows(shingles(batch, width)) for _, batch in texts.slices()
    )
