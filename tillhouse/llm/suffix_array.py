"""Suffix array and permuted longest common prefix (PLCP) array construction for one shard of text.

Sorting uses SA-IS, from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
A suffix is S-type if it is smaller than the suffix starting one position later, and L-type if it is larger.
An LMS (leftmost S-type) suffix is an S-type suffix immediately preceded by an L-type suffix.
"""

import numpy as np

from tillhouse.llm.arrays import (
    sliding_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    stable_argsort,
)

_PENDING = -1
# With fewer ready slots than this, a scalar loop is faster than vectorized operations.
_MIN_FRONTIER_SIZE = 48
_STEPS_PER_BATCH = 256


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The last suffix is L-type because the empty suffix sorts first."""
    run_starts = find_run_starts(text)
    is_s_run = np.append(text[run_starts[1:]] > text[run_starts[:-1]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(text)))


def _scan(slots: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``slots`` in order, inserting each suffix's predecessor at the head of its bucket, if it has one.

    All slots before the next pending slot are final, so they can be processed as one vectorized batch with the same
    result as a sequential scan.
    """
    slots_view = memoryview(slots)
    buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)
    offset, window_size = 0, _STEPS_PER_BATCH
    while offset < len(slots):
        window = slots[offset : offset + window_size]
        n_ready = int(window.argmin())
        if window[n_ready] != _PENDING:
            n_ready = len(window)
        window_size = max(_STEPS_PER_BATCH, 3 * n_ready)
        if n_ready < _MIN_FRONTIER_SIZE:
            for suffix in slots_view[offset : offset + _STEPS_PER_BATCH]:
                bucket = buckets_view[suffix]
                if bucket >= 0:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            offset += _STEPS_PER_BATCH
            continue
        buckets = prev_buckets[window[:n_ready]]
        # Entries with bucket -1 sort last and are dropped by the slice.
        order = stable_argsort(buckets)[: np.count_nonzero(buckets >= 0)]
        buckets = buckets[order]
        target_slots = (
            heads[buckets] + np.arange(len(order)) - buckets.searchsorted(buckets)
        )
        slots[target_slots] = window[order] - 1
        np.add.at(heads, buckets, 1)
        offset += n_ready


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from ``lms_positions``, which must be grouped by first symbol."""
    size = len(text)
    counts = np.bincount(text)
    bounds = lengths_to_offsets(counts)
    n_l_type = np.bincount(text[~is_s_type], minlength=len(counts))
    n_lms = np.bincount(text[lms_positions], minlength=len(counts))
    is_l_slot = np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([n_l_type, counts - n_l_type]).ravel(),
    )
    prev_buckets = np.full(size, -1, text.dtype)

    # L-type suffixes fill their buckets from the left. Suffix 0 induces nothing, so it is used to mark unused slots.
    slots = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    slots[concat_ranges(bounds[1:] - n_lms, n_lms)] = lms_positions
    heads = bounds[:-1].copy()
    slots[heads[text[-1]]] = size - 1
    heads[text[-1]] += 1
    prev_buckets[1:] = np.where(is_s_type[:-1], -1, text[:-1])
    _scan(slots, prev_buckets, heads)

    # S-type suffixes fill their buckets from the right, so run the same scan on the reversed array.
    slots = np.where(is_l_slot, slots, _PENDING)[::-1].copy()
    prev_buckets[1:] = np.where(is_s_type[:-1], text[:-1], -1)
    _scan(slots, prev_buckets, size - bounds[1:])
    return slots[::-1]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Rank the substrings from each LMS position to the next. Equal substrings get the same rank."""
    lms_index = np.empty(len(text), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    sorted_indices = lms_index[sorted_lms]
    # The last substring reaches the end of the text and is unique. A sentinel length of 0 prevents it from matching.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[sorted_indices]
    equals_prev = np.append(False, lengths[1:] == lengths[:-1])
    active_pairs = np.flatnonzero(equals_prev)
    depth = 0
    while len(active_pairs):
        equal = (
            text[sorted_lms[active_pairs] + depth]
            == text[sorted_lms[active_pairs - 1] + depth]
        )
        equals_prev[active_pairs[~equal]] = False
        depth += 1
        active_pairs = active_pairs[equal & (lengths[active_pairs] > depth)]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[sorted_indices] = np.cumsum(~equals_prev) - 1
    return ranks


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of ``text`` in lexicographic order. Symbols are bytes or small ranks."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    text = text.astype(np.promote_types(text.dtype, np.int8), copy=False)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    order = _induced_sort(
        text, is_s_type, lms_positions[stable_argsort(text[lms_positions])]
    )
    if len(lms_positions) < 2:
        return order
    ranks = _rank_lms_substrings(text, lms_positions, order[is_lms[order]])
    order = (
        stable_argsort(ranks)
        if ranks.max() == len(ranks) - 1
        else build_suffix_array(ranks)
    )
    return _induced_sort(text, is_s_type, lms_positions[order])


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the common prefix length in bytes of each suffix and its predecessor in ``suffix_array``.

    Bytes are compared only at irreducible positions. Every other value is the previous position's value minus one.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int32)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[suffix_array[0]], prev_suffix[suffix_array[1:]] = (
        size,
        suffix_array[:-1],
    )
    reducible = np.append(
        False,
        (prev_suffix[1:] == prev_suffix[:-1] + 1)
        & (data[:-1] == data[prev_suffix[1:] - 1]),
    )
    blocks = sliding_uint64_windows(data)
    ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(~reducible).astype(np.int32)
    pos, prev_pos = starts, prev_suffix[starts]
    while len(starts):
        diff_bits = blocks[pos] ^ blocks[prev_pos]
        equal_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(pos, prev_pos),
        )
        ends[starts] = pos + equal_bytes
        full_match = equal_bytes == 8
        starts = starts[full_match]
        pos = pos[full_match] + 8
        prev_pos = prev_pos[full_match] + 8
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)
