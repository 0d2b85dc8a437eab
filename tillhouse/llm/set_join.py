"""Exact set similarity join within a single task, using set-relation skipping.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Index-level skipping prunes the rest
of a block once one entry fails the filter. Answer-level skipping computes a set's overlaps incrementally from those
of a similar set, using only the tokens in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    stable_argsort,
)


def prefix_lengths(
    n_stored: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Count how many of each set's last ``n_stored`` tokens are in its prefix. Similar sets share a prefix token."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_stored - min_overlap + 1, 0, n_stored)


def _min_overlap(size: int, other_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(
        -(size + other_sizes)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class InvertedIndex:
    """Maps each token to the sets containing it. ``sets`` holds the input sets with tokens renumbered from 0."""

    def __init__(self, sets: Ragged):
        _, token_ids, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self.sets = Ragged(token_ids, sets.bounds)
        self.holders = Ragged(
            sets.owners()[stable_argsort(token_ids)], lengths_to_offsets(counts)
        )

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        return np.bincount(self.holders.take(tokens).values, minlength=self.sets.n_rows)

    def membership(self, set_id: int) -> np.ndarray:
        """Return a boolean mask of the tokens in the given set."""
        mask = np.zeros(self.holders.n_rows, bool)
        mask[self.sets.row(set_id)] = True
        return mask


class BlockIndex:
    """Inverted index of prefix tokens, with each posting list split into blocks by set size and sorted by position."""

    def __init__(self, sets: Ragged, sizes: np.ndarray, threshold: Fraction):
        lengths = prefix_lengths(sets.lengths, sizes, threshold)
        self._sizes = sizes
        self._threshold = threshold
        self._stride = sizes.max() + 1
        self._prefixes = Ragged(
            sets.values[concat_ranges(sets.bounds[:-1], lengths)],
            lengths_to_offsets(lengths),
        )
        self._positions = Ragged(
            concat_ranges(sizes - sets.lengths, lengths), self._prefixes.bounds
        )
        set_ids = self._prefixes.owners()
        tokens = self._prefixes.values
        positions = self._positions.values
        order = np.lexsort((positions, sizes[set_ids], tokens))
        set_ids, tokens = set_ids[order], tokens[order]
        starts = find_run_starts(tokens, sizes[set_ids])
        self._blocks = Ragged(set_ids, np.append(starts, len(order)))
        self._block_tokens = tokens[starts]
        self._block_sizes = sizes[set_ids[starts]]
        self._places = self._blocks.owners() * self._stride + positions[order]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the sets that share a prefix token with ``set_id`` and pass the positional filter."""
        prefix = self._prefixes.row(set_id)
        size = self._sizes[set_id]
        first_blocks = np.searchsorted(self._block_tokens, prefix)
        counts = np.searchsorted(self._block_tokens, prefix, "right") - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        min_overlap = _min_overlap(size, self._block_sizes[blocks], self._threshold)
        max_position = self._block_sizes[blocks] - min_overlap
        viable = (max_position >= 0) & (
            np.repeat(self._positions.row(set_id), counts) <= size - min_overlap
        )
        starts = self._blocks.bounds[blocks[viable]]
        stops = np.searchsorted(
            self._places, (blocks * self._stride + max_position)[viable], "right"
        )
        return np.flatnonzero(
            np.bincount(self._blocks.values[concat_ranges(starts, stops - starts)])
        )


def find_similar_sets(
    sets: Ragged, sizes: np.ndarray, threshold: Fraction, query_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set selected by ``query_mask``, with the other sets whose Jaccard similarity meets ``threshold``.

    Args:
        sets: each set's tokens in a consistent global order, omitting leading tokens unique to that set.
        sizes: the full set sizes, including omitted tokens.
    """
    inverted_index = InvertedIndex(sets)
    sets = inverted_index.sets
    block_index = BlockIndex(sets, sizes, threshold)
    pending = query_mask.copy()
    for pivot in np.flatnonzero(query_mask):
        if not pending[pivot]:
            continue
        pending[pivot] = False
        in_pivot = inverted_index.membership(pivot)
        candidates = block_index.candidates(pivot)
        candidates = candidates[candidates != pivot]
        candidate_sets = sets.take(candidates)
        overlaps = np.diff(
            lengths_to_offsets(in_pivot[candidate_sets.values])[candidate_sets.bounds]
        )
        matches = candidates[
            overlaps >= _min_overlap(sizes[pivot], sizes[candidates], threshold)
        ]
        yield pivot, matches

        pending_matches = matches[pending[matches]]
        pending[pending_matches] = False
        pivot_overlaps = (
            inverted_index.overlaps(sets.row(pivot)) if len(pending_matches) else None
        )
        for set_id in pending_matches:
            added_tokens = sets.row(set_id)[~in_pivot[sets.row(set_id)]]
            removed_tokens = sets.row(pivot)[
                ~inverted_index.membership(set_id)[sets.row(pivot)]
            ]
            overlaps = (
                pivot_overlaps
                + inverted_index.overlaps(added_tokens)
                - inverted_index.overlaps(removed_tokens)
            )
            overlaps[set_id] = 0
            yield set_id, np.flatnonzero(
                overlaps >= _min_overlap(sizes[set_id], sizes, threshold)
            )
