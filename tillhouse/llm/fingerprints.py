"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts over word shingles.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and Zhang, "One Permutation
Hashing", 2012). An empty bin copies the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Only the low bits of each bin are stored, and the
estimator corrects for the resulting collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.arrays import ODD_MULTIPLIER, Ragged, mix64
from tillhouse.llm.words import shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


def _build_densification_order(n_bins: int) -> np.ndarray:
    """Build the probe order matrix, where entry ``[source, bin]`` is ``rank * n_bins + source``.

    ``rank`` is the position of ``source`` in the probe sequence of ``bin``. Only the first probe of each source
    matters, and those occur in random order, so each sequence is a permutation that starts at the bin itself.
    """
    sort_keys = mix64(
        np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * ODD_MULTIPLIER
    ).reshape(n_bins, n_bins)
    np.fill_diagonal(sort_keys, 0)
    order = (
        sort_keys.argsort(axis=0).argsort(axis=0) * n_bins + np.arange(n_bins)[:, None]
    )
    return order.astype(np.min_scalar_type(n_bins * n_bins - 1))


@dataclass(frozen=True)
class MinHasher:
    """Compute MinHash fingerprints of ``bins`` values of ``bits`` bits each, packed into an array of 64-bit integers.

    The defaults use 128 bytes per text and give a standard error of at most 0.035. Both methods return column
    expressions: they need no shuffle, preserve all rows including duplicates, and leave other columns unchanged.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and bins times bits a multiple of 64"
            )

    def _pack(self, texts: Ragged, probe_order: np.ndarray) -> np.ndarray:
        hashes = shingles(texts, self.shingle_words)
        min_hashes = np.full((texts.n_rows, self.bins), _EMPTY_BIN, np.uint64)
        bin_ids = ((hashes.values >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        np.minimum.at(
            min_hashes.ravel(), hashes.owners() * self.bins + bin_ids, hashes.values
        )
        is_filled = min_hashes != _EMPTY_BIN
        for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
            min_hashes[row] = min_hashes[
                row, probe_order[is_filled[row]].min(axis=0) % self.bins
            ]
        # Rehash with a per-bin salt; otherwise one collision would repeat in every bin densified from the same source.
        low_bits = (
            mix64(min_hashes + np.arange(self.bins, dtype=np.uint64) * ODD_MULTIPLIER)
            & (1 << self.bits) - 1
        )
        lanes = low_bits.reshape(-1, 64 // self.bits) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(lanes, axis=1).view(np.int64)

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text. Null, empty and whitespace-only texts share one fingerprint."""
        length = self.bins * self.bits // 64

        @arrow_udf("array<bigint>")
        def min_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            probe_order = _build_densification_order(self.bins)
            for texts in batches:
                packed = np.concatenate(
                    [
                        self._pack(part, probe_order)
                        for _, part in Ragged.from_arrow(texts).slices()
                    ]
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1, dtype=np.int32) * length, packed
                )

        return min_hash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. The result is null if either is null."""
        lane_lsb_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        lane_lsb_mask = lit(int(np.uint64(lane_lsb_mask).view(np.int64))).cast("long")

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for level in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << level)
                )
            return bit_count(diff_bits.bitwiseAND(lane_lsb_mask))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins),
            lit(0),
            lambda acc, count: acc + count,
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
