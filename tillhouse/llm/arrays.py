"""NumPy utilities for vectorized processing of variable-length rows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Small enough that a slice's temporary arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` by the low 32 bits. Sorting packed value-index words is several times faster."""
    packed = values.astype(np.uint64) << 32
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed.view(np.int64)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each offset of ``data`` as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: ArrowColumn, dtype: type = np.uint8) -> "Ragged":
        """View a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Iterable["Ragged"]) -> "Ragged":
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))

    def to_arrow(self) -> pa.Array:
        """Convert the rows to a binary column, which Spark transfers much faster than numeric arrays."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def slices(
        self, target_bytes: int = _SLICE_BYTES
    ) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield one or more ``(row slice, batch)`` pairs of about ``target_bytes`` each, without splitting rows."""
        starts = find_run_starts(
            self.bounds[:-1] * self.values.itemsize // target_bytes
        ).tolist() or [0]
        for start, stop in zip(starts, [*starts[1:], self.n_rows]):
            offsets = self.bounds[start : stop + 1]
            yield slice(start, stop), Ragged(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
