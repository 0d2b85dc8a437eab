"""Pack document pieces into training sequences using best-fit decreasing bin packing.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Best fit depends only on piece
lengths, so the whole corpus is planned from its length histogram, placing equal-length pieces in batches.
The plan's size depends only on the sequence length. Spark numbers the pieces of each length and joins them to the
plan, which gives exactly the same packing as a single sequential pass over all pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import restore_input_columns, nest_input_columns
from tillhouse.llm.partitions import store
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import number_rows


class Placement(NamedTuple):
    """Assignment of pieces ``[first, stop)`` of one ``length`` to consecutive sequences from ``first_sequence``.

    Every sequence receives ``each`` pieces and already contains ``used`` tokens.
    """

    length: int
    first: int
    stop: int
    first_sequence: int
    each: int
    used: int


class _OpenSequences:
    """Ranges of sequence ids indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[range]] = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._with_room[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the least free space that still fits ``length``, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._with_room[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign ``length_counts[length]`` pieces of each length to their best-fit sequences, longest pieces first."""
    open_sequences = _OpenSequences(capacity)
    n_sequences = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequence_ids = best_fit or (
                capacity,
                range(n_sequences, n_sequences + n_remaining),
            )
            # Adding a piece only reduces free space, so a sequence stays the best fit until this length no longer fits.
            per_sequence = min(free_space // length, n_remaining)
            assigned_ids = sequence_ids[: n_remaining // per_sequence]
            yield Placement(
                length,
                n_placed,
                n_placed + per_sequence * len(assigned_ids),
                assigned_ids.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed += per_sequence * len(assigned_ids)
            open_sequences.add(free_space - per_sequence * length, assigned_ids)
            if best_fit:
                open_sequences.add(free_space, sequence_ids[len(assigned_ids) :])
            else:
                n_sequences = assigned_ids.stop


def pack(
    pieces: DataFrame,
    capacity: int,
    id_columns: Sequence[str] = ("doc_id", "piece"),
    copies: str | None = None,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Ties on ``length`` are broken by a hash of ``id_columns``, so results are reproducible. Duplicate rows are packed
    separately. Pieces with a null or non-positive length use no space and get nulls in both columns. All input columns
    are preserved, except that any existing ``sequence_id`` or ``offset`` is overwritten. Empty input produces empty
    output.

    Args:
        copies: name of a column giving how many times to pack each piece. A piece's tokens are then shuffled once for
            all its copies.

    Raises:
        ValueError: if a piece is longer than ``capacity``.
    """
    nested_pieces = nest_input_columns(
        pieces,
        length=col("length").cast("long"),
        copies=col(copies) if copies else lit(1),
        tie=xxhash64(*id_columns),
        key=monotonically_increasing_id(),
    )
    nested_pieces = store(nested_pieces, "pieces", compression="zstd")
    piece_copies = (
        nested_pieces.filter("length > 0 AND copies > 0")
        .selectExpr("key", "length", "tie", "explode(sequence(1, copies)) AS copy")
        .selectExpr("key", "length", "xxhash64(tie, copy) AS tie")
    )
    length_counts = dict(
        piece_copies.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in length_counts:
        raise ValueError(
            f"{length_counts[capacity + 1]} pieces are longer than a sequence of {capacity} tokens"
        )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [
            placement._asdict()
            for placement in best_fit_decreasing(length_counts, capacity)
        ],
        schema,
    )
    assignments = (
        number_rows(piece_copies, ["length"], ["tie", "key"], "number")
        .join(broadcast_if_small(pieces.sparkSession.createDataFrame(plan)), "length")
        .filter("number > first AND number <= stop")
        .selectExpr(
            "key",
            "first_sequence + (number - 1 - first) DIV each AS sequence_id",
            "used + (number - 1 - first) % each * length AS offset",
        )
    )
    return restore_input_columns(
        nested_pieces.join(assignments, "key", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
