"""Partition sales so that a single shuffle serves both key comparison and output file layout."""

import math
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

# This many sales rows can be sorted in a few hundred MB without spilling.
ROWS_PER_SLICE = 500_000
SLICE_COLUMN = "_slice"

_PERIOD_OFFSETS_SCHEMA = pa.schema(
    {"_period": pa.string(), "_start": pa.int64(), "_rows": pa.int64()}
)


class Period(NamedTuple):
    """A date or whole month identified by ``name``, with its ``month`` partition and row count (``rows``)."""

    month: int
    name: str | None
    rows: int


def get_slice_count(rows: int) -> int:
    """Return the number of partitions needed for the given row count."""
    return max(1, math.ceil(rows / ROWS_PER_SLICE))


def in_slices(
    rows: DataFrame,
    period_column: Column,
    periods: Iterable[Period],
    key: Sequence[str],
) -> DataFrame:
    """Repartition ``rows`` by ``SLICE_COLUMN`` into single-month slices of up to roughly ``ROWS_PER_SLICE`` rows.

    A month's periods get consecutive offset ranges, and a row's offset within its period is a hash of its ``key``.
    Low-volume days share a slice, high-volume days span several, and rows with the same period and key are colocated.
    """
    offsets, offset = [], 0
    for _, month_periods in groupby(
        sorted(periods, key=lambda p: (p.month, p.name or "")), lambda p: p.month
    ):
        offset += -offset % ROWS_PER_SLICE
        for period in month_periods:
            offsets.append(
                {"_period": period.name, "_start": offset, "_rows": period.rows}
            )
            offset += period.rows
    offsets_df = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, _PERIOD_OFFSETS_SCHEMA)
    )
    slice_id = expr(
        f"int((_start + pmod(xxhash64({', '.join(key)}), _rows)) DIV {ROWS_PER_SLICE})"
    )
    joined_df = rows.join(
        broadcast(offsets_df), period_column.eqNullSafe(col("_period")), "left"
    )
    return (
        joined_df.withColumn(SLICE_COLUMN, slice_id)
        .drop(*_PERIOD_OFFSETS_SCHEMA.names)
        .repartitionById(get_slice_count(offset), SLICE_COLUMN)
    )
