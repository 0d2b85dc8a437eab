"""Deduplicate rows by key, within a batch and against existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftright, xxhash64

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import MAX_BROADCAST_ROWS, cache_if_small
from tillhouse.schemas import FILE_ORDER
from tillhouse.storage import materialize

# Broadcasting this many hashes takes tens of MB.
MAX_DUPLICATE_KEYS = 2_000_000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = FILE_ORDER
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each input task emits at most
    one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def count_keys(keys: DataFrame, tasks: int) -> DataFrame:
    """Return each distinct row of ``keys`` with its ``count``. Intended for mostly unique keys.

    Map-side aggregation would not shrink the shuffle, and would buffer or spill every key of an input split.
    """
    return keys.repartition(tasks, *keys.columns).groupBy(*keys.columns).count()


def drop_sparse_duplicates(
    rows: DataFrame, keys: Sequence[str], max_keys: int = MAX_DUPLICATE_KEYS
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, optimized for wide rows with mostly unique keys.

    Only rows with a duplicate key hash are shuffled. Above ``max_keys`` such hashes, falls back to a full shuffle.
    """
    key_hash = xxhash64(*keys)
    dup_hashes = materialize(
        rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1").drop("count"),
        "repeats",
    )
    if dup_hashes.count() > max_keys:
        return keep_first(rows, keys)
    join_condition = key_hash == col("_hash")
    unique, candidates = (
        rows.join(broadcast(dup_hashes), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(keep_first(candidates, keys))


def count_lines(rows: DataFrame, *keys: str) -> DataFrame:
    """Count ``rows_delivered`` and ``distinct_rows`` per source file and any additional ``keys``.

    Distinct line numbers are counted exactly using 64-bit bitmaps, so only about one row in 64 is shuffled.
    """
    block_counts = rows.groupBy("source_file", *keys, shiftright("row_num", 6)).agg(
        count("*").alias("rows"),
        expr("bit_count(bit_or(shiftleft(1L, int(row_num & 63)))) AS lines"),
    )
    return block_counts.groupBy("source_file", *keys).agg(
        F.sum("rows").alias("rows_delivered"), F.sum("lines").alias("distinct_rows")
    )


def drop_redelivered(
    rows: DataFrame,
    max_files: int = MAX_BROADCAST_ROWS,
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate redelivered source files, keeping one copy of each line.

    Redelivered files are rare, so only their rows are shuffled. Above ``max_files`` such files, all rows are.
    Pass ``line_counts`` to reuse an existing :func:`count_lines` result for ``rows``.
    """
    line_counts = count_lines(rows) if line_counts is None else line_counts
    dup_files = cache_if_small(
        line_counts.filter("rows_delivered > distinct_rows").select("source_file"),
        max_files,
    )
    if dup_files is None:
        return rows.distinct()
    unique, redelivered = (
        rows.join(broadcast(dup_files), "source_file", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(redelivered.distinct()).selectExpr(*rows.columns)


def new_rows(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    return rows.join(existing.select(*keys), list(keys), "left_anti")
