"""Top-k, row numbering, ranking and running total operators.

A window over an entire category, day or table runs in a single task. Operators that need a position for
every row avoid this by range partitioning the data into evenly sized, sorted partitions and joining a
small table of per-partition offsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import (
    broadcast_if_small,
    null_safe_left_join,
    with_group_aggregates,
)
from tillhouse.storage import COMPACT_CODEC, materialize

INDEX_PER_TASK = 2**33


def top_k(rows: DataFrame, value_col: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``value_col`` descending, breaking ties by ``ties`` ascending, nulls last."""
    return rows.orderBy(desc(value_col), *map(asc_nulls_last, ties)).limit(k)


def bottom_k(rows: DataFrame, value_col: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the bottom ``k`` rows by ``value_col`` ascending, breaking ties as in :func:`top_k`."""
    return rows.orderBy(*map(asc_nulls_last, [value_col, *ties])).limit(k)


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows per group by ``value_col``, including ties, with the rank in column ``name``.

    Each task filters to its local top ``k`` before the shuffle, so a large group is never fully sorted.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col)))
    return rows.withColumn(name, rank).filter(col(name) <= k)


def sort_with_index(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Sort ``rows`` globally and add a monotonically increasing, non-consecutive index.

    ``tasks`` sets the partition count, which Spark chooses by default. Each partition's index starts at a
    multiple of ``INDEX_PER_TASK``.
    """
    sorted_df = (
        rows.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
        if tasks
        else rows.orderBy(*order_by)
    )
    return sorted_df.withColumn(name, monotonically_increasing_id())


def _materialize_sorted_partitions(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are resampled on every action, so materialize the partitions before reading them twice.
    sorted_df = sort_with_index(rows, order_by, "_index").withColumn(
        "_slice", spark_partition_id()
    )
    return materialize(sorted_df, "slices", COMPACT_CODEC)


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Assign consecutive row numbers within each group in the given order, starting at 1."""
    sorted_df = _materialize_sorted_partitions(rows, [*group_cols, *order_by])
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        sorted_df.groupBy("_slice", *group_cols)
        .agg(count("*").alias("_rows"), F.max("_index").alias("_last"))
        .select(
            "_slice", *group_cols, (cumulative_count - col("_last")).alias("_offset")
        )
    )
    return (
        null_safe_left_join(
            sorted_df, broadcast_if_small(offsets), ["_slice", *group_cols]
        )
        .withColumn(name, col("_index") + col("_offset"))
        .drop("_slice", "_index", "_offset")
    )


def rank_rows(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str, name: str
) -> DataFrame:
    """Rank the rows of each group by ``value_col`` descending, with SQL ``RANK`` semantics.

    ``id_col`` uniquely identifies a row within its group, so a large set of ties can span multiple tasks.
    """
    numbered = number_rows(rows, group_cols, [desc(value_col), id_col], "_position")
    ranked = with_group_aggregates(
        numbered,
        [*group_cols, value_col],
        {name: (F.min, "_position")},
        spread_by=[id_col],
    )
    return ranked.withColumn(name, col(name).cast("int")).drop("_position")


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
) -> DataFrame:
    """Add each row's ``position`` in its group, the ``running_total`` of ``value_col`` and the ``group_total``."""
    sorted_df = _materialize_sorted_partitions(rows, [*group_cols, *order_by])
    # This window holds one row per range partition, so it stays small even without grouping columns.
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_slice")
    offsets = (
        sorted_df.groupBy("_slice", *group_cols)
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_slice",
            *group_cols,
            (F.sum("_rows").over(cumulative_window) - col("_rows")).alias(
                "_rows_before"
            ),
            (F.sum("_sum").over(cumulative_window) - col("_sum")).alias("_sum_before"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    partition_window = Window.partitionBy("_slice", *group_cols).orderBy("_index")
    return (
        null_safe_left_join(
            sorted_df, broadcast_if_small(offsets), ["_slice", *group_cols]
        )
        .withColumn(
            "position", col("_rows_before") + row_number().over(partition_window)
        )
        .withColumn(
            "running_total",
            col("_sum_before") + F.sum(value_col).over(partition_window),
        )
        .drop("_slice", "_index", "_rows_before", "_sum_before")
    )
