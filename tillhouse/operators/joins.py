"""Skew-resistant joins that distribute hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. The lookup
tables here come from an aggregate or a window on the join key, which prevents that, so the joins are salted.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tillhouse.storage import materialize

ROWS_PER_SALT = 100_000
MAX_BROADCAST_ROWS = 100_000

_SAMPLED_ROWS_PER_SALT = 200
# Any key outside the top 100 has under 1% of the rows, and AQE can split it in a salted join.
_MAX_HOT_KEYS = 100
_MAX_SALTS = 50_000
_GROUP_SALTS = 4096


def cache_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Eagerly collect a narrow DataFrame into an in-memory copy, or return ``None`` if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows <= max_rows
        else None
    )


def cache_or_materialize(df: DataFrame) -> DataFrame:
    """Compute a narrow DataFrame for reuse: cache it in memory if small, otherwise materialize it to storage."""
    cached = cache_if_small(df)
    return materialize(df, "held") if cached is None else cached


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Compute a narrow DataFrame for the right side of a join: broadcast it if small, otherwise materialize it."""
    cached = cache_if_small(df, max_rows)
    return materialize(df, "lookup") if cached is None else broadcast(cached)


def _left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_equals: Callable[[Column, Column], Column],
    condition: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    if tasks is not None:
        left = left.repartition(tasks, *keys)
        right = right.repartition(tasks, *keys)
    aliases = {key: f"_their_{key}" for key in keys}
    predicates = [
        key_equals(col(key), col(right_key)) for key, right_key in aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, predicates), "left"
    ).drop(*aliases.values())


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on ``keys`` using null-safe equality."""
    return _left_join(left, right, keys, equal_null)


def _estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> dict[int, int]:
    """Estimate from a sample how many salt buckets each hot key needs, keyed by the key's hash."""
    top_keys = (
        df.sample(min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt), seed=1)
        .groupBy(xxhash64(*keys))
        .count()
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    bucket_size = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
    return {
        key: min(math.ceil(count / bucket_size), _MAX_SALTS)
        for key, count in top_keys
        if count > bucket_size
    }


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    skew_like: DataFrame | None = None,
    condition: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join ``left`` with ``right``, salting each hot key into buckets of about ``rows_per_salt`` rows.

    Only rows of ``right`` with a hot key are replicated. Hot key detection affects performance, never the
    result.

    Args:
        spread_by: columns of ``left`` that vary within a key. Salts are hashed from them rather than drawn
            at random, so partitioning is deterministic across task retries.
        skew_like: a DataFrame with the same key distribution that is cheaper to sample than ``left``.
        condition: an additional join condition, such as a validity period.
        tasks: the number of partitions for the sort and join. By default Spark decides.
    """
    salt_counts = _estimate_salt_counts(
        left if skew_like is None else skew_like, keys, rows_per_salt
    )
    if not salt_counts:
        return _left_join(left, right, keys, operator.eq, condition, tasks)
    counts_by_hash = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    n_salts = coalesce(try_element_at(counts_by_hash, xxhash64(*keys)), lit(1))
    salted = left.withColumn("_salt", pmod(xxhash64(*spread_by), n_salts).cast("int"))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return _left_join(
        salted, replicated, [*keys, "_salt"], operator.eq, condition, tasks
    ).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without sending a whole group to one task.

    ``aggregations`` maps each output column to an aggregate function and its input column. The function must be
    able to merge its own partial results, as ``min``, ``max`` and ``sum`` can: each group is pre-aggregated by
    salt bucket, and only one row per bucket goes through the window. ``df`` is scanned twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(_GROUP_SALTS)))
    group_window = Window.partitionBy(*keys)
    aggregated = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregations.items()
            }
        )
    )
    return null_safe_left_join(salted, aggregated, [*keys, "_salt"]).drop("_salt")
