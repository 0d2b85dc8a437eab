"""Partition rows into groups that fit in task memory, and materialize intermediate results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For groups far below the size limit, startup overhead outweighs processing time.
_MIN_GROUP_FRACTION = 1 / 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_groups(df: DataFrame, row_size: Column, max_group_size: int) -> int:
    """Return a group count that keeps total ``row_size`` per group under ``max_group_size`` and balances tasks."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 1
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return min(
        n_partitions * math.ceil(total_size / max_group_size / n_partitions),
        math.ceil(total_size / max_group_size / _MIN_GROUP_FRACTION),
    )


def hash_to_group(key_column: str, n_groups: int | Column) -> Column:
    """Hash ``key_column`` to a group id in ``[0, n_groups)``, so task retries assign rows to the same groups."""
    return pmod(xxhash64(key_column), lit(n_groups)).cast("int")


def repartition_by_group(df: DataFrame, group_column: str, n_groups: int) -> DataFrame:
    """Assign groups to partitions round-robin by group id. Hash partitioning on so few keys would cause skew."""
    return df.repartitionById(
        min(n_groups, get_shuffle_partitions(df.sparkSession)), group_column
    )


def store(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its upstream shuffle files, and return the stored table."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df, name, compression)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")
