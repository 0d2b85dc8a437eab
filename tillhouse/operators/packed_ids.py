"""Reduce the shuffle size of rows dominated by a hexadecimal id, which Spark's codec does not compress."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import pack_id, unpack_id

# Up to this row count, the shuffle is too small to justify the packing overhead.
MOST_PLAIN_ROWS = 1_000_000
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class PackedIds:
    """Shuffle encoding for about ``row_count`` rows whose id ``column`` usually holds ``uuids`` concatenated UUIDs.

    Packing is lossless for ids of any format and affects only the shuffle size.
    """

    column: str
    uuids: int
    row_count: int

    @property
    def _is_large(self) -> bool:
        return self.row_count > MOST_PLAIN_ROWS

    def pack(self, rows: DataFrame) -> DataFrame:
        """Pack the id column before a shuffle. Small inputs are returned unchanged."""
        return (
            rows.withColumn(self.column, pack_id(self.column, self.uuids))
            if self._is_large
            else rows
        )

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Restore the original ids after a shuffle."""
        return (
            rows.withColumn(self.column, unpack_id(self.column, self.uuids))
            if self._is_large
            else rows
        )

    def tasks(self, spark: SparkSession) -> int | None:
        """Return the number of partitions for sorting the shuffled rows, or ``None`` to let Spark decide.

        Spark sizes partitions by shuffle bytes, so a task could get more packed rows than it can sort in memory.
        """
        if not self._is_large:
            return None
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.row_count / ROWS_PER_TASK),
        )
