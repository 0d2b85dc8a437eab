"""File layout of a warehouse table: one subdirectory per load, nested under month partitions for the fact table.

Partitioning by month first means a load lists and reads only its own months, regardless of the size of the history.

To update stored rows, the new contents of the affected months are written to a staging copy, which is then marked
as committed. From then on, readers use the staged files for those months while the table's partitions are truncated
and the files moved in. If a rewrite fails at any point, each row is still read exactly once, and the next writer
completes the rewrite.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit

from tillhouse import storage
from tillhouse.schemas import to_ddl
from tillhouse.session import run_concurrently
from tillhouse.warehouse.tables import Table

ROWS_PER_FILE = 5_000_000
REWRITE_DIR = "_rewrite"

_MONTH_COLUMN = "yyyymm"
_IN_FORCE = "_IN_FORCE"
_MOVING = "_MOVING"
_FINISHED = "_FINISHED"
_UNPARTITIONED = ""
_MAX_CONCURRENT_MONTHS = 12

# Extracts a row's month from its file path. Spark uses a filter on this to prune files before opening any.
FILE_MONTH_EXPR = (
    f"int(regexp_extract(_metadata.file_path, '.*/{_MONTH_COLUMN}=([0-9]+)/', 1))"
)


@dataclass(frozen=True)
class TableFolder:
    """The directory of ``table`` in the warehouse at ``location``."""

    spark: SparkSession
    location: str
    table: Table

    @property
    def path(self) -> str:
        return f"{self.location}/{self.table.name}"

    @property
    def _copy(self) -> str:
        return f"{self.location}/{REWRITE_DIR}/{self.table.name}"

    def _entries(self, directory: str) -> list[str]:
        return [
            name
            for name in storage.list_dir(self.spark, directory)
            if not name.startswith(("_", "."))
        ]

    def _copy_is_in_force(self) -> bool:
        return storage.exists(self.spark, f"{self._copy}/{_IN_FORCE}")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.table.stored_columns))
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _by_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _MONTH_COLUMN, col("sale_month") if self.table.by_month else lit(0)
        )

    def _subfolder(self, month: int) -> str:
        return f"{_MONTH_COLUMN}={month}" if self.table.by_month else _UNPARTITIONED

    def _write(self, df: DataFrame, path: str, subdir: str) -> None:
        """Overwrite ``subdir`` under ``path``, partitioning by month if ``df`` has the month column."""
        writer = df.write.options(
            partitionOverwriteMode="static", compression=storage.COMPACT_CODEC
        )
        if self.table.by_month:
            writer = writer.options(**storage.ID_PARQUET_OPTIONS)
        writer.parquet(
            f"{path}/{subdir}",
            mode="overwrite",
            partitionBy=_MONTH_COLUMN if _MONTH_COLUMN in df.columns else None,
        )

    def has_rows(self) -> bool:
        """Check for rows using only the directory listing, since an empty load creates no directory."""
        return bool(self._entries(self.path)) or self._copy_is_in_force()

    def _rewritten_files(self, partition: str) -> list[str]:
        """List each file of a staged partition once, whether or not it has been moved into the table yet."""
        source = f"{self._copy}/{partition}"
        target = f"{self.path}/{partition}"
        dir_by_file = dict.fromkeys(self._entries(source), source)
        if storage.exists(self.spark, f"{source}/{_MOVING}"):
            dir_by_file |= dict.fromkeys(self._entries(target), target)
        return [f"{directory}/{name}" for name, directory in dir_by_file.items()]

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the stored rows, optionally pruned to ``months`` if the table is partitioned by month."""
        is_rewriting = self._copy_is_in_force()
        if not self.table.by_month or months is None and not is_rewriting:
            return self._scan(self._copy if is_rewriting else self.path)
        paths = {name: [f"{self.path}/{name}"] for name in self._entries(self.path)}
        if is_rewriting:
            paths |= {
                name: self._rewritten_files(name) for name in self._entries(self._copy)
            }
        partitions = (
            paths.keys()
            if months is None
            else paths.keys() & {f"{_MONTH_COLUMN}={month}" for month in months}
        )
        return self._scan(*(path for name in partitions for path in paths[name]))

    def write_pending(self, df: DataFrame, pending_dir: str) -> int:
        """Write a load's rows to ``pending_dir``, one file per task and month, and return the row count."""
        if self.table.by_month:
            # Clustering sales by date and colour compresses much better.
            df = self._by_month(df).sortWithinPartitions(
                _MONTH_COLUMN, "sale_date", "product"
            )
        observation = Observation()
        self._write(
            df.observe(observation, count("*").alias("rows")),
            pending_dir,
            self.table.name,
        )
        # Spark skips a write it knows is empty, in which case the observation gets no metrics.
        return (
            observation.get["rows"]
            if self._entries(f"{pending_dir}/{self.table.name}")
            else 0
        )

    def add_pending(
        self, dfs_by_month: Mapping[int, DataFrame], pending_dir: str
    ) -> int:
        """Add unsorted rows to month partitions of the :meth:`write_pending` output, and return the number added."""
        pending_path = f"{pending_dir}/{self.table.name}"
        subdirs = {
            month: f"{self._subfolder(month)}/unsorted" for month in dfs_by_month
        }
        for chunk in batched(dfs_by_month, _MAX_CONCURRENT_MONTHS):
            jobs = {
                month: partial(
                    self._write, dfs_by_month[month], pending_path, subdirs[month]
                )
                for month in chunk
            }
            run_concurrently(self.spark, jobs)
        return (
            self._scan(
                *(f"{pending_path}/{subdir}" for subdir in subdirs.values())
            ).count()
            if dfs_by_month
            else 0
        )

    def commit(self, pending_dir: str, load_id: str) -> None:
        """Move the output of :meth:`write_pending` into the table."""
        pending_path = f"{pending_dir}/{self.table.name}"
        if not self.table.by_month:
            storage.rename(self.spark, pending_path, f"{self.path}/load-{load_id}")
            return
        for partition in self._entries(pending_path):
            storage.make_dir(self.spark, f"{self.path}/{partition}")
            storage.rename(
                self.spark,
                f"{pending_path}/{partition}",
                f"{self.path}/{partition}/load-{load_id}",
            )

    def rewrite(
        self, dfs_by_month: Mapping[int, DataFrame], rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Overwrite each given month partition with its DataFrame. An unpartitioned table is treated as month 0.

        Each month is written separately, which avoids a shuffle or sort.
        """
        row_counts = dict(
            self._by_month(self.read(dfs_by_month))
            .groupBy(_MONTH_COLUMN)
            .count()
            .collect()
        )

        def write_month(month: int) -> None:
            num_files = math.ceil(row_counts.get(month, 1) / rows_per_file)
            self._write(
                dfs_by_month[month].coalesce(num_files),
                self._copy,
                self._subfolder(month),
            )

        if storage.exists(self.spark, self._copy):
            # Clear partitions left by an interrupted attempt so they are not committed with this rewrite.
            self._write(self._by_month(self._scan()), self._copy, _UNPARTITIONED)
        for chunk in batched(dfs_by_month, _MAX_CONCURRENT_MONTHS):
            run_concurrently(
                self.spark, {month: partial(write_month, month) for month in chunk}
            )
        storage.touch(self.spark, f"{self._copy}/{_IN_FORCE}")
        self.finish_rewrite()
        storage.remove_working_dir(self.spark, self._copy)

    def _move_in(self, partition: str) -> None:
        """Truncate a partition and move its staged files in. A marker file stops a retry from truncating again."""
        source = f"{self._copy}/{partition}"
        if not storage.exists(self.spark, f"{source}/{_MOVING}"):
            self._write(self._by_month(self._scan()), self.path, partition)
            storage.touch(self.spark, f"{source}/{_MOVING}")
        for name in self._entries(source):
            storage.put_in_place(
                self.spark, f"{source}/{name}", f"{self.path}/{partition}/{name}"
            )

    def finish_rewrite(self) -> None:
        """Apply the committed staging copy, if any, to the table. Every writer calls this first."""
        if not self._copy_is_in_force():
            return
        entries = self._entries(self._copy)
        if self.table.by_month:
            # Replace one partition at a time, because SQL readers miss its rows while it is being replaced.
            for partition in entries:
                self._move_in(partition)
        elif entries:
            self._write(
                self._scan(self._copy).coalesce(len(entries)), self.path, _UNPARTITIONED
            )
        storage.rename(
            self.spark, f"{self._copy}/{_IN_FORCE}", f"{self._copy}/{_FINISHED}"
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite the month partitions that have more files than their row count requires."""
        self.finish_rewrite()
        files_df = (
            self._by_month(self.read())
            .groupBy(_MONTH_COLUMN, "_metadata.file_path")
            .count()
        )
        excess_df = files_df.groupBy(_MONTH_COLUMN).agg(
            (count("*") - ceil(F.sum("count") / rows_per_file)).alias("excess")
        )
        if months := [month for month, _ in excess_df.filter("excess > 0").collect()]:
            self.rewrite({month: self.read([month]) for month in months}, rows_per_file)

    def truncate(self) -> None:
        """Overwrite the table with an empty DataFrame."""
        self.finish_rewrite()
        if self.has_rows():
            self._write(self._by_month(self._scan()), self.path, _UNPARTITIONED)
