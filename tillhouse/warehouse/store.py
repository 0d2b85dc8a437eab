"""Warehouse storage: one Parquet folder per table, and the commit protocol for writing to them."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, when
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.money import zero_if_null, sum_amounts
from tillhouse.operators.dedup import new_rows
from tillhouse.schemas import MONEY_TYPE, to_ddl
from tillhouse.session import run_concurrently
from tillhouse.warehouse.folders import (
    FILE_MONTH_EXPR,
    REWRITE_DIR,
    ROWS_PER_FILE,
    TableFolder,
)
from tillhouse.warehouse.tables import (
    LEDGER_SALES_FACT,
    LOADED_FILES,
    QUARANTINE,
    TABLES,
    Table,
)

_STORED_TABLES = {
    QUARANTINE.name: QUARANTINE,
    **TABLES,
    LOADED_FILES.name: LOADED_FILES,
}

# Marker file holding the id of the latest change to any table, or a flag that the tables have been dropped.
_STATE_MARKER = "_STATE"
_DROPPED = "dropped"

_MONTHLY_VIEW = "sales_fact_by_month"


class ConcurrentLoadError(OSError):
    """Another writer modified the warehouse while this load was computing the rows to insert."""


class RowsByMonth(NamedTuple):
    """New fact rows: ``mixed`` holds rows from any month, and ``months`` holds additional rows split by month."""

    mixed: DataFrame
    months: Mapping[int, DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """The warehouse at ``location``. Supports one writer at a time and any number of readers.

    If ``database`` is set, the tables are also registered in Spark's catalog for use in SQL. The view
    ``sales_fact_by_month`` adds ``sale_month`` (``yyyyMM``) to the fact table; filtering on it prunes other months.
    """

    spark: SparkSession
    location: str
    database: str | None = None

    def _table(self, name: str) -> Table:
        return _STORED_TABLES[name]

    def _folder(self, name: str) -> TableFolder:
        return TableFolder(self.spark, self.location, self._table(name))

    def _for_folders(self, operation: Callable[[TableFolder], None]) -> None:
        run_concurrently(
            self.spark,
            {name: partial(operation, self._folder(name)) for name in _STORED_TABLES},
        )
        self._refresh()

    def _state(self) -> str | None:
        return storage.read_text(self.spark, f"{self.location}/{_STATE_MARKER}")

    def _note_change(self, state: str | None = None) -> None:
        storage.write_text(
            self.spark,
            f"{self.location}/{_STATE_MARKER}",
            state or storage.new_run_id(),
        )

    def _run_for_tables(
        self, statement: str, names: Collection[str] = _STORED_TABLES
    ) -> None:
        if self.database:
            for name in names:
                self.spark.sql(
                    f"{statement} IDENTIFIER(:table)",
                    {"table": f"{self.database}.{name}"},
                )

    def check_reachable(self) -> None:
        """Fail fast with a clear error if the location is not accessible."""
        try:
            storage.make_dir(self.spark, self.location)
        except (OSError, Py4JJavaError) as error:
            raise OSError(f"cannot reach the warehouse at {self.location}") from error

    def create(self) -> None:
        """Create any missing tables. Existing tables keep their rows."""
        for name in _STORED_TABLES.keys() - storage.list_dir(self.spark, self.location):
            storage.make_dir(self.spark, self._folder(name).path)
        if self._state() == _DROPPED:
            self._note_change()
        if not self.database:
            return
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {
                "name": self.database,
                "folder": storage.qualify_path(
                    self.spark, f"{self.location}/_database"
                ),
            },
        )
        for name, table in _STORED_TABLES.items():
            if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
                self.spark.catalog.createTable(
                    f"{self.database}.{name}",
                    storage.qualify_path(self.spark, self._folder(name).path),
                    "parquet",
                    StructType.fromDDL(to_ddl(table.columns)),
                    recursiveFileLookup="true",
                )
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self.database}.{_MONTHLY_VIEW} AS
                SELECT *, {FILE_MONTH_EXPR} AS sale_month FROM {self.database}.sales_fact"""
        )

    def empty(self) -> None:
        """Truncate all tables. They can still be read and loaded."""
        # Truncate this table first, so no file stays marked as loaded after its rows may have been deleted.
        self._folder(LOADED_FILES.name).truncate()
        self._for_folders(TableFolder.truncate)

    def drop(self) -> None:
        """Truncate all tables and make them unreadable, through this API and in SQL, until they are recreated.

        Missing tables are ignored. The empty table folders are kept, since the caller owns the location.
        """
        self.empty()
        self._run_for_tables("DROP VIEW IF EXISTS", [_MONTHLY_VIEW])
        self._run_for_tables("DROP TABLE IF EXISTS")
        if storage.exists(self.spark, self.location):
            self._note_change(_DROPPED)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact the small files left by repeated loads without changing any rows. Safe to interrupt and rerun."""
        self._require("sales_fact")
        self._note_change()
        self._for_folders(partial(TableFolder.compact, rows_per_file=rows_per_file))

    def finish_rewrites(self) -> None:
        """Complete any interrupted compaction or correction. Every writer does this before reading a table."""
        for name in _STORED_TABLES.keys() & storage.list_dir(
            self.spark, f"{self.location}/{REWRITE_DIR}"
        ):
            self._folder(name).finish_rewrite()

    def rewrite(self, name: str, rows_by_month: Mapping[int, DataFrame]) -> None:
        """Overwrite the given month partitions of a table. The rows must have the table's stored columns."""
        self._note_change()
        self._folder(name).rewrite(rows_by_month)
        self._refresh()

    def _refresh(self) -> None:
        if self.database and self.spark.catalog.tableExists(
            f"{self.database}.sales_fact"
        ):
            self._run_for_tables("REFRESH TABLE")

    def _require(self, name: str) -> None:
        storage.require_path(
            self.spark, self._folder(name).path, f"warehouse table {name}"
        )
        if self._state() == _DROPPED:
            raise FileNotFoundError(
                f"the warehouse table {name} at {self.location} has been dropped"
            )

    def has_rows(self, name: str) -> bool:
        """Return whether a table has rows, using only its file listing."""
        return self._folder(name).has_rows()

    def stored(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of a table, including metadata columns. ``months`` limits the fact partitions scanned."""
        if not self.has_rows(name):
            self._require(name)
        return self._folder(name).read(months)

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table's declared columns. Later loads are not visible in the result."""
        return self.stored(name).selectExpr(*self._table(name).columns)

    def absent(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return (
            new_rows(df, self.stored(name), self._table(name).key)
            if self.has_rows(name)
            else df
        )

    def append(
        self,
        load_id: str,
        row_builders: Mapping[str, Callable[[], DataFrame | RowsByMonth]],
    ) -> dict[str, int]:
        """Append the rows from each table's builder and return the inserted row count per table.

        All tables are planned and written concurrently to a pending folder that readers ignore. Once every write
        has succeeded, the files are committed by rename, parent tables first. Readers therefore never see
        incomplete output, and a fact is never visible before its dimensions.

        Raises:
            ConcurrentLoadError: if another load finished in the meantime, in which case nothing is added. This
                detects runs that overlap by accident; it is not a lock.
        """
        names = [name for name in _STORED_TABLES if name in row_builders]
        self.finish_rewrites()
        initial_state = self._state()
        with storage.pending_folder(self.spark, self.location) as pending_dir:

            def write_table(name: str) -> int:
                def conform(df: DataFrame) -> DataFrame:
                    return self._table(name).conform(
                        df.withColumn("load_id", lit(load_id))
                    )

                inserts = row_builders[name]()
                folder = self._folder(name)
                mixed_df, by_month = (
                    inserts if isinstance(inserts, RowsByMonth) else (inserts, {})
                )
                count = folder.write_pending(conform(mixed_df), pending_dir)
                return count + folder.add_pending(
                    {month: conform(df) for month, df in by_month.items()}, pending_dir
                )

            # Start the fact table first because it takes the longest to write.
            counts = run_concurrently(
                self.spark,
                {name: partial(write_table, name) for name in reversed(names)},
            )
            if self._state() != initial_state:
                raise ConcurrentLoadError(
                    f"another load has changed {self.location}; run this one again"
                )
            if any(counts.values()):
                self._note_change()
            for name in filter(counts.get, names):
                self._folder(name).commit(pending_dir, load_id)
        self._refresh()
        return {name: counts[name] for name in names}

    def history(self) -> DataFrame:
        """Return the stored ``row_count`` and ``total_sales`` per table and load.

        Every table also has a row of zeros with a null ``load_id``, so that empty tables are listed.
        """
        table_dfs = [
            self.stored(name).selectExpr(
                f"'{name}' AS table_name",
                "load_id",
                "1L AS row_count",
                "sales" if "sales" in table.columns else "NULL",
            )
            for name, table in TABLES.items()
        ]
        placeholder_df = (
            self.spark.range(1)
            .select(explode(lit(list(TABLES))).alias("table_name"))
            .selectExpr(
                "table_name",
                "string(NULL) AS load_id",
                "0L AS row_count",
                f"CAST(if(table_name = 'sales_fact', 0, NULL) AS {MONEY_TYPE}) AS sales",
            )
        )
        return (
            reduce(DataFrame.union, table_dfs, placeholder_df)
            .groupBy("table_name", "load_id")
            .agg(
                F.sum("row_count").alias("row_count"),
                sum_amounts("sales").alias("total_sales"),
            )
        )

    def growth(self, load_id: str) -> DataFrame:
        """Return each table's stored row count and sales total, and how much of each the given load inserted."""
        is_from_load = col("load_id") == load_id
        return (
            self.history()
            .groupBy("table_name")
            .agg(
                F.sum("row_count").alias("rows_after"),
                zero_if_null(F.sum(when(is_from_load, col("row_count")))).alias(
                    "rows_inserted"
                ),
                sum_amounts("total_sales").alias("total_sales"),
                sum_amounts(
                    when(is_from_load | isnull("load_id"), col("total_sales"))
                ).alias("sales_inserted"),
            )
            .withColumn("rows_before", expr("rows_after - rows_inserted"))
        )

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each of the ten tables."""
        counts = dict(self.history().groupBy("table_name").sum("row_count").collect())
        return {name: counts[name] for name in TABLES}


class SalesLedger(Warehouse):
    """A warehouse whose fact table has only the columns needed to count each sale exactly once."""

    def _table(self, name: str) -> Table:
        return (
            LEDGER_SALES_FACT
            if name == LEDGER_SALES_FACT.name
            else super()._table(name)
        )
