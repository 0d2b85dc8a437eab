"""Warehouse loads. Loads are idempotent: they insert missing keys and never update or delete rows."""

import logging
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, isnull, lit

from tillhouse import storage
from tillhouse.functions.money import zero_if_null, sum_amounts
from tillhouse.operators.key_filter import KeyBloomFilter
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.sources.inputs import ParsedInput, read_input, parse_once
from tillhouse.sources.landing import open_landing
from tillhouse.warehouse.dimensions import CatalogBatch
from tillhouse.warehouse.facts import SalesBatch
from tillhouse.warehouse.overview import BatchSummary
from tillhouse.warehouse.processed import publish_processed
from tillhouse.warehouse.store import RowsByMonth, Warehouse
from tillhouse.warehouse.tables import LOADED_FILES, QUARANTINE
from tillhouse.warehouse.validation import Check, explode_failures

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("source_file", "row_num", "landed_at", "snapshot_at")


class Batch(Protocol):
    """Input ``rows`` and the logic to validate and transform them for the target ``tables``."""

    rows: DataFrame
    tables: tuple[str, ...]
    overview: BatchSummary

    def new_rows(self, table: str, warehouse: Warehouse) -> DataFrame | RowsByMonth:
        """Return one row for each key in the batch that is not yet in ``table``."""

    def checks(self, table: str) -> list[Check]:
        """Return the checks that reject input rows for ``table``. They also apply to the ``overview`` rows."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``rows_read`` counts the input rows for each table, including duplicates."""

    load_id: str
    rows_read: dict[str, int]
    rows_inserted: dict[str, int]
    rows_quarantined: int


def _build_quarantine_rows(
    df: DataFrame, checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one quarantine row per input row, table and failed check."""
    failure_template = "struct('{}' AS table_name, '{} is {}' AS reason)"
    failure_cases = [
        (
            check.fails,
            expr(
                failure_template.format(
                    table, check.column, check.problem.replace("_", " ")
                )
            ),
        )
        for table in checks
        for check in checks[table]
    ]
    record_columns = ", ".join(
        name for name in df.columns if name not in _LINEAGE_COLUMNS
    )
    return explode_failures(df, failure_cases).withColumn(
        "record", expr(f"to_json(struct({record_columns}))")
    )


class _BatchValidationResult(NamedTuple):
    """A batch's input row count (``lines``) and its ``rejected`` rows, if any."""

    lines: int
    rejected: DataFrame | None


def _validate_batch(batch: Batch, tables: Sequence[str]) -> _BatchValidationResult:
    checks = {table: batch.checks(table) for table in tables}
    fails = reduce(
        operator.or_,
        (check.fails for table in tables for check in checks[table]),
        lit(False),
    )
    count, has_failures = (
        batch.overview.rows.withColumn("fails", fails)
        .agg(F.sum("lines"), bool_or("fails"))
        .first()
    )
    return _BatchValidationResult(
        count or 0, _build_quarantine_rows(batch.rows, checks) if has_failures else None
    )


def _find_new_quarantine_rows(
    warehouse: Warehouse, rejected_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return distinct rows not yet quarantined. A Bloom filter avoids shuffling stored rows from other files."""
    rejected_df = reduce(
        DataFrame.union, (df.select(*QUARANTINE.columns) for df in rejected_dfs)
    )
    if not warehouse.has_rows(QUARANTINE.name):
        return rejected_df.distinct()
    file_filter = KeyBloomFilter(rejected_df.select("source_file").distinct())
    return rejected_df.subtract(file_filter.matching(warehouse.read(QUARANTINE.name)))


def load_batches(
    warehouse: Warehouse,
    *batches: Batch,
    only: Collection[str] | None = None,
    inputs: Sequence[ParsedInput] = (),
) -> LoadReport:
    """Insert new rows and quarantine rejected ones. The batches must target different tables.

    Args:
        only: the tables to load. Defaults to all of the batches' target tables.
        inputs: the batches' parsed source files, whose bad records are also quarantined.
    """
    warehouse.create()
    targets = {
        batch: [table for table in batch.tables if only is None or table in only]
        for batch in batches
    }
    results = run_concurrently(
        warehouse.spark,
        {batch: partial(_validate_batch, batch, targets[batch]) for batch in batches},
    )
    rows_read = {
        table: results[batch].lines for batch in batches for table in targets[batch]
    }
    row_builders = {
        table: partial(batch.new_rows, table, warehouse)
        for batch in batches
        for table in targets[batch]
    }
    rejects = [
        *(parsed.bad_records for parsed in inputs),
        *(result.rejected for result in results.values()),
    ]
    if rejected_dfs := [df for df in rejects if df is not None]:
        row_builders[QUARANTINE.name] = partial(
            _find_new_quarantine_rows, warehouse, rejected_dfs
        )

    load_id = storage.new_run_id()
    rows_inserted = warehouse.append(load_id, row_builders)
    rows_quarantined = rows_inserted.pop(QUARANTINE.name, 0)
    for table in rows_inserted:
        log.info(
            "load %s: %s read %d rows and inserted %d",
            load_id,
            table,
            rows_read[table],
            rows_inserted[table],
        )
    return LoadReport(load_id, rows_read, rows_inserted, rows_quarantined)


def _load_and_publish(
    warehouse: Warehouse,
    catalog: ParsedInput,
    sales: ParsedInput,
    lake_dir: str | None,
    keep_quotes: bool,
) -> LoadReport:
    catalog_batch = CatalogBatch(catalog.rows, keep_quotes=keep_quotes)
    sales_batch = SalesBatch(sales.rows)
    report = load_batches(
        warehouse, catalog_batch, sales_batch, inputs=[catalog, sales]
    )
    if lake_dir is not None:
        publish_processed(catalog.rows, sales_batch, lake_dir)
    return report


def load_warehouse(
    warehouse: Warehouse,
    catalog: DataFrame | str,
    sales: DataFrame | str,
    *,
    lake_dir: str | None = None,
    keep_quotes: bool = False,
) -> LoadReport:
    """Load catalog snapshots and daily sales into all ten tables. Safe to rerun after a failure.

    Args:
        catalog, sales: each a DataFrame, the path of a ``.parquet`` table, or a folder of CSV files.
        lake_dir: if given, the staged input is published under its ``processed`` folder once the load has
            succeeded.
        keep_quotes: store text unaltered; see :class:`CatalogBatch`.
    """
    sources = ((catalog, CATALOG_CSV), (sales, SALES_CSV))
    for source, layout in sources:
        if isinstance(source, str):
            storage.require_path(warehouse.spark, source, f"{layout.kind} input")
    warehouse.check_reachable()
    inputs = (read_input(warehouse.spark, source, layout) for source, layout in sources)
    return _load_and_publish(warehouse, *inputs, lake_dir, keep_quotes)


def load_landed_files(
    warehouse: Warehouse,
    landing_path: str,
    *,
    lake_dir: str | None = None,
    keep_quotes: bool = False,
) -> LoadReport:
    """Incrementally load the CSV files under ``data/products`` and ``data/sales`` of a folder or archive.

    This daily job opens only files that have not been loaded, regardless of age, so the work does not grow with
    the landing zone's history. A file redelivered under the same name counts as new. Records that fail to
    parse or lack a required value are quarantined with their source file and the reason.
    """
    landing = open_landing(warehouse.spark, landing_path)
    layouts = (CATALOG_CSV, SALES_CSV)
    warehouse.check_reachable()
    landed_files = reduce(DataFrame.union, map(landing.arrivals, layouts))
    new_files = storage.materialize(
        warehouse.absent(LOADED_FILES.name, landed_files), "new-files"
    )
    jobs = {
        layout: partial(parse_once, landing.records(layout, new_files), layout)
        for layout in layouts
    }
    report = _load_and_publish(
        warehouse,
        *run_concurrently(warehouse.spark, jobs).values(),
        lake_dir,
        keep_quotes,
    )
    warehouse.append(report.load_id, {LOADED_FILES.name: lambda: new_files})
    return report


def append_sales(warehouse: Warehouse, tickets: DataFrame) -> DataFrame:
    """Load a batch of sales and return the rejected, inserted and skipped row counts per source file."""
    report = load_batches(warehouse, SalesBatch(tickets))
    read_stats = tickets.groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        count_if(isnull("amount")).alias("rows_rejected"),
    )
    insert_stats = (
        warehouse.stored("sales_fact")
        .filter(col("load_id") == report.load_id)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_inserted"),
            sum_amounts("sales").alias("sales_inserted"),
        )
    )
    return (
        read_stats.join(insert_stats, "source_file", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("rows_inserted", "sales_inserted")}
        )
        .withColumn("rows_skipped", expr("rows_read - rows_rejected - rows_inserted"))
        .select(
            "source_file",
            "rows_read",
            "rows_rejected",
            "rows_inserted",
            "rows_skipped",
            "sales_inserted",
        )
    )
