"""Incremental sales aggregations over a file stream. Each micro-batch adds its new sales without recomputing history.

Each job stores all of its state under one ``location``: its ``checkpoint``, a ``ledger`` of processed sales, the
catalog's ``colors``, a ``quarantine`` of bad CSV records, and its results. The ledger is a warehouse with a single
narrow fact table, so a batch reads only its own month partitions, and it can be compacted like any other warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillhouse import storage
from tillhouse.catalog.identity import colors_with_products, with_ids
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.reports.breakdowns import CATEGORY_COLUMNS
from tillhouse.sales.tickets import (
    MEASURES,
    filter_valid_dates,
    sum_sales,
    rollup_aggregates,
)
from tillhouse.schemas import FILE_ORDER, SALES_ARRIVAL_ORDER
from tillhouse.sources.csv_format import SALES_CSV
from tillhouse.sources.inputs import ParsedInput
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.inbox import Inbox
from tillhouse.warehouse.facts import SalesBatch
from tillhouse.warehouse.store import SalesLedger

# Marker file containing the ID of the run that finished writing a catalog's colours.
_FINISHED = "_FINISHED"


def _get_cached_colors(
    catalog: DataFrame, product_columns: Sequence[str], location: str
) -> DataFrame:
    """Return :func:`colors_with_products`, cached on disk by input checksum to avoid recomputing it on restart."""
    row_hash = xxhash64(
        to_json(struct("color", "product", *product_columns, *FILE_ORDER))
    )
    row_count, checksum = (
        with_ids(catalog).agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
    )
    spark = catalog.sparkSession
    cache_dir = f"{location}/colors/{row_count}_{checksum or 0}"
    if not (run_id := storage.read_text(spark, f"{cache_dir}/{_FINISHED}")):
        run_id = storage.new_run_id()
        colors_df = colors_with_products(catalog, product_columns)
        colors_df.write.parquet(
            f"{cache_dir}/{run_id}", compression=storage.COMPACT_CODEC
        )
        storage.write_text(spark, f"{cache_dir}/{_FINISHED}", run_id)
    return spark.read.parquet(f"{cache_dir}/{run_id}")


def _record_new_sales(
    spark: SparkSession, batch: ParsedInput, batch_id: int, location: str
) -> DataFrame:
    """Append sales not seen in earlier batches to the ledger, and return them.

    Rows are tagged with their batch ID, so a replayed batch appends only the missing rows and returns the same result.
    """
    ledger = SalesLedger(spark, f"{location}/ledger")
    load_id = f"batch-{batch_id}"
    sales_batch = SalesBatch(batch.set_aside(location), SALES_ARRIVAL_ORDER)
    ledger.create()
    ledger.append(
        load_id, {"sales_fact": lambda: sales_batch.new_rows("sales_fact", ledger)}
    )
    inserted_df = ledger.stored("sales_fact", sales_batch.months).filter(
        col("load_id") == load_id
    )
    return inserted_df.selectExpr(
        "ticket_id", "sale_date", "product AS color", "sales AS amount", "quantity"
    )


def _update_totals(
    totals_table: VersionedTable, increment_df: DataFrame, keys: list[str], version: int
) -> None:
    combined_df = totals_table.with_previous(
        increment_df.select(*keys, *MEASURES), version
    )
    totals_table.write(combined_df.groupBy(*keys).agg(*rollup_aggregates()), version)


def start_daily_category_sales(
    source: Inbox, catalog: DataFrame, location: str
) -> StreamingQuery:
    """Start a query that maintains sales per day and category. Late-arriving rows update the day of the sale."""
    colors_df = _get_cached_colors(catalog, ["category"], location).drop("product")
    totals_table = VersionedTable(source.spark, f"{location}/daily_category_sales")

    def process_batch(batch: ParsedInput, batch_id: int) -> None:
        sales_df = filter_valid_dates(
            _record_new_sales(source.spark, batch, batch_id, location)
        )
        increment_df = sum_sales(
            lookup(sales_df, colors_df, ["color"], spread_by=["ticket_id"]),
            "sale_day",
            "category",
        )
        _update_totals(totals_table, increment_df, ["sale_day", "category"], batch_id)

    return source.start(SALES_CSV, f"{location}/checkpoint", process_batch)


def read_daily_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Read the totals as of the last completed batch."""
    return VersionedTable(spark, f"{location}/daily_category_sales").read()


def start_top_products(
    source: Inbox, catalog: DataFrame, location: str, k: int = 3
) -> StreamingQuery:
    """Start a query that publishes the products ranked 1 to ``k`` in each category after every batch."""
    colors_df = _get_cached_colors(catalog, CATEGORY_COLUMNS, location)
    totals_table = VersionedTable(source.spark, f"{location}/product_sales")
    ranking_table = VersionedTable(source.spark, f"{location}/top_products")

    def process_batch(batch: ParsedInput, batch_id: int) -> None:
        by_color_df = sum_sales(
            _record_new_sales(source.spark, batch, batch_id, location), "color"
        )
        _update_totals(
            totals_table,
            by_color_df.join(colors_df, "color", "left"),
            ["product", *CATEGORY_COLUMNS],
            batch_id,
        )
        totals_df = totals_table.read(batch_id).select(
            "product", *CATEGORY_COLUMNS, "total_sales"
        )
        ranking_table.write(
            top_k_per_group(
                totals_df, CATEGORY_COLUMNS, "total_sales", k, "category_rank"
            ),
            batch_id,
        )

    return source.start(SALES_CSV, f"{location}/checkpoint", process_batch)


def read_top_products(spark: SparkSession, location: str) -> DataFrame:
    """Read the ranking as of the last completed batch."""
    return VersionedTable(spark, f"{location}/top_products").read()
