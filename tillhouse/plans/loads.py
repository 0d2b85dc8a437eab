"""Named queries that stage and validate input, and load the whole warehouse or individual tables."""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year

from tillhouse.operators.dedup import drop_redelivered
from tillhouse.plans.common import (
    cast_keys_to_string,
    load_input_tables,
    create_loaded_warehouse,
    create_scratch_warehouse,
)
from tillhouse.schemas import FILE_ORDER, SALES_ARRIVAL_ORDER
from tillhouse.sources.landing import open_landing
from tillhouse.sources.tables import read_catalog, read_tickets, table_path
from tillhouse.storage import create_scratch_dir
from tillhouse.warehouse import corrections, integrity, load, staging, validation, views
from tillhouse.warehouse.dimensions import CatalogBatch
from tillhouse.warehouse.facts import DailyGrainBatch, FileDatesBatch, SalesBatch

# Ordered from the fact table to the outermost dimensions.
_COUNTED_TABLES = (
    "sales_fact",
    "date_dim",
    "color_dim",
    "product_dim",
    "product_channel_dim",
    "label_dim",
    "channel_dim",
    "category_dim",
    "product_type_dim",
    "currency_dim",
)


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged catalog rows with the keys derived for the dimension loads."""
    catalog = read_catalog(spark, data_dir).select(
        *FILE_ORDER,
        "uid",
        "cloud_prod_id",
        "currency",
        "product_type",
        "label",
        "category",
    )
    staged = staging.stage_catalog(drop_redelivered(catalog))
    return cast_keys_to_string(
        staged.select(*FILE_ORDER, "uid", *staging.STAGED_CATALOG_COLUMNS)
    )


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales rows with the keys and date parts derived for the date dimension and fact loads."""
    tickets = read_tickets(spark, data_dir).select(
        *FILE_ORDER, "ticket_id", "uid", "sale_date", "currency"
    )
    staged = staging.stage_sales(
        drop_redelivered(tickets), staging.get_date_currency_pairs(tickets)
    )
    return cast_keys_to_string(
        staged.select(*FILE_ORDER, "ticket_id", *staging.STAGED_SALES_COLUMNS)
    )


def validate_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input against the warehouse schema and report values that are missing, too long or malformed."""
    catalog = read_catalog(spark, data_dir)
    tickets = read_tickets(spark, data_dir)
    return validation.validate(
        catalog, tickets, create_scratch_dir(spark, "validation")
    )


def _load_table(spark: SparkSession, batch: load.Batch, table: str) -> DataFrame:
    """Run the standard idempotent load for one table, inserting new keys and quarantining rejected rows."""
    warehouse = create_scratch_warehouse(spark)
    load.load_batches(warehouse, batch, only=[table])
    return cast_keys_to_string(warehouse.read(table))


def load_currency_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the currency dimension."""
    return _load_table(
        spark, CatalogBatch(read_catalog(spark, data_dir)), "currency_dim"
    )


def load_product_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product type dimension."""
    return _load_table(
        spark, CatalogBatch(read_catalog(spark, data_dir)), "product_type_dim"
    )


def load_channel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the sales channel dimension, derived from the catalog's channel lists."""
    return _load_table(
        spark, CatalogBatch(read_catalog(spark, data_dir)), "channel_dim"
    )


def load_label_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product label dimension."""
    return _load_table(spark, CatalogBatch(read_catalog(spark, data_dir)), "label_dim")


def load_category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the category dimension, with one row per search term and product type."""
    return _load_table(
        spark, CatalogBatch(read_catalog(spark, data_dir)), "category_dim"
    )


def load_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension, taking attributes from each product's first catalog row."""
    return _load_table(
        spark, CatalogBatch(read_catalog(spark, data_dir)), "product_dim"
    )


def load_product_channel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product-channel bridge table, covering all snapshots."""
    return _load_table(
        spark, CatalogBatch(read_catalog(spark, data_dir)), "product_channel_dim"
    )


def load_color_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the colour dimension, assigning each colour to the first product that lists it."""
    return _load_table(spark, CatalogBatch(read_catalog(spark, data_dir)), "color_dim")


def load_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, derived from the sales rows."""
    return _load_table(spark, SalesBatch(read_tickets(spark, data_dir)), "date_dim")


def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the sales fact table, with one row per ticket number and date."""
    return _load_table(spark, SalesBatch(read_tickets(spark, data_dir)), "sales_fact")


def load_daily_grain_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return sales at the legacy grain: the first ticket per colourway and day."""
    facts = _load_table(
        spark, DailyGrainBatch(read_tickets(spark, data_dir)), "sales_fact"
    )
    return facts.select("id", "sales", "date", "product")


def load_date_dim_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, derived from landed sales filenames, including empty files."""
    files = open_landing(spark, table_path(data_dir, "landed_files")).files()
    return _load_table(spark, FileDatesBatch(files), "date_dim")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten tables and publish the staged input, then rerun the load to show that it is idempotent."""
    warehouse = create_scratch_warehouse(spark)
    load_input_tables(warehouse, data_dir, lake_dir=create_scratch_dir(spark, "lake"))
    rerun_report = load_input_tables(warehouse, data_dir)
    return warehouse.growth(rerun_report.load_id).selectExpr(
        "table_name",
        "rows_after AS row_count",
        "total_sales",
        "rows_inserted AS rerun_inserted",
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load landed CSV files on top of the earlier catalog and sales, and report inserts per table."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    report = load.load_landed_files(warehouse, table_path(data_dir, "landed_files"))
    return warehouse.growth(report.load_id).select(
        "table_name", "rows_before", "rows_inserted", "rows_after", "sales_inserted"
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and truncate a warehouse, returning each table's row count after every step."""
    warehouse = create_scratch_warehouse(
        spark, database=f"tillhouse_{uuid.uuid4().hex}"
    )
    steps = {
        "created": warehouse.create,
        "loaded": lambda: load_input_tables(warehouse, data_dir),
        "emptied": warehouse.empty,
    }
    counts = []
    try:
        for stage, step in steps.items():
            step()
            counts.append({"stage": stage, **warehouse.row_counts()})
    finally:
        warehouse.drop()
        spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database}")
    return spark.createDataFrame(pa.Table.from_pylist(counts)).select(
        "stage", *_COUNTED_TABLES
    )


def apply_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first version of each sale, apply its latest correction, and return both amounts."""
    warehouse = create_scratch_warehouse(spark)
    tickets = read_tickets(spark, data_dir)
    load.load_batches(
        warehouse, SalesBatch(tickets, SALES_ARRIVAL_ORDER), only=["sales_fact"]
    )
    corrections.apply_corrections(warehouse, tickets)
    return cast_keys_to_string(corrections.get_restated_sales(warehouse))


def compact_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table totals and file stats after loading by arrival month, compacting and reloading."""
    warehouse = create_scratch_warehouse(spark)
    tickets = read_tickets(spark, data_dir)
    arrival_month = year("landed_at") * 100 + F.month("landed_at")

    def load_sales(df: DataFrame) -> None:
        load.load_batches(warehouse, SalesBatch(df), only=["sales_fact"])

    def collect_stats(stage: str) -> pa.Table:
        return (
            views.get_fact_stats(warehouse)
            .select(lit(stage).alias("stage"), "*")
            .toArrow()
        )

    warehouse.create()
    for (month,) in sorted(tickets.select(arrival_month).distinct().collect()):
        load_sales(tickets.filter(arrival_month == month))
    loaded_stats = collect_stats("loaded")
    warehouse.compact()
    compacted_stats = collect_stats("compacted")
    load_sales(tickets)
    return spark.createDataFrame(
        pa.concat_tables([loaded_stats, compacted_stats, collect_stats("reloaded")])
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and count its duplicate keys and orphaned foreign keys."""
    return integrity.audit_integrity(create_loaded_warehouse(spark, data_dir))


def stored_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and join each sale to all its dimensions, resolving keys to readable values."""
    return cast_keys_to_string(
        views.get_sales_detail(create_loaded_warehouse(spark, data_dir))
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and count quarantined rows by table and rejection reason."""
    return views.quarantine_summary(create_loaded_warehouse(spark, data_dir))


def stale_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the colour dimension and return colours whose price or stock differs from the latest snapshot."""
    warehouse = create_scratch_warehouse(spark)
    catalog = read_catalog(spark, data_dir)
    load.load_batches(warehouse, CatalogBatch(catalog), only=["color_dim"])
    return views.find_stale_colors(warehouse, catalog)
