"""Named queries that list, read and write data lake files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.catalog.export import read_snapshots, write_snapshots
from tillhouse.operators.dedup import drop_redelivered
from tillhouse.plans.common import cast_keys_to_string, create_scratch_warehouse
from tillhouse.sales import export
from tillhouse.sales.tickets import get_sale_days
from tillhouse.sources import manifest, raw_lake
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.sources.landing import open_landing, read_landed_csv
from tillhouse.sources.positions import convert_positions, read_positions
from tillhouse.sources.tables import read_catalog, read_tickets, table_path
from tillhouse.storage import create_scratch_dir
from tillhouse.warehouse.processed import (
    count_processed_rows,
    publish_processed,
    processed_zone_path,
)
from tillhouse.warehouse.rebuild import rebuild_warehouse


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed product and sales files in load order, with their sizes and filename timestamps."""
    return manifest.build_file_manifest(
        open_landing(spark, table_path(data_dir, "landed_files")).files()
    )


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from the landed catalog files, quarantining invalid records."""
    return read_landed_csv(
        spark,
        table_path(data_dir, "landed_files"),
        CATALOG_CSV,
        create_scratch_dir(spark, "lake"),
    )


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from the landed sales files, quarantining invalid records."""
    return read_landed_csv(
        spark,
        table_path(data_dir, "landed_files"),
        SALES_CSV,
        create_scratch_dir(spark, "lake"),
    )


def write_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV partitioned by snapshot and category, then read it back."""
    lake_dir = create_scratch_dir(spark, "lake")
    write_snapshots(read_catalog(spark, data_dir), lake_dir)
    return read_snapshots(spark, lake_dir).drop("row_num")


def write_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales as CSV partitioned by day, rerun the latest day, and summarize each partition."""
    lake_dir = create_scratch_dir(spark, "lake")
    tickets = read_tickets(spark, data_dir)
    latest_sale_date = (
        get_sale_days(tickets).agg(F.max("sale_day").cast("string")).first()[0]
    )
    export.write_daily_sales(drop_redelivered(tickets), lake_dir)
    export.write_daily_sales(
        drop_redelivered(tickets.filter(col("sale_date") == latest_sale_date)), lake_dir
    )
    return export.summarize_days(export.read_daily_sales(spark, lake_dir))


def publish_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each input file's staged data as CSV, then read it back and return row counts."""
    lake_dir = create_scratch_dir(spark, "lake")
    publish_processed(
        read_catalog(spark, data_dir), read_tickets(spark, data_dir), lake_dir
    )
    return count_processed_rows(spark, lake_dir)


def rebuild_from_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the input, rebuild a warehouse from the processed zone alone, and report results per source file."""
    lake_dir = create_scratch_dir(spark, "lake")
    publish_processed(
        read_catalog(spark, data_dir), read_tickets(spark, data_dir), lake_dir
    )
    return rebuild_warehouse(
        create_scratch_warehouse(spark), processed_zone_path(lake_dir)
    )


def export_raw_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export catalog and sales as date-stamped CSV files, and summarize each day and snapshot by filename date."""
    lake_dir = create_scratch_dir(spark, "lake")
    raw_lake.export_raw_lake(
        read_catalog(spark, data_dir), read_tickets(spark, data_dir), lake_dir
    )
    return cast_keys_to_string(raw_lake.summarize_lake(spark, lake_dir))


def position_records_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert visitor position files from JSON to CSV with dates split into parts, then read them back."""
    lake_dir = create_scratch_dir(spark, "lake")
    convert_positions(spark, table_path(data_dir, "position_files"), lake_dir)
    return read_positions(spark, lake_dir)
