"""Export catalog and sales data as a raw lake of CSV files with dated names, matching the outlets' delivery format.

The result is a regular landing directory, so the manifest, the date load and the daily run can all read it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, regexp_extract, when

from tillhouse.catalog.export import deduplicate_snapshot_rows
from tillhouse.functions.dates import format_snapshot_stamp
from tillhouse.functions.keys import date_key
from tillhouse.functions.money import sum_amounts
from tillhouse.operators.dedup import count_lines, drop_redelivered
from tillhouse.operators.joins import cache_or_materialize
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.operators.ranking import INDEX_PER_TASK, sort_with_index
from tillhouse.sales.export import quarantine_undated
from tillhouse.sales.tickets import filter_valid_dates
from tillhouse.schemas import FILE_ORDER
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.sources.landing import open_landing
from tillhouse.sources.manifest import build_file_manifest
from tillhouse.sources.sinks import to_csv_records, write_named_csv


def _export_sales(tickets: DataFrame, lake_dir: str) -> None:
    line_counts_df = cache_or_materialize(count_lines(tickets))
    uid_packer = PackedIds(
        "uid",
        uuids=2,
        row_count=line_counts_df.agg(F.sum("distinct_rows")).first()[0] or 0,
    )
    valid_df = filter_valid_dates(drop_redelivered(tickets, line_counts=line_counts_df))
    packed_df = uid_packer.pack(valid_df).withColumn("owner", col("sale_date"))
    destinations_df = filter_valid_dates(
        tickets.select("sale_date").distinct()
    ).selectExpr(
        "sale_date AS owner",
        f"'{SALES_CSV.folder}' || replace(sale_date, '-', '/') AS folder",
        "'_' || replace(sale_date, '-', '_') AS ending",
    )
    indexed_df = sort_with_index(
        packed_df,
        ["owner", *FILE_ORDER],
        "row_num",
        uid_packer.tasks(tickets.sparkSession),
    )
    # Each file is written by a single task, so the row's offset within its task is a sufficient index.
    records_df = uid_packer.unpack(indexed_df).withColumn(
        "row_num", col("row_num") % INDEX_PER_TASK
    )
    write_named_csv(
        to_csv_records(records_df, SALES_CSV, ["owner"]), destinations_df, lake_dir
    )


def _export_catalog(catalog: DataFrame, lake_dir: str) -> None:
    timestamps_df = catalog.select(
        format_snapshot_stamp("snapshot_at").alias("owner")
    ).distinct()
    destinations_df = timestamps_df.selectExpr(
        "owner", f"'{CATALOG_CSV.folder}' AS folder", "'_' || owner AS ending"
    )
    deduplicated_df = deduplicate_snapshot_rows(catalog).withColumnRenamed(
        "snapshot", "owner"
    )
    write_named_csv(
        to_csv_records(deduplicated_df, CATALOG_CSV, ["owner"]),
        destinations_df,
        lake_dir,
    )


def export_raw_lake(catalog: DataFrame, tickets: DataFrame, lake_dir: str) -> None:
    """Write ``data/sales/yyyy/MM/dd/<part>_yyyy_MM_dd.csv`` and ``data/products/<part>_<stamp>.csv``.

    Each sales line is exported once, and each uid's first line per snapshot. Read by path and then by index, records
    are in their original order. Exporting a day or snapshot again replaces its own files only. Sales whose date is no
    real day go to ``lake_dir/quarantine/sales``.
    """
    jobs = {
        "sales": lambda: _export_sales(tickets, lake_dir),
        "catalog": lambda: _export_catalog(catalog, lake_dir),
        "quarantine": lambda: quarantine_undated(tickets, lake_dir),
    }
    run_concurrently(catalog.sparkSession, jobs)


def summarize_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the directory, row statistics, sales total and date key per day or snapshot found in the file names."""
    landing_zone = open_landing(spark, lake_dir)
    # Exported files are bounded in size, so one task can read each in multiline mode, allowing line breaks in fields.
    sales_df = landing_zone.records(replace(SALES_CSV, multi_line=True)).select(
        "file_path", "row_num", "uid", "amount"
    )
    products_df = landing_zone.records(CATALOG_CSV).selectExpr(
        "file_path", "row_num", "uid", "NULL"
    )
    file_stats_df = (
        sales_df.union(products_df)
        .groupBy("file_path")
        .agg(
            count("*").alias("row_count"),
            min_by("uid", "row_num").alias("first_uid"),
            max_by("uid", "row_num").alias("last_uid"),
            sum_amounts("amount").alias("amount"),
        )
    )
    return (
        build_file_manifest(landing_zone.files())
        .join(file_stats_df, "file_path")
        .groupBy("kind", "named_at")
        .agg(
            F.min(regexp_extract("file_path", ".*/", 0)).alias("folder"),
            F.sum("row_count").alias("row_count"),
            min_by("first_uid", "list_position").alias("first_uid"),
            max_by("last_uid", "list_position").alias("last_uid"),
            sum_amounts("amount").alias("total_sales"),
            F.min(
                when(col("kind") == SALES_CSV.kind, date_key("file_stem", "_"))
            ).alias("date_id"),
        )
    )
