"""Rebuild a lost warehouse using only the lake's processed zone."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, lit

from tillhouse.functions.money import zero_if_null, sum_amounts
from tillhouse.schemas import INPUT_TABLES
from tillhouse.session import run_concurrently
from tillhouse.storage import COMPACT_CODEC, materialize
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.processed import (
    CATALOG,
    SALES,
    OutputSpec,
    mirrored_path,
    read_processed,
)
from tillhouse.warehouse.store import Warehouse


def rebuild_warehouse(warehouse: Warehouse, zone_path: str) -> DataFrame:
    """Reload all published rows with their original file and row number, so deduplication keeps the same rows.

    Returns:
        One row per ``source_file`` with its ``processed_path``, ``rows_read``, the counts of stored ``products``,
        ``colors`` and ``tickets`` that came from it, and the ``total_sales`` of those tickets.
    """

    def restore_input(output: OutputSpec, table: str) -> DataFrame:
        published_df = read_processed(warehouse.spark, zone_path, output).select(
            *INPUT_TABLES[table]
        )
        return materialize(published_df, table, COMPACT_CODEC)

    jobs = {
        "catalog": lambda: restore_input(CATALOG, "catalog_rows"),
        "sales": lambda: restore_input(SALES, "ticket_rows"),
    }
    inputs = run_concurrently(warehouse.spark, jobs)
    load_warehouse(warehouse, **inputs)
    metric_dfs = [
        *(df.selectExpr("source_file", "1 AS rows_read") for df in inputs.values()),
        warehouse.stored("product_dim").selectExpr("source_file", "1 AS products"),
        warehouse.stored("color_dim").selectExpr("source_file", "1 AS colors"),
        warehouse.stored("sales_fact").selectExpr(
            "source_file", "1 AS tickets", "sales"
        ),
    ]
    count_columns = ("rows_read", "products", "colors", "tickets")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("source_file")
        .agg(
            *(count(name).alias(name) for name in count_columns),
            zero_if_null(sum_amounts("sales")).alias("total_sales")
        )
        .withColumn(
            "processed_path",
            concat(lit("processed/"), mirrored_path("source_file", SALES.stage)),
        )
        .select("source_file", "processed_path", *count_columns, "total_sales")
    )
