"""Named queries for the standard ranking reports, computed from raw input or from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.common import cast_keys_to_string, create_loaded_warehouse
from tillhouse.reports import rankings
from tillhouse.sources.tables import read_catalog, read_tickets
from tillhouse.storage import create_scratch_dir


def _build_star_schema(spark: SparkSession, data_dir: str) -> rankings.Star:
    return rankings.Star.derived(
        read_catalog(spark, data_dir), read_tickets(spark, data_dir)
    )


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per sold product, the base table for all five reports."""
    return _build_star_schema(spark, data_dir).product_sales


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products."""
    return rankings.top_products(_build_star_schema(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the five best-selling categories."""
    return cast_keys_to_string(
        rankings.top_categories(_build_star_schema(spark, data_dir))
    )


def bottom_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the five worst-selling categories, excluding those with no sales."""
    return cast_keys_to_string(
        rankings.bottom_categories(_build_star_schema(spark, data_dir))
    )


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and subtitle of the five best-selling products."""
    return rankings.top_titles(_build_star_schema(spark, data_dir))


def top_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by title and subtitle, and return the five best-selling groups."""
    return rankings.top_title_groups(_build_star_schema(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category, including ties."""
    return cast_keys_to_string(
        rankings.top_products_per_category(_build_star_schema(spark, data_dir))
    )


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, write the five reports from it, and summarize the output."""
    output_dir = create_scratch_dir(spark, "reports")
    rankings.write_reports(create_loaded_warehouse(spark, data_dir), output_dir)
    return rankings.summarize_reports(spark, output_dir)
