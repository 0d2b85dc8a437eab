"""Named queries for sales breakdowns, trends and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.common import read_tickets_and_catalog
from tillhouse.reports import breakdowns, estimates, over_time
from tillhouse.sources.tables import read_tickets
from tillhouse.storage import create_scratch_dir


def sales_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized sales with colour, product and category attributes."""
    return breakdowns.enrich_sales_with_product(
        *read_tickets_and_catalog(spark, data_dir)
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and sales share per category, including categories with no sales."""
    return breakdowns.sales_by_category(*read_tickets_and_catalog(spark, data_dir))


def rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's rank and sales share within its category."""
    return breakdowns.rank_in_category(*read_tickets_and_catalog(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative sales share: the first 80% (A), the next 15% (B) and the rest (C)."""
    return breakdowns.assign_abc_classes(*read_tickets_and_catalog(spark, data_dir))


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per channel, both fully attributed and allocated evenly across each product's channels."""
    return breakdowns.sales_by_channel(*read_tickets_and_catalog(spark, data_dir))


def sales_by_product_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product for each label, flag and star rating."""
    return breakdowns.sales_by_traits(*read_tickets_and_catalog(spark, data_dir))


def markdown_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and forgone revenue by category and markdown band."""
    return breakdowns.markdown_sales(*read_tickets_and_catalog(spark, data_dir))


def catalog_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily sales per colourway for the last 91 days."""
    return over_time.catalog_calendar(*read_tickets_and_catalog(spark, data_dir))


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales per currency into daily, monthly, yearly and grand totals."""
    return over_time.calendar_rollup(read_tickets(spark, data_dir))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category and month, with their previous month's rank."""
    return over_time.monthly_top_products(*read_tickets_and_catalog(spark, data_dir))


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with rolling and cumulative sums and a spike flag."""
    return over_time.category_daily_trend(*read_tickets_and_catalog(spark, data_dir))


def idle_stocked_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock colours with no sales for at least four weeks."""
    return over_time.idle_stocked_colors(*read_tickets_and_catalog(spark, data_dir))


def approx_colors_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct colours sold per day, per month and overall."""
    sketch_dir = create_scratch_dir(spark, "color-sketches")
    estimates.store_color_sketches(read_tickets(spark, data_dir), sketch_dir)
    return estimates.estimate_colors_sold(spark, sketch_dir)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of sale amounts per category and currency."""
    return estimates.ticket_quantiles(*read_tickets_and_catalog(spark, data_dir))


def approx_best_selling_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent colours in the raw sales, with approximate counts."""
    return estimates.frequent_colors(read_tickets(spark, data_dir))
