"""Deduplicate raw ticket rows into sales and aggregate them.

A sale, as stored in the fact table, is the first row with a non-null amount for a ticket ID and date.
To avoid join skew from best-sellers, sales are pre-aggregated by color. Where daily grain is needed and
pre-aggregation would barely reduce the row count, a salted lookup join is used instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from tillhouse.catalog.history import build_listing_history
from tillhouse.catalog.identity import colors_with_products, deduplicate_colors
from tillhouse.functions import ColumnOrName
from tillhouse.functions.dates import parse_iso_date
from tillhouse.functions.keys import extract_color_id
from tillhouse.functions.money import zero_if_null, sum_amounts
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.schemas import FILE_ORDER

SALE_KEY = ("ticket_id", "sale_date")
MEASURES = ("tickets", "units", "total_sales")


def with_color(tickets: DataFrame) -> DataFrame:
    """Add ``color``, extracted from the uid suffix. It is the only key used to attribute a sale to a product."""
    return tickets.withColumn("color", extract_color_id("uid"))


def drop_missing_amounts(tickets: DataFrame) -> DataFrame:
    """Drop rows with a null amount, so that they cannot displace a valid sale during deduplication."""
    return tickets.filter("amount IS NOT NULL")


def filter_valid_dates(tickets: DataFrame) -> DataFrame:
    """Keep rows whose ``sale_date`` is a valid ``yyyy-MM-dd`` date, adding the parsed date as ``sale_day``."""
    return tickets.withColumn("sale_day", parse_iso_date("sale_date")).filter(
        "sale_day IS NOT NULL"
    )


def deduplicate_sales(
    tickets: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Return one row per sale with its ``color``, dropping replays, corrections and colliding tickets."""
    return keep_first(with_color(drop_missing_amounts(tickets)), SALE_KEY, order_by)


def get_dated_sales(tickets: DataFrame) -> DataFrame:
    """Return the :func:`deduplicate_sales` rows that have a valid date, adding ``sale_day`` and ``month_start``."""
    sales = keep_first(
        with_color(filter_valid_dates(drop_missing_amounts(tickets))),
        ["ticket_id", "sale_day"],
    )
    return sales.withColumn("month_start", trunc("sale_day", "month"))


def get_sale_days(tickets: DataFrame) -> DataFrame:
    """Parse each distinct ``sale_date`` into a ``sale_day``, which is null for invalid dates."""
    return (
        tickets.select("sale_date")
        .distinct()
        .select(parse_iso_date("sale_date").alias("sale_day"))
    )


def get_last_sale_day(tickets: DataFrame) -> Column:
    """Return the latest valid date with a sale, as a scalar subquery."""
    return get_sale_days(drop_missing_amounts(tickets)).agg(F.max("sale_day")).scalar()


def measure_aggregates() -> list[Column]:
    """Return the ``tickets``, ``units`` and ``total_sales`` aggregates. No currency conversion is applied."""
    return [
        count("*").alias("tickets"),
        zero_if_null(F.sum("quantity")).alias("units"),
        sum_amounts("amount").alias("total_sales"),
    ]


def sum_sales(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group sales by ``keys`` and compute :func:`measure_aggregates`."""
    return sales.groupBy(*keys).agg(*measure_aggregates())


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up the result of :func:`sum_sales` to a coarser grain."""
    return [
        F.sum("tickets").alias("tickets"),
        F.sum("units").alias("units"),
        sum_amounts("total_sales").alias("total_sales"),
    ]


def sum_sales_by_product(sales: DataFrame, catalog: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by ``product`` and ``keys``. Unknown colors are grouped under a null product."""
    color_products = deduplicate_colors(catalog).select("color", "product")
    sales_by_color = sum_sales(sales, "color", *keys).join(
        color_products, "color", "left"
    )
    return sales_by_color.groupBy("product", *keys).agg(*rollup_aggregates())


def lookup_colors(sales: DataFrame, colors: DataFrame, tickets: DataFrame) -> DataFrame:
    """Left-join ``sales`` to ``colors``, salting the color keys that are skewed in the raw ``tickets``."""
    return lookup(
        sales, colors, ["color"], spread_by=["ticket_id"], skew_like=with_color(tickets)
    )


def join_catalog_as_of_sale(
    tickets: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Enrich :func:`get_dated_sales` with catalog ``columns`` using a point-in-time join on uid and sale date."""
    return lookup(
        get_dated_sales(tickets),
        build_listing_history(catalog).selectExpr(
            "uid", "valid_from", "valid_to", *columns
        ),
        ["uid"],
        spread_by=["ticket_id"],
        skew_like=tickets,
        condition=expr(
            "valid_from <= sale_day AND (valid_to IS NULL OR sale_day < valid_to)"
        ),
    )


def sum_daily_category_sales(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales by ``category`` and ``sale_day``. Unknown colors are grouped under a null category."""
    sales = lookup_colors(
        get_dated_sales(tickets), colors_with_products(catalog, ["category"]), tickets
    )
    return sum_sales(sales, "category", "sale_day")
