"""Time-series sales reports. Only sales with a valid date are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_distinct,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tillhouse.catalog.history import get_latest_snapshot
from tillhouse.catalog.identity import deduplicate_colors
from tillhouse.functions.dates import date_range
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.ranking import rank_rows
from tillhouse.reports.breakdowns import CATEGORY_COLUMNS, product_totals_with_category
from tillhouse.sales.tickets import (
    MEASURES,
    sum_daily_category_sales,
    get_dated_sales,
    get_last_sale_day,
    sum_sales,
    rollup_aggregates,
)
from tillhouse.schemas import MONEY_TOTAL_TYPE

_SPIKE_BASELINE_DAYS = 28
_SPIKE_FACTOR = 2


def catalog_calendar(
    tickets: DataFrame, catalog: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Return zero-filled daily sales per colorway for the last sale day and the preceding ``lookback_days`` days.

    The sparse daily sales are joined as one map per colorway and expanded to all days afterwards,
    so the dense table is never shuffled.
    """
    end_date = get_last_sale_day(tickets)
    daily_sales = sum_sales(
        get_dated_sales(tickets).filter(
            col("sale_day") >= date_sub(end_date, lookback_days)
        ),
        "uid",
        "sale_day",
    )
    sales_by_uid = daily_sales.groupBy("uid").agg(
        map_from_entries(collect_list(struct("sale_day", struct(*MEASURES)))).alias(
            "by_day"
        )
    )
    return (
        catalog.select("uid")
        .distinct()
        .join(sales_by_uid, "uid", "left")
        .withColumn("end", end_date)
        .withColumn(
            "sale_day", explode(date_range(date_sub("end", lookback_days), "end"))
        )
        .withColumn("sold", try_element_at("by_day", "sale_day"))
        .select(
            "uid",
            "sale_day",
            *(zero_if_null(f"sold.{name}").alias(name) for name in MEASURES),
        )
    )


def calendar_rollup(tickets: DataFrame) -> DataFrame:
    """Aggregate sales and distinct colors per currency and day, with monthly, yearly and overall subtotals."""
    date_parts = ("year", "month", "day")
    sales_by_color = sum_sales(
        get_dated_sales(tickets), "color", "sale_day", "currency"
    ).selectExpr(
        "*",
        "year(sale_day) AS year",
        "month(sale_day) AS month",
        "day(sale_day) AS day",
    )
    grain_expr = """
        CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
             ELSE 'all' END AS grain"""
    return (
        sales_by_color.groupingSets(
            [["currency", *date_parts[:depth]] for depth in range(4)],
            "currency",
            *date_parts,
        )
        .agg(count_distinct("color").alias("colors"), *rollup_aggregates())
        .selectExpr(
            "currency",
            grain_expr,
            *date_parts,
            "tickets",
            "colors",
            "units",
            "total_sales",
        )
    )


def monthly_top_products(
    tickets: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return the products ranked 1 to ``k`` per month and category, with their rank in the previous month.

    The previous rank can exceed ``k``, so all products are ranked before filtering.
    """
    monthly_sales = product_totals_with_category(
        get_dated_sales(tickets), catalog, "month_start"
    ).filter("product IS NOT NULL")
    columns = ("month_start", "product", *CATEGORY_COLUMNS, "total_sales")
    ranked = rank_rows(
        monthly_sales.select(*columns),
        ["month_start", *CATEGORY_COLUMNS],
        "total_sales",
        "product",
        "category_rank",
    )
    product_window = Window.partitionBy("product").orderBy("month_start")
    sold_previous_month = lag("month_start").over(product_window) == add_months(
        "month_start", -1
    )
    previous_rank = when(sold_previous_month, lag("category_rank").over(product_window))
    return ranked.select(
        *columns, "category_rank", previous_rank.alias("previous_rank")
    ).filter(col("category_rank") <= k)


def category_daily_trend(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return daily sales per category with a rolling 7-day total, a running total and a spike flag.

    A spike exceeds twice the daily average of the previous four weeks. Windows run over daily aggregates.
    """
    category_window = Window.partitionBy("category").orderBy(unix_date("sale_day"))

    def sum_sales_between(start_offset: int, end_offset: int):
        return (
            F.sum("total_sales")
            .over(category_window.rangeBetween(start_offset, end_offset))
            .cast(MONEY_TOTAL_TYPE)
        )

    is_spike = f"baseline > 0 AND total_sales * {_SPIKE_BASELINE_DAYS} > baseline * {_SPIKE_FACTOR}"
    return (
        sum_daily_category_sales(tickets, catalog)
        .select(
            "category",
            "sale_day",
            "total_sales",
            sum_sales_between(-6, 0).alias("sales_7d"),
            sum_sales_between(Window.unboundedPreceding, 0).alias("running_sales"),
            sum_sales_between(-_SPIKE_BASELINE_DAYS, -1).alias("baseline"),
        )
        .withColumn("is_spike", expr(f"({is_spike}) IS TRUE"))
        .drop("baseline")
    )


def idle_stocked_colors(
    tickets: DataFrame, catalog: DataFrame, idle_days: int = 28
) -> DataFrame:
    """Return the latest snapshot's in-stock colors with no sales in the ``idle_days`` days up to the last sale day."""
    last_sales = (
        get_dated_sales(tickets)
        .groupBy("color")
        .agg(F.max("sale_day").alias("last_sale_day"))
    )
    return (
        deduplicate_colors(get_latest_snapshot(catalog))
        .filter("color_in_stock")
        .select("color", "product", "category", "color_current_price")
        .join(last_sales, "color", "left")
        .withColumn("idle_days", datediff(get_last_sale_day(tickets), "last_sale_day"))
        .filter(isnull("last_sale_day") | (col("idle_days") >= idle_days))
    )
