"""Forecast daily units per category as shop-wide level * weekday factor * category share.

The level and weekday factors are shop-wide medians, so holiday spikes do not distort the forecast and small
categories share the weekly seasonality of large ones. The full history is used: unweighted for the weekday
factors, and with exponentially decaying weights for the level and the shares.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    median,
    weekday,
    when,
)

from tillhouse.functions.dates import date_range
from tillhouse.functions.money import zero_if_null
from tillhouse.sales.tickets import sum_daily_category_sales
from tillhouse.storage import materialize

# With at least this much history, assume the shop is closed on any weekday that never had a sale.
_MIN_DAYS_TO_INFER_CLOSURES = 14


def aggregate_daily_units(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum ``units`` per non-null ``category`` and ``sale_day`` with sales, materialized for reuse by the model."""
    daily_sales = sum_daily_category_sales(tickets, catalog).filter(
        "category IS NOT NULL"
    )
    return materialize(
        daily_sales.select("category", "sale_day", "units"), "daily-units"
    )


def _weighted_median(df: DataFrame, value_col: str, weight: Column) -> Column:
    """Return the weighted median as a scalar subquery. ``df`` has one row per day, so the global window is small."""
    cumulative_share = F.sum(weight).over(Window.orderBy(value_col)) / F.sum(
        weight
    ).over(Window.partitionBy())
    return (
        df.withColumn("share", cumulative_share)
        .filter("share >= 0.5")
        .agg(F.min(value_col))
        .scalar()
    )


def forecast(
    history: DataFrame,
    start: Column,
    end: Column,
    level_half_life: float = 14,
    share_half_life: float = 7,
) -> DataFrame:
    """Compute ``forecast_units`` for each category in ``history`` and each ``sale_day`` from ``start`` to ``end``.

    Days with no sales at all are treated as missing data, not as zero demand.

    Args:
        level_half_life, share_half_life: half-lives in days of the weights used for the shop-wide level and for
            the category shares, respectively.
    """
    sales = history.filter("units > 0")
    sales = sales.withColumn(
        "age", datediff(sales.agg(F.max("sale_day")).scalar(), "sale_day")
    )
    by_day = sales.groupBy("age", weekday("sale_day").alias("weekday"))
    daily_totals = materialize(by_day.agg(F.sum("units").alias("units")), "shop-units")
    weekday_medians = daily_totals.groupBy("weekday").agg(
        median("units").alias("usual_units")
    )
    levels = daily_totals.join(weekday_medians, "weekday").withColumn(
        "level", expr("units / usual_units")
    )
    level = _weighted_median(
        levels, "level", F.pow(lit(0.5), col("age") / level_half_life)
    )
    default_units = daily_totals.agg(
        when(F.max("age") + 1 < _MIN_DAYS_TO_INFER_CLOSURES, median("units"))
    ).scalar()

    weighted_units = F.sum(col("units") * F.pow(lit(0.5), col("age") / share_half_life))
    category_weights = sales.groupBy("category").agg(weighted_units.alias("weight"))
    share = col("weight") / sales.agg(weighted_units).scalar()

    forecast_ranges = (
        history.select("category").distinct().withColumns({"start": start, "end": end})
    )
    return (
        forecast_ranges.join(category_weights, "category", "left")
        .withColumn("sale_day", explode(date_range("start", "end")))
        .join(weekday_medians, weekday("sale_day") == col("weekday"), "left")
        .select(
            "category",
            "sale_day",
            F.round(
                zero_if_null(level * coalesce("usual_units", default_units) * share), 4
            ).alias("forecast_units"),
        )
    )


def backtest(daily_units: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` days from the preceding history, and include ``actual_units`` for comparison."""
    end = daily_units.agg(F.max("sale_day")).scalar()
    start = date_sub(end, horizon - 1)
    return (
        forecast(daily_units.filter(col("sale_day") < start), start, end)
        .join(daily_units, ["category", "sale_day"], "left")
        .select(
            "category",
            "sale_day",
            zero_if_null("units").alias("actual_units"),
            "forecast_units",
        )
    )
