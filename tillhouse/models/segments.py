"""Assign demand segments based on each product's weekly sales pattern.

Sales rates are measured in tickets per trading day, and a difference counts only if it is both large and
statistically significant at the product's volume. Using fixed rules rather than clustering keeps segment
definitions stable across planning periods.

==========  =========================================================================
unsold      no sales in the period
sparse      too few tickets to detect a pattern
seasonal    mid-period peak or dip, or high weekly variation with no trend
launching   negligible sales at the start relative to the end
fading      negligible sales at the end relative to the start
growing     significantly higher sales at the end than at the start
declining   significantly lower sales at the end than at the start
steady      none of the above
==========  =========================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, trunc, unix_date

from tillhouse.catalog.identity import deduplicate_products
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sales.tickets import (
    get_dated_sales,
    sum_sales_by_product,
    get_sale_days,
    drop_missing_amounts,
)
from tillhouse.storage import materialize

MIN_TICKETS = 20

# The first quarter, middle half and last quarter of the period.
_PHASES = ("start", "middle", "end")

_STANDARD_ERRORS = 3
_WEAK_CHANGE_RATIO = 1.2
_MODERATE_CHANGE_RATIO = 1.5
_STRONG_CHANGE_RATIO = 4
_HIGH_VARIATION_THRESHOLD = 0.3


def _week_start(date_col: str) -> Column:
    return trunc(date_col, "week").alias("week_start")


def _build_week_calendar(tickets: DataFrame) -> DataFrame:
    """Return one row per week with sales, with its ``phase`` and ``exposure`` (its share of all trading days).

    Phase boundaries are quartiles of the trading days, so an outlier date years away does not stretch the period.
    """
    days = materialize(
        get_sale_days(drop_missing_amounts(tickets)).filter("sale_day IS NOT NULL"),
        "days",
    )
    day_count = days.agg(count("*")).scalar()
    quartiles = days.agg(
        expr("percentile(unix_date(sale_day), array(0.25, 0.75))")
    ).scalar()
    weeks = days.groupBy(_week_start("sale_day")).agg(
        count("*").alias("days"), avg(unix_date("sale_day")).alias("midweek")
    )
    phase = "CASE WHEN midweek < quartiles[0] THEN 'start' WHEN midweek > quartiles[1] THEN 'end' ELSE 'middle' END"
    return weeks.withColumns(
        {"quartiles": quartiles, "exposure": col("days") / day_count}
    ).selectExpr("week_start", "exposure", f"{phase} AS phase")


def _significantly_exceeds(phase: str, baseline: str, min_ratio: float) -> str:
    """Build a SQL predicate: the ``phase`` rate is significantly above ``baseline``, by at least ``min_ratio``."""
    total_tickets = f"({phase}_tickets + {baseline}_tickets)"
    expected_share = f"try_divide(period.{phase}, period.{phase} + period.{baseline})"
    standard_error = (
        f"sqrt({total_tickets} * {expected_share} * (1 - {expected_share}))"
    )
    return (
        f"({phase}_level >= {min_ratio} * {baseline}_level"
        f" AND {phase}_tickets - {total_tickets} * {expected_share} > {_STANDARD_ERRORS} * {standard_error})"
    )


def _has_peak_or_dip(min_ratio: float) -> str:
    """Build a SQL predicate: the middle phase peaks or dips by at least ``min_ratio`` against both other phases."""
    peak = " AND ".join(
        _significantly_exceeds("middle", phase, min_ratio) for phase in ("start", "end")
    )
    dip = " AND ".join(
        _significantly_exceeds(phase, "middle", min_ratio) for phase in ("start", "end")
    )
    return f"(({peak}) OR ({dip}))"


# Rule order matters: a weak peak or dip takes precedence over growing/declining, but not over launching/fading.
_SEGMENT_EXPR = f"""
    CASE WHEN tickets = 0 THEN 'unsold'
         WHEN tickets < {MIN_TICKETS} THEN 'sparse'
         WHEN {_has_peak_or_dip(_MODERATE_CHANGE_RATIO)} THEN 'seasonal'
         WHEN {_significantly_exceeds("end", "start", _STRONG_CHANGE_RATIO)} THEN 'launching'
         WHEN {_significantly_exceeds("start", "end", _STRONG_CHANGE_RATIO)} THEN 'fading'
         WHEN {_has_peak_or_dip(_WEAK_CHANGE_RATIO)} THEN 'seasonal'
         WHEN {_significantly_exceeds("end", "start", _MODERATE_CHANGE_RATIO)} THEN 'growing'
         WHEN {_significantly_exceeds("start", "end", _MODERATE_CHANGE_RATIO)} THEN 'declining'
         WHEN swing >= {_HIGH_VARIATION_THRESHOLD} AND excess > {_STANDARD_ERRORS} * sqrt(2 * period.weeks) THEN 'seasonal'
         ELSE 'steady'
    END AS segment"""


def assign_demand_segments(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalog product with its ``segment`` and supporting metrics.

    The three level columns hold the product's sales rate in each phase relative to its own average. ``swing`` is
    the coefficient of variation of its weekly rate, corrected for sampling noise.
    """
    weeks = _build_week_calendar(tickets)
    exposures_sql = ", ".join(
        f"sum(if(phase = '{phase}', exposure, 0)) AS {phase}" for phase in _PHASES
    )
    period = weeks.agg(expr(f"struct(count(*) AS weeks, {exposures_sql})")).scalar()

    weekly = sum_sales_by_product(
        get_dated_sales(tickets).select("*", _week_start("sale_day")),
        catalog,
        "week_start",
    )
    product_stats = (
        weekly.join(broadcast_if_small(weeks), "week_start")
        .groupBy("product")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("units").alias("units"),
            count("*").alias("weeks_sold"),
            expr("max_by(week_start, struct(units, week_start)) AS peak_week"),
            expr(
                "sum(pow(tickets, 2) / exposure) / sum(tickets) - sum(tickets) AS chi_square"
            ),
            *(
                expr(f"sum(if(phase = '{phase}', tickets, 0)) AS {phase}_tickets")
                for phase in _PHASES
            ),
        )
        .withColumn("period", period)
        .withColumn("excess", expr("greatest(chi_square - (period.weeks - 1), 0)"))
        .selectExpr(
            "*",
            "round(sqrt(excess / tickets), 4) AS swing",
            *(
                f"round(try_divide({phase}_tickets, tickets * period.{phase}), 4) AS {phase}_level"
                for phase in _PHASES
            ),
        )
    )
    count_cols = ("tickets", "units", "weeks_sold")
    level_cols = (f"{phase}_level" for phase in _PHASES)
    return (
        deduplicate_products(catalog)
        .select("product", "category")
        .join(product_stats, "product", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "product",
            "category",
            _SEGMENT_EXPR,
            *count_cols,
            "peak_week",
            *level_cols,
            "swing",
        )
    )
