"""Approximate aggregations using mergeable sketches, which shuffle fixed-size summaries instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    lit,
    spark_partition_id,
    trunc,
)

from tillhouse.catalog.identity import colors_with_products
from tillhouse.sales.tickets import (
    deduplicate_sales,
    lookup_colors,
    filter_valid_dates,
    drop_missing_amounts,
    with_color,
)
from tillhouse.schemas import MONEY_TYPE
from tillhouse.storage import new_run_id

_MERGE_TASKS = 512

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_HLL_PRECISION = 14

# A KLL sketch of this size has a normalized rank error below 0.08% at 99% confidence.
_KLL_SIZE = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many colors bounds the error of each count at 0.022% of the month's rows.
_MAX_TRACKED_COLORS = 10_000
# Midpoint between the share that must be reported (0.1%) and the share that must be excluded (0.05%).
_MIN_FREQUENT_SHARE = 0.00075
# Upper bound on the number of colors that can reach that share, allowing for estimation error.
_MAX_FREQUENT_COLORS = 2_000


def _build_sketches(
    df: DataFrame, keys: Sequence[str], sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Compute the ``row_count`` and ``sketch`` for each key.

    Each input task builds one sketch per key. Sketches are merged in two stages so that a single task does not
    have to merge all of a key's sketches.
    """
    merge_bucket = (spark_partition_id() % _MERGE_TASKS).alias("part")
    partial_sketches = df.groupBy(*keys, merge_bucket).agg(
        count("*").alias("row_count"), sketch_agg.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), merge_agg.alias("sketch")
    )


def store_color_sketches(tickets: DataFrame, location: str) -> None:
    """Append a HyperLogLog sketch of the colors sold each day to the table at ``location``.

    Sketch union is idempotent, so late-arriving rows and replayed files can be appended safely.
    """
    sold_colors = with_color(filter_valid_dates(drop_missing_amounts(tickets))).select(
        "sale_day", "color"
    )
    sketches = _build_sketches(
        sold_colors,
        ["sale_day"],
        hll_sketch_agg("color", _HLL_PRECISION),
        hll_union_agg("sketch"),
    )
    sketches.drop("row_count").write.parquet(f"{location}/run_id={new_run_id()}")


def estimate_colors_sold(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct colors sold per day, per month and overall, using only the stored sketches."""
    sketches = spark.read.schema("sale_day date, sketch binary").parquet(location)
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("colors_estimate")
    periods_expr = "stack(2, 'day', sale_day, 'month', trunc(sale_day, 'month')) AS (grain, period_start)"
    overall = sketches.agg(lit("all"), lit(None).cast("date"), estimate)
    return (
        sketches.selectExpr(periods_expr, "sketch")
        .groupBy("grain", "period_start")
        .agg(estimate)
        .union(overall)
    )


def ticket_quantiles(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per category and currency. Each is an observed amount."""
    sales = lookup_colors(
        deduplicate_sales(tickets), colors_with_products(catalog, ["category"]), tickets
    )
    keys = ("category", "currency")
    amount_sketches = _build_sketches(
        sales.selectExpr(*keys, "bigint(amount * 100) AS cents"),
        keys,
        kll_sketch_agg_bigint("cents", _KLL_SIZE),
        kll_merge_agg_bigint("sketch", _KLL_SIZE),
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {quantile}D) * 0.01 AS {MONEY_TYPE}) AS {name}"
        for name, quantile in _QUANTILES.items()
    )
    return amount_sketches.selectExpr(*keys, "row_count AS tickets", *quantile_exprs)


def frequent_colors(tickets: DataFrame) -> DataFrame:
    """Estimate monthly counts for all colors in at least 0.1% of the month's raw rows, and none below 0.05%."""
    monthly_sketches = _build_sketches(
        with_color(filter_valid_dates(tickets)).select(
            trunc("sale_day", "month").alias("month_start"), "color"
        ),
        ["month_start"],
        expr(f"approx_top_k_accumulate(color, {_MAX_TRACKED_COLORS})"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_COLORS})"),
    )
    top_colors_expr = f"inline(approx_top_k_estimate(sketch, {_MAX_FREQUENT_COLORS})) AS (color, rows_estimate)"
    return (
        monthly_sketches.selectExpr(
            "month_start", "row_count AS month_rows", top_colors_expr
        )
        .filter(col("rows_estimate") >= col("month_rows") * _MIN_FREQUENT_SHARE)
        .select("month_start", "color", "month_rows", "rows_estimate")
    )
