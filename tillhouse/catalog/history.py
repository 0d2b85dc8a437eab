"""Track catalog changes between snapshots, which the insert-only warehouse does not capture.

Rows are first deduplicated by item and snapshot, so each window partition has at most one row per snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    equal_null,
    lag,
    lead,
    row_number,
    struct,
    to_date,
    when,
)

from tillhouse.catalog.identity import deduplicate_colors_per_snapshot
from tillhouse.functions.money import sum_amounts
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import number_rows
from tillhouse.schemas import FILE_ORDER

PRICE_COLUMNS = ("currency", "color_full_price", "color_current_price")
COMPARED_COLUMNS = (
    "category",
    "channel",
    "color_current_price",
    "color_in_stock",
    "current_price",
    "label",
    "title",
)


def latest_snapshot_time(catalog: DataFrame) -> Column:
    """Return the latest snapshot timestamp as a scalar subquery."""
    return catalog.agg(F.max("snapshot_at")).scalar()


def get_latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return catalog.filter(col("snapshot_at") == latest_snapshot_time(catalog))


def aggregate_price_totals(catalog: DataFrame) -> DataFrame:
    """Count colorways and distinct products, and sum each colorway's product price, per snapshot and category."""
    return (
        keep_first(catalog, ["uid", "snapshot_at"])
        .groupBy("snapshot_at", "category")
        .agg(
            count("*").alias("colorways"),
            count_distinct("cloud_prod_id").alias("products"),
            sum_amounts("current_price").alias("total_price"),
        )
    )


def build_price_history(catalog: DataFrame) -> DataFrame:
    """Return one row per color and period of unchanged prices (SCD Type 2). Listing gaps do not end a period."""
    color_window = Window.partitionBy("color").orderBy("snapshot_at")
    prices = struct(*PRICE_COLUMNS)
    period_starts = (
        deduplicate_colors_per_snapshot(catalog)
        .withColumns(
            {
                "state_no": row_number().over(color_window),
                "states": count("*").over(Window.partitionBy("color")),
                "unchanged": equal_null(prices, lag(prices).over(color_window)),
            }
        )
        .filter("NOT unchanged")
    )
    next_start = coalesce(lead("state_no").over(color_window), col("states") + 1)
    return period_starts.select(
        "color",
        row_number().over(color_window).alias("version_no"),
        *PRICE_COLUMNS,
        col("snapshot_at").alias("valid_from"),
        lead("snapshot_at").over(color_window).alias("valid_to"),
        (next_start - col("state_no")).alias("snapshots"),
    )


def _build_snapshot_timeline(catalog: DataFrame) -> DataFrame:
    """Return each snapshot timestamp with the previous and next snapshot timestamps."""
    snapshot_times = number_rows(
        catalog.select("snapshot_at").distinct(), [], ["snapshot_at"], "place"
    )
    neighbors = snapshot_times.selectExpr("""stack(3,
                 place, snapshot_at, NULL, NULL,
                 place + 1, NULL, snapshot_at, NULL,
                 place - 1, NULL, NULL, snapshot_at
           ) AS (place, snapshot_at, previous_at, next_at)""")
    timeline = neighbors.groupBy("place").agg(
        *(F.max(name).alias(name) for name in neighbors.columns[1:])
    )
    return timeline.filter("snapshot_at IS NOT NULL").drop("place")


def diff_snapshots(catalog: DataFrame) -> DataFrame:
    """Return the colorways ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    uid_window = Window.partitionBy("uid").orderBy("snapshot_at")
    changed_columns = [
        when(~equal_null(name, lag(name).over(uid_window)), name)
        for name in COMPARED_COLUMNS
    ]
    transitions = keep_first(catalog, ["uid", "snapshot_at"]).select(
        "uid",
        "snapshot_at",
        lag("snapshot_at").over(uid_window).alias("last_listed"),
        lead("snapshot_at").over(uid_window).alias("next_listed"),
        concat_ws(",", *changed_columns).alias("differing"),
    )
    # A row can emit two events: an addition or change in its own snapshot, and a removal in the next.
    events_expr = """
        stack(2,
              snapshot_at, CASE WHEN added THEN 'added' WHEN changed THEN 'changed' END, if(changed, differing, NULL),
              next_at, if(removed, 'removed', NULL), NULL
        ) AS (snapshot_at, change_type, changed_columns)"""
    return (
        transitions.join(
            broadcast_if_small(_build_snapshot_timeline(catalog)), "snapshot_at"
        )
        .selectExpr(
            "*",
            "last_listed IS DISTINCT FROM previous_at AS added",
            "last_listed = previous_at AND differing != '' AS changed",
            "next_listed IS DISTINCT FROM next_at AS removed",
        )
        .selectExpr("uid", events_expr)
        .filter("change_type IS NOT NULL")
        .select("snapshot_at", "uid", "change_type", "changed_columns")
    )


def build_listing_history(catalog: DataFrame) -> DataFrame:
    """Return each uid's latest snapshot row per day, valid from that day (``valid_from``) to ``valid_to`` (exclusive)."""
    with_valid_from = catalog.withColumn("valid_from", to_date("snapshot_at"))
    daily_listings = keep_first(
        with_valid_from, ["uid", "valid_from"], [desc("snapshot_at"), *FILE_ORDER]
    )
    return daily_listings.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy("uid").orderBy("valid_from")),
    )
