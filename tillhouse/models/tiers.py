"""Cluster prices into tiers with one-dimensional k-means, for all currencies at once.

Iterations run on a histogram of prices in integer cents. Centroids are stored as a sum and a count rather than a
float, so a price equidistant from two centroids is always assigned to the lower one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from tillhouse.catalog.identity import deduplicate_colors
from tillhouse.operators.joins import MAX_BROADCAST_ROWS
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import MONEY_TYPE
from tillhouse.storage import materialize

_ITERATIONS_PER_CHECKPOINT = 4

# The boundary between adjacent tiers a and b is the midpoint of their means, rounded down to a cent.
_BOUNDARY_EXPR = """
    (a.cents * b.colors + b.cents * a.colors
     - pmod(a.cents * b.colors + b.cents * a.colors, 2BD * a.colors * b.colors)) DIV (2BD * a.colors * b.colors)"""
_BOUNDARIES_EXPR = f"array_compact(zip_with(tiers, slice(tiers, 2, size(tiers)), (a, b) -> {_BOUNDARY_EXPR}))"
_CONVERGED_EXPR = "forall(transform(cuts, (cut, i) -> tiers[i].high <= cut AND cut < tiers[i + 1].low), stays -> stays)"


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return one row per currency with its non-empty ``tiers`` by ascending price and their boundaries (``cuts``)."""
    tier_stats = assignments.groupBy("currency", "tier").agg(
        expr(
            """struct(min(price) AS low, max(price) AS high, sum(colors) AS colors,
                      sum(CAST(price AS decimal(18,0)) * colors) AS cents) AS summary"""
        )
    )
    by_currency = tier_stats.groupBy("currency").agg(
        expr("sort_array(collect_list(summary)) AS tiers")
    )
    return by_currency.selectExpr("*", f"{_BOUNDARIES_EXPR} AS cuts")


def _init_centroids(histogram: DataFrame, k: int) -> DataFrame:
    """Initialize centroids at the median prices of ``k`` equal-frequency bins of each currency's colours."""
    ranks = expr(
        f"transform(sequence(1, {2 * k - 1}, 2), odd -> (group_total * odd + {2 * k - 1}) DIV {2 * k})"
    )
    contains_rank = expr(
        "exists(places, place -> place BETWEEN running_total - colors + 1 AND running_total)"
    )
    cumulative = with_running_totals(
        histogram, ["currency"], ["price"], "colors"
    ).withColumn("places", ranks)
    return _compute_centroids(
        cumulative.filter(contains_rank).withColumnRenamed("position", "tier")
    )


def price_tiers(catalog: DataFrame, k: int = 5, max_iterations: int = 20) -> DataFrame:
    """Cluster colour prices into at most ``k`` tiers per currency, numbered in ascending price order."""
    priced = deduplicate_colors(catalog).filter(
        "currency IS NOT NULL AND color_current_price IS NOT NULL"
    )
    prices_cents = priced.selectExpr(
        "currency", "bigint(color_current_price * 100) AS price"
    )
    histogram = materialize(
        prices_cents.groupBy("currency", "price").agg(count("*").alias("colors")),
        "prices",
    )
    centroids = materialize(_init_centroids(histogram, k), "centres")
    can_broadcast = centroids.count() <= MAX_BROADCAST_ROWS
    for iteration in range(1, max_iterations + 1):
        boundaries = centroids.select("currency", "cuts")
        with_boundaries = histogram.join(
            broadcast(boundaries) if can_broadcast else boundaries, "currency"
        )
        centroids = _compute_centroids(
            with_boundaries.selectExpr(
                "*", "size(filter(cuts, cut -> cut < price)) AS tier"
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            centroids = materialize(centroids, "centres")
            if centroids.filter(f"NOT {_CONVERGED_EXPR}").isEmpty():
                break
    return centroids.selectExpr(
        "currency", "posexplode(tiers) AS (place, summary)"
    ).selectExpr(
        "currency",
        "place + 1 AS tier",
        "summary.colors",
        f"CAST(summary.low * 0.01 AS {MONEY_TYPE}) AS low_price",
        f"CAST(summary.high * 0.01 AS {MONEY_TYPE}) AS high_price",
        "double(summary.cents) / (100 * summary.colors) AS mean_price",
    )
