"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and the number of iterations is polylogarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from tillhouse.operators.joins import with_group_aggregates
from tillhouse.storage import iterate_until


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, root, root, node) AS (node, neighbor)")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    with_min_neighbor = with_group_aggregates(
        _symmetrize_edges(links),
        ["node"],
        {"lowest": (F.min, "neighbor")},
        spread_by=["neighbor"],
    )
    return with_min_neighbor.filter("neighbor > node").selectExpr(
        "neighbor AS node", "least(node, lowest) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbor = with_group_aggregates(
        links, ["node"], {"lowest": (F.min, "root")}, spread_by=["root"]
    )
    return with_min_neighbor.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(
            count("*").alias("links"),
            expr("count_if(neighbor < node)").alias("lower_links"),
        )
    )
    return degrees.filter("lower_links > 0 AND links > 1").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots get no row of their own."""
    links = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    links = links.filter("node > root").distinct()
    return iterate_until(
        links, lambda df: _small_star(_large_star(df)), _is_star_forest, "links"
    )
