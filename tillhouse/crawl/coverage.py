"""Crawl coverage metrics: ingestion counts and overlap between search terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    posexplode_outer,
    struct,
    when,
)

from tillhouse.crawl.feed import (
    PRODUCT_TYPE,
    colorway_uid,
    explode_colorways,
    has_type,
    get_used_pages,
)


def compute_ingest_counts(
    pages: DataFrame, product_type: str = PRODUCT_TYPE
) -> DataFrame:
    """Compute funnel counts per crawl, from landed pages to distinct colourways. ``pages`` must include ``status``.

    Outer explodes keep at least one row per page and item. Each is counted on its first row, so the feed is decoded once.
    """
    matches_type = has_type(product_type)
    exploded = pages.selectExpr(
        "crawl_id",
        "status = 'used' AS used",
        "posexplode_outer(if(status = 'used', items, NULL)) AS (item_pos, item)",
    ).select(
        "*",
        posexplode_outer(when(matches_type, col("item.colorways"))).alias(
            "color_pos", "colorway"
        ),
    )
    is_first_item_row = expr("item_pos IS NOT NULL AND coalesce(color_pos, 0) = 0")
    is_first_page_row = expr("coalesce(item_pos, 0) = 0 AND coalesce(color_pos, 0) = 0")
    return exploded.groupBy("crawl_id").agg(
        count_if(is_first_page_row).alias("pages_landed"),
        count_if(is_first_page_row & col("used")).alias("pages_used"),
        count_if(is_first_item_row).alias("items_seen"),
        count_if(is_first_item_row & matches_type).alias("footwear_items"),
        count(colorway_uid()).alias("rows_seen"),
        count_distinct(colorway_uid()).alias("rows_kept"),
    )


def compute_search_term_overlap(
    pages: DataFrame, product_type: str = PRODUCT_TYPE
) -> DataFrame:
    """Count each search term's colourways by the term they are assigned to after deduplication."""
    colorways = explode_colorways(get_used_pages(pages), product_type).filter(
        "uid IS NOT NULL"
    )
    # The collected set is bounded: a colourway has at most one entry per search term.
    terms = colorways.groupBy("crawl_id", "uid").agg(
        collect_set(struct("priority", "category")).alias("terms")
    )
    return (
        terms.selectExpr(
            "explode(terms.category) AS found_category",
            "array_min(terms).category AS kept_category",
        )
        .groupBy("found_category", "kept_category")
        .agg(count("*").alias("colorways"))
        .withColumn(
            "share",
            col("colorways")
            / F.sum("colorways").over(Window.partitionBy("found_category")),
        )
    )
