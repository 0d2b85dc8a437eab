"""Extract descriptions and ratings from fetched product pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, when

from tillhouse.functions.markup import extract_page_details
from tillhouse.functions.text import full_match
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.schemas import MONEY_TYPE


def page_details(product_pages: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Extract ``short_description``, ``rating_text`` and ``rating`` from the latest fetch with HTML for each ``url``.

    ``has_page`` indicates whether such a fetch exists. Older fetches are never parsed. If ``only`` is given, pages
    are filtered to its ``url`` values before the fetches are sorted.
    """
    if only is not None:
        product_pages = product_pages.join(
            broadcast_if_small(only.select("url").distinct()), "url", "left_semi"
        )
    latest = keep_first(product_pages, ["url"], [isnull("html"), desc("fetched_at")])
    parsed = latest.select(
        "url",
        isnotnull("html").alias("has_page"),
        extract_page_details("html").alias("texts"),
    )
    rating = when(
        full_match("rating_text", r"\d+(\.\d+)?"),
        col("rating_text").try_cast(MONEY_TYPE),
    )
    return parsed.select("url", "has_page", "texts.*").withColumn("rating", rating)


def get_page_details(urls: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Return ``has_page``, ``page_description`` and ``page_rating`` for pages matching a ``prod_url`` in ``urls``."""
    return page_details(
        product_pages, only=urls.selectExpr("prod_url AS url")
    ).selectExpr(
        "url AS prod_url",
        "has_page",
        "short_description AS page_description",
        "rating AS page_rating",
    )


def attach_page_details(
    catalog: DataFrame, details: DataFrame, skew_like: DataFrame | None = None
) -> DataFrame:
    """Join :func:`get_page_details` output to catalog rows on ``prod_url``. See :func:`lookup` for ``skew_like``."""
    return lookup(
        catalog, details, ["prod_url"], spread_by=["uid"], skew_like=skew_like
    )


def backfill_page_details(catalog: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Refresh each uid's description and rating from its product page, falling back to the catalog values."""
    return attach_page_details(
        keep_first(catalog, ["uid"]), get_page_details(catalog, product_pages), catalog
    ).selectExpr(
        "uid",
        "prod_url",
        "has_page IS TRUE AS has_page",
        "coalesce(page_description, short_description) AS short_description",
        "coalesce(page_rating, rating) AS rating",
        """coalesce(page_description, short_description) IS DISTINCT FROM short_description
           OR coalesce(page_rating, rating) IS DISTINCT FROM rating AS changed""",
    )
