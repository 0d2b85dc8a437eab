"""Parse the product search feed, select each crawl's usable pages, and flatten their items and colourways."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from tillhouse.functions.keys import short_id, variant_uid
from tillhouse.functions.text import expand_url
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.schemas import CATALOG_FIELDS, MONEY_TYPE
from tillhouse.sources.json_format import parse_json_column

# Feed page size and crawl defaults: page limit per search term, product type and base URL.
PAGE_SIZE = 24
MAX_PAGES = 200
PRODUCT_TYPE = "FOOTWEAR"
SITE = "https://shop.example"

PAGE_KEY = ("crawl_id", "category", "page_no")

_PRICE_SCHEMA = f"struct<currency string, fullPrice {MONEY_TYPE}, currentPrice {MONEY_TYPE}, discounted boolean>"
_COLORWAY_SCHEMA = f"""struct<
    cloudProductId string, colorDescription string, label string, price {_PRICE_SCHEMA}, images struct<portraitURL string>,
    inStock boolean, isBestSeller boolean, isMemberExclusive boolean, isNew boolean>"""
ITEM_SCHEMA = f"""struct<
    id string, cloudProductId string, productType string, title string, subtitle string, colorDescription string,
    label string, prebuildId string, url string, price {_PRICE_SCHEMA}, salesChannel array<string>,
    colorways array<{_COLORWAY_SCHEMA}>,
    customizable boolean, hasExtendedSizing boolean, inStock boolean, isComingSoon boolean, isBestSeller boolean,
    isExcluded boolean, isGiftCard boolean, isJersey boolean, isLaunch boolean, isMemberExclusive boolean,
    isNBA boolean, isNFL boolean, isSustainable boolean>"""

# Pruned schemas for identifying colourways and listing items. The parser skips all other fields.
_ID_FIELDS = "cloudProductId string, productType string, colorways array<struct<cloudProductId string>>"
ITEM_IDS_SCHEMA = f"struct<{_ID_FIELDS}>"
ITEM_SUMMARY_SCHEMA = f"struct<{_ID_FIELDS}, title string, price {_PRICE_SCHEMA}, salesChannel array<string>>"


def decode_pages(feed_pages: DataFrame, item_schema: str = ITEM_SCHEMA) -> DataFrame:
    """Parse the feed JSON into one row per distinct page, with ``readable``, ``items`` and ``item_count``.

    ``body`` is retained only for unreadable pages, so they can be quarantined.
    """
    decoded = parse_json_column(
        feed_pages,
        "body",
        f"struct<data struct<products struct<products array<{item_schema}>>>>",
    )
    return decoded.selectExpr(
        *PAGE_KEY,
        "fetched_at",
        "readable",
        "if(readable, NULL, body) AS body",
        "value.data.products.products AS items",
        "array_size(value.data.products.products) AS item_count",
    ).dropDuplicates(list(PAGE_KEY))


def get_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages to quarantine, each with its raw body and rejection reason."""
    reason_expr = "if(body IS NULL, 'no body', 'not valid JSON') AS reason"
    return pages.filter("NOT readable").selectExpr(
        *PAGE_KEY, "fetched_at", "body", reason_expr
    )


def with_status(
    pages: DataFrame, search_terms: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Add each page's ``status`` (``used`` or an exclusion reason) and its search term's ``priority``.

    Pagination for a term ends at its first readable page without an item list. Empty lists, unreadable pages and
    gaps in the page numbers do not end it. ``pages`` should be materialized: a separate scan of a few narrow columns
    finds the end pages, which avoids shuffling the items.
    """
    is_end_page = expr("readable AND item_count IS NULL")
    end_pages = (
        pages.filter(is_end_page)
        .groupBy("crawl_id", "category")
        .agg(F.min("page_no").alias("first_end"))
    )
    status = (
        when(isnull("priority"), "unknown_term")
        .when(col("page_no") >= max_pages, "over_limit")
        .when(col("page_no") > col("first_end"), "after_end")
        .when(is_end_page, "end")
        .when(~col("readable"), "unreadable")
        .otherwise("used")
    )
    return (
        pages.join(broadcast_if_small(search_terms), "category", "left")
        .join(broadcast_if_small(end_pages), ["crawl_id", "category"], "left")
        .withColumn("status", status)
        .drop("first_end")
    )


def get_used_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that :func:`with_status` marked as ``used``."""
    return pages.filter("status = 'used'")


def explode_items(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per ``item``, with its zero-based ``item_pos`` on the page."""
    return pages.selectExpr("* EXCEPT (items)", "posexplode(items) AS (item_pos, item)")


def list_items(pages: DataFrame) -> DataFrame:
    """Return one row per item, with its summary fields and its ``feed_offset`` in the search term's results."""
    return explode_items(pages).selectExpr(
        *PAGE_KEY,
        "item_pos",
        f"{PAGE_SIZE}L * page_no + item_pos AS feed_offset",
        "item.cloudProductId AS cloud_prod_id",
        "item.productType AS product_type",
        "item.title",
        "item.price.currency",
        "item.price.currentPrice AS current_price",
        "item.salesChannel AS channels",
        "coalesce(array_size(item.colorways), 0) AS colorway_count",
    )


def has_type(product_type: str) -> Column:
    """Check whether the exploded ``item`` has exactly the given product type."""
    return col("item.productType") == product_type


def colorway_uid() -> Column:
    """Build the uid from the exploded ``item`` and ``colorway``. Return null if either id is null."""
    return variant_uid("item.cloudProductId", "colorway.cloudProductId")


def explode_colorways(pages: DataFrame, product_type: str = PRODUCT_TYPE) -> DataFrame:
    """Explode items of ``product_type`` to one row per ``colorway``, with its one-based ``color_num`` and its ``uid``."""
    return (
        explode_items(pages)
        .filter(has_type(product_type))
        .selectExpr("*", "posexplode(item.colorways) AS (color_pos, colorway)")
        .withColumns({"color_num": col("color_pos") + 1, "uid": colorway_uid()})
    )


def flatten_colorways(
    pages: DataFrame, product_type: str = PRODUCT_TYPE, site: str = SITE
) -> DataFrame:
    """Flatten :func:`explode_colorways` output into the catalog columns sourced from the feed. ``channel`` is an array."""
    field_exprs = [
        f"{field.feed_field} AS {field.name}"
        for field in CATALOG_FIELDS
        if field.feed_field
    ]
    return (
        explode_colorways(pages, product_type)
        .withColumns(
            {"short_id": short_id("item.id"), "prod_url": expand_url("item.url", site)}
        )
        .selectExpr("* EXCEPT (item, colorway, color_pos)", *field_exprs)
    )
