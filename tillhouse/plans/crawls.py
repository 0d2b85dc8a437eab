"""Named queries that transform landed feed pages and product pages into a catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.crawl import coverage, feed, pages, snapshot
from tillhouse.plans.common import create_scratch_warehouse
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.tables import read_catalog, read_table
from tillhouse.storage import materialize, create_scratch_dir
from tillhouse.warehouse.views import get_catalog_listing


def _read_pages_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded_pages = feed.decode_pages(
        read_table(spark, data_dir, "feed_pages"), feed.ITEM_IDS_SCHEMA
    )
    return feed.with_status(
        materialize(decoded_pages, "pages"), read_table(spark, data_dir, "search_terms")
    )


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feed pages into one typed row per item, quarantining unreadable pages."""
    decoded_pages = materialize(
        feed.decode_pages(
            read_table(spark, data_dir, "feed_pages"), feed.ITEM_SUMMARY_SCHEMA
        ),
        "pages",
    )
    add_to_quarantine(
        feed.get_unreadable_pages(decoded_pages),
        create_scratch_dir(spark, "lake"),
        "feed_pages",
    )
    return feed.list_items(decoded_pages)


def feed_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed page's status: used by its crawl, or the reason it was excluded."""
    return _read_pages_with_status(spark, data_dir).select(
        *feed.PAGE_KEY, "item_count", "status"
    )


def flatten_colorways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per footwear colourway occurrence across all feed pages, including excluded pages."""
    return feed.flatten_colorways(
        feed.decode_pages(read_table(spark, data_dir, "feed_pages"))
    ).select(
        *feed.PAGE_KEY,
        "item_pos",
        "color_num",
        "uid",
        "short_id",
        "prod_url",
        "current_price",
        "color_description",
        "color_full_price",
        "color_current_price",
        "color_in_stock",
        "color_image_url",
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's ingestion funnel counts, from landed pages to distinct colourways."""
    return coverage.compute_ingest_counts(_read_pages_with_status(spark, data_dir))


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search term's colourway overlap with earlier terms, which take precedence."""
    return coverage.compute_search_term_overlap(
        _read_pages_with_status(spark, data_dir)
    )


def page_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the short description from each product page."""
    return pages.page_details(read_table(spark, data_dir, "product_pages")).select(
        "url", "short_description"
    )


def page_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw rating text and its numeric value from each product page."""
    return pages.page_details(read_table(spark, data_dir, "product_pages")).select(
        "url", "rating_text", "rating"
    )


def backfill_page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill catalog descriptions and ratings from the product pages."""
    return pages.backfill_page_details(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "product_pages")
    )


def crawl_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV catalog snapshot for each crawl and return the snapshot rows."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("feed_pages", "product_pages", "search_terms")
    )
    return snapshot.crawl_to_catalog(*inputs, create_scratch_dir(spark, "lake")).catalog


def crawl_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write crawls as CSV snapshots, load them into a warehouse, and return each colour with its product."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("feed_pages", "product_pages", "search_terms")
    )
    warehouse = create_scratch_warehouse(spark)
    snapshot.crawl_to_warehouse(*inputs, create_scratch_dir(spark, "lake"), warehouse)
    return get_catalog_listing(warehouse)
