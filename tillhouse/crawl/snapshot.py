"""Jobs that convert landed crawls to catalog snapshots and load them into the warehouse."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, substring_index

from tillhouse.crawl import feed
from tillhouse.crawl.pages import attach_page_details, get_page_details
from tillhouse.functions.dates import format_snapshot_stamp
from tillhouse.functions.lists import format_list_literal
from tillhouse.functions.paths import safe_partition_name
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.ranking import sort_with_index
from tillhouse.schemas import CATALOG_COLUMNS, MONEY_TYPE
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import CATALOG_CSV
from tillhouse.sources.csv_reader import scan_csv
from tillhouse.sources.inputs import parse_once
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.sinks import (
    to_csv_records,
    build_csv_header,
    rename_part_files,
    replace_partitions,
)
from tillhouse.storage import materialize
from tillhouse.warehouse.dimensions import CatalogBatch
from tillhouse.warehouse.load import LoadReport, load_batches
from tillhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Sort order of colourways within a crawl. The first occurrence determines a colourway's category.
_CRAWL_ORDER = ("priority", "page_no", "item_pos", "color_num")
# Only the id columns are required to load a crawled record.
_CRAWLED_CSV = replace(
    CATALOG_CSV, required=("uid", "cloud_prod_id", "product_id", "short_id")
)


@dataclass(frozen=True)
class CrawlOptions:
    """Options for filtering and enriching crawl data.

    Attributes:
        max_pages: exclusive upper bound on the page number.
        category: use only this search term, even if it is not in the search terms table.
        page_details: populate descriptions and ratings from the product pages.
    """

    max_pages: int = feed.MAX_PAGES
    category: str | None = None
    page_details: bool = True
    product_type: str = feed.PRODUCT_TYPE
    site: str = feed.SITE


@dataclass(frozen=True)
class CrawlResult:
    """Snapshot rows, output folders, and colourway row counts before and after deduplication."""

    catalog: DataFrame
    folders: list[str]
    rows_seen: int
    rows_kept: int


def _with_details(colorways: DataFrame, details: DataFrame | None) -> DataFrame:
    if details is None:
        return colorways.selectExpr(
            "*",
            "string(NULL) AS short_description",
            f"CAST(NULL AS {MONEY_TYPE}) AS rating",
        )
    enriched = attach_page_details(colorways, details)
    return enriched.withColumnsRenamed(
        {"page_description": "short_description", "page_rating": "rating"}
    )


def _crawl_partition_value() -> Column:
    """Zero-pad the crawl id so that loads, which sort files by name, process crawls in order."""
    return format_string("%019d", "crawl_id").alias("crawl")


def _write_snapshots(
    catalog: DataFrame, timestamps: dict[str, str], output_dir: str
) -> None:
    """Write one partition per crawl. The timestamp goes only in file names, since a late-arriving page can change it."""
    records = to_csv_records(
        catalog.sortWithinPartitions("crawl", "row_num"), CATALOG_CSV, ["crawl"]
    )
    replace_partitions(records, output_dir, ["crawl"], timestamps)
    suffixes = {
        f"{output_dir}/crawl={crawl}": f"_{timestamp}"
        for crawl, timestamp in timestamps.items()
    }
    rename_part_files(
        catalog.sparkSession, suffixes, build_csv_header(records, ["crawl"])
    )


def _write_interim(
    catalog: DataFrame, timestamps: dict[str, str], output_dir: str
) -> None:
    partition_cols = ["crawl", "category_name"]
    records = to_csv_records(
        catalog.withColumn("category_name", safe_partition_name("category")),
        CATALOG_CSV,
        partition_cols,
    )
    replace_partitions(records, output_dir, partition_cols, timestamps)


def crawl_to_catalog(
    feed_pages: DataFrame,
    product_pages: DataFrame,
    search_terms: DataFrame,
    output_dir: str,
    options: CrawlOptions = CrawlOptions(),
) -> CrawlResult:
    """Flatten each crawl to one row per colourway and write it as a timestamped CSV snapshot.

    Under ``output_dir``, ``products`` is partitioned by crawl, and ``interim`` holds the same rows by crawl and category.
    A rerun overwrites only the partitions of its own crawls. An empty crawl produces a header-only snapshot.
    Unreadable pages are written to ``quarantine``.
    """
    spark = feed_pages.sparkSession
    if options.category is not None:
        search_terms = spark.range(1).select(
            lit(options.category).alias("category"), lit(1).alias("priority")
        )
    pages = materialize(feed.decode_pages(feed_pages), "pages")
    used_pages = feed.get_used_pages(
        feed.with_status(pages, search_terms, options.max_pages)
    )
    raw_colorways = feed.flatten_colorways(
        used_pages, options.product_type, options.site
    ).filter("uid IS NOT NULL")
    crawls = pages.groupBy("crawl_id").agg(
        format_snapshot_stamp(F.min("fetched_at")).alias("snapshot")
    )
    jobs = {
        "colorways": lambda: materialize(
            keep_first(raw_colorways, ["uid", "crawl_id"], _CRAWL_ORDER), "colorways"
        ),
        "stamps": lambda: dict(
            crawls.select(_crawl_partition_value(), "snapshot").collect()
        ),
        "quarantine": lambda: add_to_quarantine(
            feed.get_unreadable_pages(pages), output_dir, "feed_pages"
        ),
        "seen": raw_colorways.count,
    }
    if options.page_details:
        jobs["details"] = lambda: materialize(
            get_page_details(raw_colorways, product_pages), "page-details"
        )
    results = run_concurrently(spark, jobs)
    enriched = _with_details(results["colorways"], results.get("details"))
    indexed = sort_with_index(enriched, ["crawl_id", *_CRAWL_ORDER], "row_num")
    catalog = materialize(
        indexed.select("crawl_id", _crawl_partition_value(), *CATALOG_CSV.columns),
        "catalog",
    )
    formatted = catalog.withColumn("channel", format_list_literal("channel"))
    results |= run_concurrently(
        spark,
        {
            "snapshots": lambda: _write_snapshots(
                formatted, results["stamps"], f"{output_dir}/products"
            ),
            "interim": lambda: _write_interim(
                formatted, results["stamps"], f"{output_dir}/interim"
            ),
            "kept": catalog.count,
        },
    )
    log.info("saw %d colourway rows and kept %d", results["seen"], results["kept"])
    snapshots = catalog.join(crawls, "crawl_id").select(
        "crawl_id", "snapshot", *CATALOG_COLUMNS
    )
    return CrawlResult(
        snapshots,
        [f"products/crawl={crawl}" for crawl in results["stamps"]],
        results["seen"],
        results["kept"],
    )


def crawl_to_warehouse(
    feed_pages: DataFrame,
    product_pages: DataFrame,
    search_terms: DataFrame,
    lake_dir: str,
    warehouse: Warehouse,
    options: CrawlOptions = CrawlOptions(),
) -> LoadReport:
    """Write crawl snapshots under ``lake_dir/data``, then load the eight catalog tables from those files.

    For duplicate keys, the first occurrence in the crawl with the lowest id is kept. Reruns are idempotent.
    """
    warehouse.check_reachable()
    crawl_result = crawl_to_catalog(
        feed_pages, product_pages, search_terms, f"{lake_dir}/data", options
    )
    records = scan_csv(
        warehouse.spark,
        lake_dir,
        _CRAWLED_CSV,
        [f"data/{folder}" for folder in crawl_result.folders],
    )
    snapshots = parse_once(records, _CRAWLED_CSV)
    catalog = snapshots.rows.withColumn(
        "crawl_id", substring_index("source_file", "=", -1).cast("bigint")
    )
    return load_batches(
        warehouse, CatalogBatch(catalog, ("crawl_id", "row_num")), inputs=[snapshots]
    )
