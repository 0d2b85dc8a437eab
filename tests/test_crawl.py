"""Tests for the crawl job's options and output files."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import make_feed_body, make_dataframe
from tillhouse.crawl.snapshot import CrawlOptions, crawl_to_catalog
from tillhouse.sources.csv_format import CATALOG_CSV
from tillhouse.sources.inputs import read_input

CRAWL_STARTED_AT = datetime(2024, 4, 6, 2, 5)


def make_feed_item(
    product_id: str, color_ids: str, product_type: str = "FOOTWEAR"
) -> dict:
    return {
        "id": f"item-{product_id}",
        "cloudProductId": product_id,
        "productType": product_type,
        "url": "{countryLang}/" + product_id,
        "salesChannel": ["Web Shop", "Members' Club"],
        "colorways": [{"cloudProductId": color_id} for color_id in color_ids],
    }


def page(category: str, page_no: int, body: str, crawl_id: int = 1) -> dict:
    return {
        "crawl_id": crawl_id,
        "category": category,
        "page_no": page_no,
        "fetched_at": CRAWL_STARTED_AT,
        "body": body,
    }


PAGES = [
    page(
        "golf",
        0,
        make_feed_body(
            [make_feed_item("A", "21"), make_feed_item("S", "1", "APPAREL")]
        ),
    ),
    page("golf", 1, make_feed_body([])),
    page("golf", 2, "<html>Too many requests</html>"),
    page("golf", 3, make_feed_body([make_feed_item("B", "1")])),
    page("golf", 4, make_feed_body(None)),
    page("golf", 5, make_feed_body([make_feed_item("X", "1")])),
    page("boot", 0, make_feed_body([make_feed_item("B", "12")])),
    page("skate", 0, make_feed_body([make_feed_item("C", "1")])),
]


@pytest.fixture
def crawl(spark, tmp_path):
    html = '<div class="description-preview"><p>Light</p></div><p class="d-sm-ib pl4-sm">4.5 stars</p>'
    product_page = {
        "url": "https://shop.example/A",
        "fetched_at": CRAWL_STARTED_AT,
        "html": html,
    }
    product_pages_df = make_dataframe(spark, "product_pages", [product_page])
    search_terms_df = make_dataframe(
        spark,
        "search_terms",
        [{"category": "golf", "priority": 1}, {"category": "boot", "priority": 2}],
    )

    def run_crawl(pages=PAGES, **options):
        feed_pages_df = make_dataframe(spark, "feed_pages", pages)
        return crawl_to_catalog(
            feed_pages_df,
            product_pages_df,
            search_terms_df,
            str(tmp_path),
            CrawlOptions(**options),
        )

    return run_crawl


def test_snapshot_lists_colorways_in_crawl_order(spark, crawl, tmp_path):
    result = crawl()
    assert (result.rows_seen, result.rows_kept) == (5, 4)
    snapshot_df = read_input(spark, f"{tmp_path}/products", CATALOG_CSV).rows
    assert collect_tuples(
        snapshot_df.orderBy("row_num").select(
            "uid", "category", "short_description", "rating"
        )
    ) == [
        ("A2", "golf", "Light", 4.5),
        ("A1", "golf", "Light", 4.5),
        ("B1", "golf", None, None),
        ("B2", "boot", None, None),
    ]
    assert set(collect_tuples(snapshot_df.select("channel", "snapshot_at"))) == {
        ("""['Web Shop', "Members' Club"]""", CRAWL_STARTED_AT)
    }
    interim_df = spark.read.csv(f"{tmp_path}/interim", header=True, escape='"')
    partition_counts_df = (
        interim_df.groupBy("category", "category_name").count().drop("category_name")
    )
    assert_same_rows(collect_tuples(partition_counts_df), [("golf", 3), ("boot", 1)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/feed_pages")
    assert collect_tuples(quarantine_df.select("page_no", "body", "reason")) == [
        (2, PAGES[2]["body"], "not valid JSON")
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"max_pages": 1, "page_details": False},
            [("A1", "golf"), ("A2", "golf"), ("B1", "boot"), ("B2", "boot")],
        ),
        ({"category": "skate"}, [("C1", "skate")]),
        ({"product_type": "APPAREL"}, [("S1", "golf")]),
    ],
)
def test_crawl_options_filter_catalog(crawl, options, expected):
    catalog_df = crawl(**options).catalog
    assert_same_rows(
        collect_tuples(catalog_df.select("uid", "category", "rating")),
        [(*row, None) for row in expected],
    )


def test_rerun_overwrites_only_snapshots_of_reprocessed_crawls(spark, crawl, tmp_path):
    crawl(
        [
            page(
                "golf", 0, make_feed_body([make_feed_item(product_id, "12")]), crawl_id
            )
            for crawl_id, product_id in enumerate("ABC")
        ]
    )
    crawl(
        [
            page("golf", 0, make_feed_body([make_feed_item("D", "1")]), 0),
            page("golf", 0, make_feed_body([]), 1),
        ]
    )
    snapshots_df = read_input(spark, f"{tmp_path}/products", CATALOG_CSV).rows
    assert sorted(collect_tuples(snapshots_df.select("uid"))) == [
        ("C1",),
        ("C2",),
        ("D1",),
    ]
    interim_df = read_input(spark, f"{tmp_path}/interim", CATALOG_CSV).rows
    assert sorted(collect_tuples(interim_df.select("uid"))) == [
        ("C1",),
        ("C2",),
        ("D1",),
    ]


def test_writes_one_snapshot_per_crawl_even_if_empty_or_timestamp_changes(
    crawl, tmp_path
):
    pages = [
        page("golf", 0, make_feed_body([make_feed_item("A", "1")])),
        page("golf", 0, make_feed_body([]), crawl_id=2),
    ]
    crawl(pages)
    late_pages = [
        page("boot", 0, make_feed_body([]), crawl_id)
        | {"fetched_at": CRAWL_STARTED_AT.replace(minute=4)}
        for crawl_id in (1, 2)
    ]
    crawl(pages + late_pages)
    assert [path.name for path in tmp_path.glob("products/*/*.csv")] == [
        "part-000000_06APR2024_0204.csv"
    ] * 2
