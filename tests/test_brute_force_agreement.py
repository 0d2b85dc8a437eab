"""Tests that exact queries with no reference SQL match their brute-force Python implementations."""

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_tuples
from tests.rows import read_rows
from tillhouse.plans import crawls, files, loads, planning
from tillhouse.schemas import CATALOG_COLUMNS
from tillhouse.sources.csv_format import CATALOG_CSV, NA_VALUES, SALES_CSV


@pytest.mark.parametrize(
    ("query", "layout"),
    [(files.read_catalog_csv, CATALOG_CSV), (files.read_sales_csv, SALES_CSV)],
)
def test_read_landed_csv(spark, data_dir, query, layout):
    valid_records, _ = brute_force.parse_csv_records(
        read_rows(data_dir, "landed_files"), layout
    )
    assert_same_rows(collect_tuples(query(spark, data_dir)), valid_records)


def test_load_landed_files(spark, data_dir):
    def get_loadable_rows(layout):
        valid_records, _ = brute_force.parse_csv_records(
            read_rows(data_dir, "landed_files"), layout
        )
        rows = (
            dict(zip(["source_file", *layout.columns], record))
            for record in valid_records
        )
        return [
            row
            for row in rows
            if all(row[name] is not None for name in layout.required)
        ]

    existing_keys = brute_force.collect_warehouse_keys(
        read_rows(data_dir, "catalog_rows"), read_rows(data_dir, "ticket_rows")
    )
    landed_keys = brute_force.collect_warehouse_keys(
        get_loadable_rows(CATALOG_CSV), get_loadable_rows(SALES_CSV)
    )
    rows_with_amount = (
        row for row in get_loadable_rows(SALES_CSV) if row["amount"] is not None
    )
    sales = brute_force.first_row_per_key(
        rows_with_amount, lambda row: (row["ticket_id"], row["sale_date"])
    )
    new_sales = sum(
        row["amount"]
        for key, row in sales.items()
        if key not in existing_keys["sales_fact"]
    )
    expected = [
        (
            name,
            len(keys),
            len(landed_keys[name] - keys),
            len(landed_keys[name] | keys),
            {"sales_fact": new_sales}.get(name),
        )
        for name, keys in existing_keys.items()
    ]
    assert_same_rows(collect_tuples(loads.load_landed_files(spark, data_dir)), expected)


def test_page_descriptions_and_ratings(spark, data_dir):
    pages = read_rows(data_dir, "product_pages")
    details = {
        page["url"]: (None, None, None) for page in pages
    } | brute_force.page_details(pages)
    assert_same_rows(
        collect_tuples(crawls.page_descriptions(spark, data_dir)),
        [(url, d[0]) for url, d in details.items()],
    )
    assert_same_rows(
        collect_tuples(crawls.page_ratings(spark, data_dir)),
        [(url, *d[1:]) for url, d in details.items()],
    )


def test_backfill_page_details(spark, data_dir):
    details = brute_force.page_details(read_rows(data_dir, "product_pages"))
    expected = []
    for uid, row in brute_force.first_row_per_key(
        read_rows(data_dir, "catalog_rows"), lambda row: row["uid"]
    ).items():
        description, _, rating = details.get(row["prod_url"], (None, None, None))
        old = row["short_description"], row["rating"]
        new = tuple(
            existing if scraped is None else scraped
            for scraped, existing in zip((description, rating), old)
        )
        expected.append(
            (uid, row["prod_url"], row["prod_url"] in details, *new, new != old)
        )
    assert_same_rows(
        collect_tuples(crawls.backfill_page_details(spark, data_dir)), expected
    )


def test_crawl_to_catalog(spark, data_dir):
    inputs = (
        read_rows(data_dir, name)
        for name in ("feed_pages", "product_pages", "search_terms")
    )
    expected = {row[:3]: row for row in brute_force.crawl_catalog(*inputs)}
    actual = collect_tuples(crawls.crawl_to_catalog(spark, data_dir))
    assert len(actual) == len(expected)
    assert {row[:3]: row for row in actual} == expected


def test_crawl_to_warehouse(spark, data_dir):
    def remove_quotes(text: str | None) -> str:
        return (text or "").replace("'", "").replace('"', "")

    inputs = (
        read_rows(data_dir, name)
        for name in ("feed_pages", "product_pages", "search_terms")
    )
    colors, products, channels = {}, {}, {}
    for _, _, *values in brute_force.crawl_catalog(*inputs):
        row = {
            name: None if value in NA_VALUES else value
            for name, value in zip(CATALOG_COLUMNS, values)
        }
        if None not in (
            row["uid"],
            row["cloud_prod_id"],
            row["product_id"],
            row["short_id"],
        ):
            colors.setdefault(row["uid"][-36:], row)
            products.setdefault(row["cloud_prod_id"], row)
            row_channels = row["channel"] or []
            channels.setdefault(row["cloud_prod_id"], set()).update(
                [] if None in row_channels else row_channels
            )
    expected = []
    for color, row in colors.items():
        product_row = products[product := row["cloud_prod_id"]]
        category = product_row["category"] and (
            remove_quotes(product_row["category"])
            if len(remove_quotes(product_row["category"])) <= 50
            else None
        )
        product_attrs = (
            remove_quotes(product_row["title"]),
            remove_quotes(product_row["short_description"]),
            product_row["rating"],
            category,
        )
        color_attrs = row["color_current_price"], row["color_in_stock"]
        expected.append(
            (color, product, *color_attrs, *product_attrs, len(channels[product]))
        )
    assert_same_rows(
        collect_tuples(crawls.crawl_to_warehouse(spark, data_dir)), expected
    )


def test_price_tiers(spark, data_dir):
    expected = brute_force.compute_price_tiers(read_rows(data_dir, "catalog_rows"))
    assert_same_rows(collect_tuples(planning.price_tiers(spark, data_dir)), expected)
