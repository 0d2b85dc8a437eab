"""Test the standard reports on a warehouse small enough to verify by hand."""

import pytest

from tests.compare import collect_tuples
from tillhouse.reports import rankings
from tillhouse.reports.rankings import REPORTS, Star, sales_by_product, write_reports
from tillhouse.sources.tables import read_catalog, read_tickets
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.store import Warehouse


@pytest.fixture(scope="module")
def star(spark) -> Star:
    """Build a star schema where P7 has no sales, P9 has no product row, and CX has no color row."""
    sales = {
        "C1a": 60,
        "C1b": 40,
        "C2": 80,
        "C3": 50,
        "C4": 50,
        "C5": 10,
        "C6": 70,
        "C9": 5,
        "CX": 90,
    }
    colors = [(color, f"P{color[1]}") for color in [*sales, "C7"] if color != "CX"]
    products = [(f"P{n}", 1, f"T{n}", "M") for n in range(1, 6)] + [
        ("P6", 2, "T2", "M"),
        ("P7", 3, "T7", "M"),
    ]
    return Star(
        sales_by_product(
            spark.createDataFrame(sales.items(), "product string, sales int"),
            spark.createDataFrame(colors, "id string, product string"),
        ),
        spark.createDataFrame(
            products, "id string, category int, title string, subtitle string"
        ),
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, name string"),
    )


def test_top_products(star):
    expected = [
        ("P1", "T1", 100),
        (None, None, 90),
        ("P2", "T2", 80),
        ("P6", "T2", 70),
        ("P3", "T3", 50),
    ]
    assert collect_tuples(rankings.top_products(star)) == expected
    assert collect_tuples(rankings.top_products(star, k=9))[-1] == ("P9", None, 5)


def test_top_and_bottom_categories_exclude_categories_without_sales(star):
    assert collect_tuples(rankings.top_categories(star)) == [
        (1, 290),
        (None, 95),
        (2, 70),
    ]
    assert collect_tuples(rankings.bottom_categories(star)) == [
        (2, 70),
        (None, 95),
        (1, 290),
    ]


def test_top_titles_ranks_products_with_same_title_separately(star):
    expected = [
        ("T1", "M", 100),
        (None, None, 90),
        ("T2", "M", 80),
        ("T2", "M", 70),
        ("T3", "M", 50),
    ]
    assert collect_tuples(rankings.top_titles(star)) == expected


def test_top_title_groups_aggregates_products_with_same_title(star):
    expected = [
        ("T2", "M", 150),
        ("T1", "M", 100),
        (None, None, 95),
        ("T3", "M", 50),
        ("T4", "M", 50),
    ]
    assert collect_tuples(rankings.top_title_groups(star)) == expected


def test_top_products_per_category(star):
    assert collect_tuples(rankings.top_products_per_category(star)) == [
        (1, "a", "P1", "T1", 100, 1),
        (1, "a", "P2", "T2", 80, 2),
        (1, "a", "P3", "T3", 50, 3),
        (1, "a", "P4", "T4", 50, 3),
        (2, "b", "P6", "T2", 70, 1),
        (None, None, None, None, 90, 1),
        (None, None, None, None, 5, 2),
    ]


def test_written_reports_match_reports_from_raw_input_including_order(
    spark, odd_dir, tmp_path
):
    inputs = read_catalog(spark, odd_dir), read_tickets(spark, odd_dir)
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    for _ in range(2):
        load_warehouse(warehouse, *inputs)
        write_reports(warehouse, str(tmp_path))
    derived_star = Star.derived(*inputs)
    for name, (build_report, _) in REPORTS.items():
        part_files = sorted((tmp_path / name).glob("*.parquet"))
        assert [
            row
            for path in part_files
            for row in collect_tuples(spark.read.parquet(str(path)))
        ] == collect_tuples(build_report(derived_star))
