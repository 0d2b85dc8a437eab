"""Example-based tests for catalog history and the latest-state table."""

from datetime import datetime

from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.rows import make_dataframe, make_catalog_row, make_sales_row
from tillhouse.catalog.history import build_price_history, diff_snapshots
from tillhouse.catalog.latest import read_latest_colors, upsert_colors
from tillhouse.plans import sql
from tillhouse.sales.audits import ticket_price_audit
from tillhouse.sources.tables import read_catalog


def month(number: int) -> datetime:
    return datetime(2024, number, 1)


def test_price_history_spans_snapshot_gaps_and_adds_version_when_price_reverts(spark):
    prices = {1: 10, 3: 10, 4: None, 5: 10}
    rows = [
        make_catalog_row("p", "c", snapshot_at=month(n), color_current_price=price)
        for n, price in prices.items()
    ]
    history = build_price_history(make_dataframe(spark, "catalog_rows", rows))
    assert sorted(
        collect_tuples(
            history.select("version_no", "valid_from", "valid_to", "snapshots")
        )
    ) == [
        (1, month(1), month(4), 2),
        (2, month(4), month(5), 1),
        (3, month(5), None, 1),
    ]


def test_diff_reports_relisted_colorway_as_removed_then_added(spark):
    rows = [
        make_catalog_row("p", "stays", snapshot_at=month(n), title=None) for n in (1, 2)
    ]
    rows += [
        make_catalog_row("p", "stays", snapshot_at=month(3), title="New", label="NEW")
    ]
    rows += [
        make_catalog_row("p", "returns", snapshot_at=month(n), title=str(n))
        for n in (1, 3)
    ]
    assert_same_rows(
        collect_tuples(
            diff_snapshots(make_dataframe(spark, "catalog_rows", rows)).drop("uid")
        ),
        [
            (month(2), "removed", None),
            (month(3), "added", None),
            (month(3), "changed", "label,title"),
        ],
    )


def test_price_audit_uses_latest_snapshot_on_or_before_sale_date(spark):
    prices = {
        datetime(2024, 1, 2): 10,
        datetime(2024, 1, 5, 1): 15,
        datetime(2024, 1, 5, 23): 20,
    }
    rows = [
        make_catalog_row("p", "c", snapshot_at=time, current_price=price)
        for time, price in prices.items()
    ]
    catalog = make_dataframe(spark, "catalog_rows", rows)
    sales = [
        make_sales_row(day, "c", 10, "p", sale_date=f"2024-01-0{day}")
        for day in (1, 2, 4, 5, 9)
    ]
    tickets = make_dataframe(spark, "ticket_rows", sales)
    findings = ticket_price_audit(tickets, catalog).select(
        "ticket_id", "expected_amount", "finding"
    )
    assert_same_rows(
        collect_tuples(findings),
        [(1, None, "not_listed"), (5, 20, "other_amount"), (9, 20, "other_amount")],
    )


def test_upsert_colors_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    catalog = read_catalog(spark, odd_dir)
    for batch in (2, 0, 1, 0):
        upsert_colors(catalog.filter(f"row_num % 3 = {batch}"), str(tmp_path))
    assert_matches_sql(
        read_latest_colors(spark, str(tmp_path)),
        sql.load_query_sql("upsert_latest_colors"),
        odd_dir,
    )
