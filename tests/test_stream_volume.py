"""Test what the streaming sales aggregations persist and what they recompute on restart."""

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_tuples
from tests.rows import (
    make_csv_body,
    make_dataframe,
    make_catalog_row,
    make_sales_row,
    write_files,
)
from tests.volume import capture_shuffle_inputs
from tillhouse.sources.csv_format import SALES_CSV
from tillhouse.streaming import totals
from tillhouse.streaming.inbox import Inbox
from tillhouse.warehouse.store import Warehouse


@pytest.fixture
def rank(spark, tmp_path):
    """Provide a helper that lands a sales file, restarts the ranking job with a one-row catalog and returns its output."""

    def run_job(filename: str, *sales: dict, **catalog_fields) -> list[tuple]:
        inbox = Inbox(
            spark,
            write_files(
                tmp_path / "inbox", {filename: make_csv_body(SALES_CSV, sales)}
            ),
        )
        catalog_df = make_dataframe(
            spark, "catalog_rows", [make_catalog_row("p", "c", **catalog_fields)]
        )
        totals.start_top_products(inbox, catalog_df, str(tmp_path)).awaitTermination()
        return collect_tuples(
            totals.read_top_products(spark, str(tmp_path)).select(
                "category", "product_type", "total_sales"
            )
        )

    return run_job


def test_ledger_stores_no_hashes_and_deduplicates_after_compaction(
    spark, tmp_path, rank
):
    rank("1.csv", make_sales_row(1, "c", 10))
    rank("2.csv", make_sales_row(2, "c", 20))
    stored_columns = {
        name
        for path in (tmp_path / "ledger").rglob("*.parquet")
        for name in pq.read_schema(path).names
    }
    assert stored_columns == {
        "ticket_id",
        "sale_date",
        "sales",
        "quantity",
        "product",
        "sale_month",
        "load_id",
    }
    Warehouse(spark, str(tmp_path / "ledger")).compact()
    assert rank("3.csv", make_sales_row(1, "c", 99), make_sales_row(3, "c", 5)) == [
        ("running", "FOOTWEAR", 35)
    ]


def test_restart_shuffles_catalog_only_if_changed(monkeypatch, rank):
    shuffle_inputs = capture_shuffle_inputs(monkeypatch, totals, "colors_with_products")
    rank("1.csv", make_sales_row(1, "c", 10), category="a", product_type=None)
    assert rank(
        "2.csv", make_sales_row(2, "c", 20), category="a", product_type=None
    ) == [("a", None, 30)]
    assert len(shuffle_inputs) == 1
    assert set(
        rank("3.csv", make_sales_row(3, "c", 5), category=None, product_type="a")
    ) == {("a", None, 30), (None, "a", 5)}
    assert len(shuffle_inputs) == 2
