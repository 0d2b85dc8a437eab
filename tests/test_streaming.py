"""Test the streaming jobs with restarts, redelivered files, late-arriving data and replayed batches."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import (
    make_csv_body,
    make_dataframe,
    make_full_id,
    make_catalog_row,
    make_sales_row,
    write_files,
)
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV, CsvLayout
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.loads import start_catalog_load, start_sales_load
from tillhouse.streaming.prices import read_price_changes, start_price_changes
from tillhouse.streaming.totals import (
    read_daily_category_sales,
    read_top_products,
    start_daily_category_sales,
    start_top_products,
)
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.views import get_color_overview


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, write_files(tmp_path / "inbox", {}))


def land_file(inbox: Inbox, layout: CsvLayout, filename: str, *rows: dict) -> None:
    """Write a CSV file to the inbox with a modification time one minute after the previous file's."""
    inbox_dir = Path(inbox.folder)
    landed_at = datetime(2024, 4, 1).timestamp() + 60 * len(
        list(inbox_dir.rglob("*.csv"))
    )
    write_files(inbox_dir, {filename: make_csv_body(layout, rows)})
    os.utime(inbox_dir / filename, (landed_at, landed_at))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash just before the last batch completed, forcing a replay."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()


def test_sales_load(spark, inbox, tmp_path):
    def run_job() -> list[tuple]:
        start_sales_load(inbox, warehouse, f"{tmp_path}/checkpoint").awaitTermination()
        return sorted(
            collect_tuples(warehouse.read("sales_fact").select("ticket_id", "sales"))
        )

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    land_file(
        inbox,
        SALES_CSV,
        "2024/01/z.csv",
        make_sales_row(1, "c", 10),
        make_sales_row(2, "c", None),
        make_sales_row(3, "c", "three"),
    )
    land_file(inbox, SALES_CSV, "2024/01/05/b.csv", make_sales_row(1, "c", 11))
    assert run_job() == [(1, 10)]
    late_sale = make_sales_row(1, "c", 5, sale_date="2020-01-01")
    land_file(
        inbox,
        SALES_CSV,
        "2020/a.csv",
        make_sales_row(1, "c", 12),
        make_sales_row(2, "c", 20),
        late_sale,
    )
    assert run_job() == [(1, 5), (1, 10), (2, 20)]
    delete_last_commit(tmp_path / "checkpoint")
    assert run_job() == [(1, 5), (1, 10), (2, 20)]
    assert sorted(collect_tuples(warehouse.read("date_dim").drop("id"))) == [
        (2020, 1, 1),
        (2024, 1, 5),
    ]
    assert sorted(collect_tuples(warehouse.read("quarantine").select("row_num"))) == [
        (1,),
        (2,),
    ]


def test_file_with_old_modification_time_is_ingested(spark, inbox, tmp_path):
    def run_job() -> None:
        query = inbox.start(
            SALES_CSV,
            f"{tmp_path}/checkpoint",
            lambda batch, _: batch_sizes.append(batch.rows.count()),
        )
        query.awaitTermination()

    batch_sizes = []
    land_file(inbox, SALES_CSV, "prompt.csv", make_sales_row(1, "c", 10))
    run_job()
    land_file(
        inbox,
        SALES_CSV,
        "forgotten.csv",
        make_sales_row(2, "c", 10),
        make_sales_row(3, "c", 10),
    )
    os.utime(f"{inbox.folder}/forgotten.csv", (1, 1))
    run_job()
    assert batch_sizes == [1, 2]


def test_processed_files_can_be_archived(spark, inbox, tmp_path):
    archiving_source = Inbox(
        spark, inbox.folder, max_files=1, archive=f"{tmp_path}/archive"
    )
    for filename in ("first.csv", "second.csv"):
        land_file(inbox, SALES_CSV, filename, make_sales_row(1, "c", 10))
    archiving_source.start(
        SALES_CSV, f"{tmp_path}/checkpoint", lambda batch, _: batch.rows.count()
    ).awaitTermination()
    assert (
        len(list((tmp_path / "archive").rglob("first.csv"))) == 1
        and not Path(inbox.folder, "first.csv").exists()
    )


def test_catalog_load(spark, inbox, tmp_path):
    def run_job() -> list[tuple]:
        start_catalog_load(
            inbox, warehouse, f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return sorted(
            collect_tuples(
                get_color_overview(warehouse).select(
                    "color", "current_price", "title", "channels"
                )
            )
        )

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    land_file(
        inbox,
        CATALOG_CSV,
        "a_01FEB2024_0000.csv",
        make_catalog_row("p", "c", color_current_price=20, title="Later"),
    )
    land_file(
        inbox,
        CATALOG_CSV,
        "a_31JAN2024_0000.csv",
        make_catalog_row("p", "c", color_current_price=10, title="First"),
    )
    assert run_job() == [(make_full_id("c"), 10, "First", 1)]
    land_file(
        inbox,
        CATALOG_CSV,
        "a_01APR2024_0000.csv",
        make_catalog_row("p", "d", color_current_price=30, channel="['App']"),
    )
    expected = [
        (make_full_id("c"), 10, "First", 2),
        (make_full_id("d"), 30, "First", 2),
    ]
    assert run_job() == expected
    delete_last_commit(tmp_path / "checkpoint")
    assert run_job() == expected


def test_daily_category_sales(spark, inbox, tmp_path):
    def run_job() -> list[tuple]:
        catalog_df = make_dataframe(spark, "catalog_rows", [make_catalog_row("p", "c")])
        start_daily_category_sales(inbox, catalog_df, str(tmp_path)).awaitTermination()
        return collect_tuples(read_daily_category_sales(spark, str(tmp_path)))

    land_file(inbox, SALES_CSV, "header-only.csv")
    assert run_job() == []
    land_file(
        inbox,
        SALES_CSV,
        "z.csv",
        make_sales_row(1, "c", 10),
        make_sales_row(2, "c", 99, sale_date="2024-1-5"),
    )
    assert run_job() == [(date(2024, 1, 5), "running", 1, 1, 10)]
    unmatched_sale = make_sales_row(3, "unknown", 5, quantity=None)
    land_file(
        inbox,
        SALES_CSV,
        "a.csv",
        make_sales_row(1, "c", 11),
        make_sales_row(2, "c", 20, quantity=3),
        unmatched_sale,
    )
    expected = [
        (date(2024, 1, 5), "running", 2, 4, 30),
        (date(2024, 1, 5), None, 1, 0, 5),
    ]
    assert_same_rows(run_job(), expected)
    delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(run_job(), expected)


def test_top_products_update_in_long_running_query(spark, inbox, tmp_path):
    def await_top_products() -> list[tuple]:
        query.processAllAvailable()
        ranking_df = read_top_products(spark, str(tmp_path))
        return sorted(
            collect_tuples(
                ranking_df.selectExpr("category_rank", "ltrim('-', product)")
            )
        )

    catalog_df = make_dataframe(
        spark, "catalog_rows", [make_catalog_row(product, product) for product in "abc"]
    )
    land_file(
        inbox,
        SALES_CSV,
        "1.csv",
        make_sales_row(1, "a", 30),
        make_sales_row(2, "b", 20),
        make_sales_row(3, "c", 10),
    )
    query = start_top_products(
        Inbox(spark, inbox.folder, poll_every="100 milliseconds"),
        catalog_df,
        str(tmp_path),
        k=2,
    )
    try:
        assert await_top_products() == [(1, "a"), (2, "b")]
        land_file(
            inbox,
            SALES_CSV,
            "_uploading.csv",
            make_sales_row(2, "b", 20),
            make_sales_row(4, "c", 20),
        )
        Path(inbox.folder, "_uploading.csv").rename(Path(inbox.folder, "2.csv"))
        query.processAllAvailable()
        assert await_top_products() == [(1, "a"), (1, "c")]
    finally:
        query.stop()


@pytest.mark.parametrize("max_files", [None, 1])
def test_price_changes_do_not_depend_on_batch_boundaries(
    spark, inbox, tmp_path, max_files
):
    def run_job() -> list[tuple]:
        start_price_changes(
            Inbox(spark, inbox.folder, max_files=max_files), str(tmp_path)
        ).awaitTermination()
        events_df = read_price_changes(spark, str(tmp_path))
        actual_df = events_df.selectExpr(
            "ltrim('-', color)",
            "month(previous_at)",
            "month(snapshot_at)",
            "price_change",
        )
        return sorted(collect_tuples(actual_df))

    def land_snapshot(file_prefix: str, **prices) -> None:
        catalog_rows = (
            make_catalog_row("p", color, color_current_price=price)
            for color, price in prices.items()
        )
        land_file(inbox, CATALOG_CSV, f"{file_prefix}2024_0000.csv", *catalog_rows)

    land_snapshot("a_01JAN", c=10, d=None)
    assert run_job() == []
    land_snapshot("b_01JAN", c=99, d=50)
    land_snapshot("a_01FEB", c=None, d=40)
    land_snapshot("a_01MAR", c=12, d=40)
    assert run_job() == [("c", 1, 3, 2), ("d", 1, 2, -10)]
    delete_last_commit(tmp_path / "checkpoint")
    land_snapshot("resent_01JAN", c=10, d=50)
    land_snapshot("a_01APR", d=45)
    assert run_job() == [("c", 1, 3, 2), ("d", 1, 2, -10), ("d", 3, 4, 5)]
    assert not (tmp_path / "quarantine/late_prices").exists()
    land_snapshot("late_15FEB", c=5)
    assert len(run_job()) == 3
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/late_prices").select("price")
    ) == [(5,)]
