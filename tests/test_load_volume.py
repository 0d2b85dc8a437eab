"""Tests for the shuffle volume, per-task sort size and storage footprint of fact table loads."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_tuples
from tests.rows import make_dataframe, make_sales_row
from tillhouse import storage
from tillhouse.warehouse import corrections, facts, slices
from tillhouse.warehouse.folders import TableFolder
from tillhouse.warehouse.load import load_batches
from tillhouse.warehouse.store import Warehouse

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each DataFrame written to a warehouse table directory."""

    def spy_write(table_folder, df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_write(table_folder, df, *args)

    plans, original_write = [], TableFolder._write
    monkeypatch.setattr(TableFolder, "_write", spy_write)
    return plans


def load(warehouse: Warehouse, tickets: list[dict], batch_cls=facts.SalesBatch) -> int:
    sales_df = make_dataframe(warehouse.spark, "ticket_rows", tickets)
    return load_batches(
        warehouse, batch_cls(sales_df), only=["sales_fact"]
    ).rows_inserted["sales_fact"]


def read_parquet_footers(warehouse: Warehouse) -> list[pq.FileMetaData]:
    return [
        pq.read_metadata(path)
        for path in Path(warehouse.location, "sales_fact").rglob("*.parquet")
    ]


def test_load_shuffles_sales_once_and_uses_zstd_compression(warehouse, written_plans):
    assert [
        load(
            warehouse,
            [make_sales_row(ticket_id, "c", 10) for ticket_id in range(row_count)],
        )
        for row_count in (2, 3)
    ] == [2, 1]
    # Ignore the small shuffle that deduplicates the (sale_date, currency) pairs.
    sales_exchange_pattern = (
        r"- Exchange (?!hashpartitioning\(sale_date#\d+, currency#)"
    )
    assert [
        len(re.findall(sales_exchange_pattern, plan)) for plan in written_plans
    ] == [1, 1]
    assert {
        footer.row_group(0).column(0).compression
        for footer in read_parquet_footers(warehouse)
    } == {"ZSTD"}


def test_rows_of_replayed_date_are_not_shuffled(warehouse, monkeypatch):
    def spy_in_slices(df, *args):
        shuffled_dates.update(collect_tuples(df.select("sale_date")))
        return slices.in_slices(df, *args)

    shuffled_dates = set()
    initial_sales = [
        make_sales_row(1, "c", 10),
        make_sales_row(1, "c", 10, sale_date="2024-01-06"),
    ]
    load(warehouse, initial_sales)
    monkeypatch.setattr(facts, "in_slices", spy_in_slices)
    assert (
        load(
            warehouse,
            [*initial_sales, make_sales_row(2, "c", 10, sale_date="2024-01-06")],
        )
        == 1
    )
    assert shuffled_dates == {("2024-01-06",)}


def test_high_volume_day_is_split_across_tasks_and_keeps_first_row_per_key(
    warehouse, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 100)
    assert (
        load(
            warehouse,
            [
                make_sales_row(ticket_id, "c", amount)
                for amount in (1, 2)
                for ticket_id in range(200)
            ],
        )
        == 200
    )
    assert (
        load(
            warehouse,
            [make_sales_row(ticket_id, "c", 3) for ticket_id in range(190, 210)],
        )
        == 10
    )
    assert sorted(
        collect_tuples(warehouse.read("sales_fact").groupBy("sales").count())
    ) == [(1, 200), (3, 10)]
    assert max(footer.num_rows for footer in read_parquet_footers(warehouse)) <= 100


def test_compaction_avoids_shuffle_and_sort_and_ignores_stale_staging_files(
    warehouse, written_plans
):
    for ticket_id in (1, 2):
        load(warehouse, [make_sales_row(ticket_id, "c", 10)])
    warehouse.stored("sales_fact").write.parquet(
        f"{warehouse.location}/_rewrite/sales_fact/yyyymm=202312"
    )
    written_plans.clear()
    warehouse.compact()
    assert written_plans and not re.search("Exchange|Sort", "".join(written_plans))
    assert [footer.num_rows for footer in read_parquet_footers(warehouse)] == [2]


def test_compaction_writes_each_sale_once(warehouse, monkeypatch):
    def spy_write(table_folder, df, *args):
        written_counts.append(df.count())
        original_write(table_folder, df, *args)

    for ticket_id in (1, 2):
        load(warehouse, [make_sales_row(ticket_id, "c", 10)])
    written_counts = []
    original_write = TableFolder._write
    monkeypatch.setattr(TableFolder, "_write", spy_write)
    warehouse.compact()
    assert sum(written_counts) == 2
    assert [footer.num_rows for footer in read_parquet_footers(warehouse)] == [2]


@pytest.mark.parametrize("rename_is_atomic", [True, False])
def test_compaction_interrupted_between_files_completes_on_next_run(
    warehouse, monkeypatch, rename_is_atomic
):
    def move_file_then_fail(spark, source, target):
        if rename_is_atomic:
            storage.rename(spark, source, target)
        else:
            shutil.copyfile(source, target)
        raise OSError("stopped")

    for ticket_id in (1, 2, 3):
        load(
            warehouse,
            [
                make_sales_row(ticket_id, "c", 10, sale_date=day)
                for day in ("2024-01-05", "2024-02-05")
            ],
        )
    expected_rows = sorted(collect_tuples(warehouse.stored("sales_fact")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "put_in_place", move_file_then_fail)
        warehouse.compact(rows_per_file=2)
    assert sorted(collect_tuples(warehouse.stored("sales_fact"))) == expected_rows
    warehouse.compact(rows_per_file=2)
    assert sorted(collect_tuples(warehouse.stored("sales_fact"))) == expected_rows
    assert len(read_parquet_footers(warehouse)) == 4


def test_corrections_sort_only_rows_from_files_with_resent_sales(
    spark, warehouse, monkeypatch
):
    def spy_keep_first(df, *args):
        sorted_files.update(collect_tuples(df.select("source_file")))
        return original_keep_first(df, *args)

    initial_sales = [
        make_sales_row(1, "c", 10),
        make_sales_row(2, "c", 20),
        make_sales_row(3, "c", 30, sale_date="2024-01-06"),
    ]
    load(warehouse, initial_sales)
    sorted_files = set()
    original_keep_first = corrections.keep_first
    monkeypatch.setattr(corrections, "keep_first", spy_keep_first)
    resent_sale = make_sales_row(
        1, "c", 11, source_file="resent.csv", landed_at=datetime(2024, 2, 1)
    )
    assert (
        corrections.apply_corrections(
            warehouse,
            make_dataframe(spark, "ticket_rows", [*initial_sales, resent_sale]),
        )
        == 1
    )
    assert sorted(
        collect_tuples(warehouse.read("sales_fact").select("ticket_id", "sales"))
    ) == [(1, 11), (2, 20), (3, 30)]
    assert sorted_files == {("resent.csv",)}


def test_daily_grain_load_limits_rows_sorted_per_task(
    warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 100)
    tickets = [make_sales_row(i, str(i % 150), i) for i in range(300)]
    assert load(warehouse, tickets, facts.DailyGrainBatch) == 150
    assert sorted(collect_tuples(warehouse.read("sales_fact").select("sales"))) == [
        (amount,) for amount in range(150)
    ]
    assert re.search(r"Exchange hashpartitioning\(concat\(uid.*, 3\)", written_plans[0])
    assert max(footer.num_rows for footer in read_parquet_footers(warehouse)) <= 100
