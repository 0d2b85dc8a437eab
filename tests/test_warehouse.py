"""Tests for warehouse loads: inserts, rejected rows, idempotency and failure recovery."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import (
    make_csv_body,
    make_dataframe,
    make_full_id,
    make_catalog_row,
    make_sales_row,
    write_files,
)
from tillhouse import storage
from tillhouse.plans import loads
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.sources.tables import read_catalog, read_tickets
from tillhouse.warehouse import overview
from tillhouse.warehouse.corrections import apply_corrections, get_restated_sales
from tillhouse.warehouse.facts import DailyGrainBatch, FileDatesBatch, SalesBatch
from tillhouse.warehouse.folders import TableFolder
from tillhouse.warehouse.integrity import audit_integrity
from tillhouse.warehouse.load import (
    append_sales,
    load_batches,
    load_landed_files,
    load_warehouse,
)
from tillhouse.warehouse.processed import publish_processed, processed_zone_path
from tillhouse.warehouse.rebuild import rebuild_warehouse
from tillhouse.warehouse.store import ConcurrentLoadError, Warehouse
from tillhouse.warehouse.tables import TABLES
from tillhouse.warehouse.validation import InvalidInputError, validate


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def load(spark, warehouse):
    def run_load(catalog=(), tickets=(), **options):
        inputs = make_dataframe(spark, "catalog_rows", catalog), make_dataframe(
            spark, "ticket_rows", tickets
        )
        return load_warehouse(warehouse, *inputs, **options)

    return run_load


@pytest.fixture(scope="module")
def loaded_at_once(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("at-once")))
    load_warehouse(
        warehouse, read_catalog(spark, odd_dir), read_tickets(spark, odd_dir)
    )
    return warehouse


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for name in (*TABLES, "quarantine"):
        assert_same_rows(
            collect_tuples(actual.read(name)), collect_tuples(expected.read(name))
        )


def test_incremental_load_inserts_new_keys_without_updating_existing_rows(
    load, warehouse
):
    load(
        [make_catalog_row("p", "c", color_current_price=10)],
        [make_sales_row(1, "c", 10)],
    )
    next_catalog = [
        make_catalog_row("q", "c", color_current_price=99),
        make_catalog_row("p", "d", title="Renamed", channel="['App']"),
    ]
    report = load(
        next_catalog,
        [
            make_sales_row(1, "d", 99),
            make_sales_row(1, "d", 20, sale_date="2024-01-06"),
        ],
    )

    assert {table: count for table, count in report.rows_inserted.items() if count} == {
        "channel_dim": 1,
        "product_dim": 1,
        "product_channel_dim": 2,
        "color_dim": 1,
        "date_dim": 1,
        "sales_fact": 1,
    }
    assert report.rows_read == dict.fromkeys(TABLES, 2)
    colors = warehouse.read("color_dim").select("id", "product", "current_price")
    assert_same_rows(
        collect_tuples(colors),
        [
            (make_full_id("c"), make_full_id("p"), 10),
            (make_full_id("d"), make_full_id("p"), None),
        ],
    )
    assert_same_rows(
        collect_tuples(warehouse.read("product_dim").select("title")),
        [("Title p",), ("Title q",)],
    )
    assert sorted(collect_tuples(warehouse.read("sales_fact").select("sales"))) == [
        (10,),
        (20,),
    ]


def test_reload_writes_no_files(spark, odd_dir, loaded_at_once):
    paths_before = set(Path(loaded_at_once.location).rglob("*"))
    report = load_warehouse(
        loaded_at_once, read_catalog(spark, odd_dir), read_tickets(spark, odd_dir)
    )
    assert not any(report.rows_inserted.values()) and report.rows_quarantined == 0
    assert set(Path(loaded_at_once.location).rglob("*")) == paths_before


@pytest.mark.parametrize("dates_are_few", [True, False])
def test_ordered_incremental_loads_match_full_load(
    spark, odd_dir, warehouse, loaded_at_once, monkeypatch, dates_are_few
):
    if not dates_are_few:
        monkeypatch.setattr(overview, "MOST_ROWS_IN_MEMORY", 1)
    catalog = read_catalog(spark, odd_dir)
    tickets = read_tickets(spark, odd_dir)
    for operator in ("<", ">="):
        catalog_batch = catalog.filter(f"source_file {operator} 'data/products/shop_1'")
        load_warehouse(
            warehouse,
            catalog_batch,
            tickets.filter(f"source_file {operator} 'data/sales/2023/12'"),
        )
    assert_same_tables(warehouse, loaded_at_once)
    if dates_are_few:
        warehouse.compact()
        assert_same_tables(warehouse, loaded_at_once)


@pytest.mark.parametrize("stops_at", ["product_dim", "sales_fact"])
def test_retry_completes_load_interrupted_between_tables(
    spark, odd_dir, warehouse, loaded_at_once, monkeypatch, stops_at
):
    def failing_rename(spark, source, target):
        if f"/{stops_at}/" in target:
            raise OSError("stopped")
        original_rename(spark, source, target)

    original_rename = storage.rename
    inputs = (read_catalog(spark, odd_dir), read_tickets(spark, odd_dir))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "rename", failing_rename)
        load_warehouse(warehouse, *inputs)
    populated_tables = [
        table for table, count in warehouse.row_counts().items() if count
    ]
    assert populated_tables == list(TABLES)[: list(TABLES).index(stops_at)]
    load_warehouse(warehouse, *inputs)
    assert_same_tables(warehouse, loaded_at_once)


def test_tables_are_in_dependency_order():
    order = list(TABLES)
    assert all(
        order.index(parent) < order.index(name)
        for name in order
        for parent in TABLES[name].parents.values()
    )


def test_failed_write_stores_and_publishes_nothing(load, warehouse, tmp_path):
    with pytest.raises(PySparkException, match="color_dim.short_id must not be null"):
        load(
            [make_catalog_row("p", "c", short_id=None)],
            [make_sales_row(1, "c", 10)],
            lake_dir=f"{tmp_path}/lake",
        )
    assert not any(warehouse.row_counts().values())
    assert not (tmp_path / "lake").exists()


def test_uncommitted_files_from_killed_load_are_ignored(load, warehouse):
    load(tickets=[make_sales_row(1, "c", 10)])
    warehouse.stored("sales_fact").write.parquet(
        f"{warehouse.location}/_pending-killed/sales_fact"
    )
    load(tickets=[make_sales_row(2, "c", 10)])
    assert warehouse.row_counts()["sales_fact"] == 2


def test_conflicting_concurrent_load_fails_without_inserting(spark, warehouse):
    def plan_with_concurrent_load():
        new_rows = batch.new_rows("sales_fact", warehouse)
        load_batches(warehouse, batch)
        return new_rows

    batch = SalesBatch(
        make_dataframe(spark, "ticket_rows", [make_sales_row(1, "c", 10)])
    )
    warehouse.create()
    with pytest.raises(ConcurrentLoadError):
        warehouse.append("slow", {"sales_fact": plan_with_concurrent_load})
    assert warehouse.row_counts()["sales_fact"] == 1


def test_unreachable_input_or_warehouse_fails_before_anything_is_written(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError, match="sales input"):
        load_warehouse(warehouse, str(tmp_path), f"{tmp_path}/nowhere")
    assert not Path(warehouse.location).exists()
    Path(warehouse.location).write_text("a file where the folder should be")
    with pytest.raises(OSError, match="cannot reach the warehouse"):
        load_warehouse(warehouse, str(tmp_path), str(tmp_path))


def test_rejected_rows_are_quarantined_with_table_and_reason(load, warehouse):
    catalog_rows = [
        make_catalog_row("p", "c", currency="DOLLAR", label=None, channel="[None]"),
        make_catalog_row(
            "p",
            "d",
            category="c" * 51,
            product_type="T" * 51,
            channel=f"['App', '{'n' * 51}']",
        ),
    ]
    report = load(
        catalog_rows,
        [make_sales_row(1, "c", None), make_sales_row(1, "c", 5, sale_date="5/1/2024")],
    )
    expected = [
        ("currency_dim", 0, "currency is too long"),
        ("label_dim", 0, "label is missing"),
        ("channel_dim", 0, "channel is malformed"),
        ("product_channel_dim", 0, "channel is malformed"),
        ("category_dim", 1, "category is too long"),
        ("product_type_dim", 1, "product_type is too long"),
        ("channel_dim", 1, "channel is too long"),
        ("sales_fact", 0, "amount is missing"),
        ("date_dim", 1, "sale_date is malformed"),
    ]
    quarantine = warehouse.read("quarantine").filter(
        "get_json_object(record, '$.uid') IS NOT NULL"
    )
    assert_same_rows(
        collect_tuples(quarantine.select("table_name", "row_num", "reason")), expected
    )
    assert report.rows_quarantined == len(expected)
    assert (report.rows_inserted["color_dim"], report.rows_inserted["sales_fact"]) == (
        2,
        1,
    )


@pytest.mark.parametrize(
    ("keep_quotes", "stored"),
    [(False, ("Womens", "", "ITS")), (True, ("Women's", None, "IT'S"))],
)
def test_quotes_are_stripped_unless_keep_quotes_is_set(
    load, warehouse, keep_quotes, stored
):
    load(
        [make_catalog_row("p", "c", title="Women's", label="IT'S")],
        keep_quotes=keep_quotes,
    )
    labels = warehouse.read("label_dim").withColumnRenamed("id", "label")
    assert collect_tuples(
        warehouse.read("product_dim")
        .join(labels, "label")
        .select("title", "subtitle", "name")
    ) == [stored]


def test_landing_directory_load_matches_csv_directory_load(spark, warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "data/products/a.csv": make_csv_body(
                CATALOG_CSV,
                [make_catalog_row("p", "c"), make_catalog_row("p", "d", category="NA")],
            ),
            "data/sales/2024/01/05/a.csv": make_csv_body(
                SALES_CSV,
                [make_sales_row(1, "c", "10.005"), make_sales_row(2, "c", "ten")],
            ),
            "data/sales/2024/01/b.csv": make_csv_body(
                SALES_CSV, [make_sales_row(1, "c", 99), make_sales_row(None, "c", 1)]
            ),
        },
    )
    report = load_landed_files(warehouse, landing_dir, lake_dir=f"{tmp_path}/lake")
    assert collect_tuples(warehouse.read("sales_fact").selectExpr("string(sales)")) == [
        ("10.01",)
    ]
    assert_same_rows(
        collect_tuples(warehouse.read("quarantine").select("source_file", "reason")),
        [
            ("data/products/a.csv", "category is missing"),
            ("data/sales/2024/01/05/a.csv", "amount is not of type decimal(18,2)"),
            ("data/sales/2024/01/b.csv", "ticket_id is missing"),
        ],
    )
    assert len(list((tmp_path / "lake/processed").rglob("part-*.csv"))) == 5
    reload_report = load_landed_files(warehouse, landing_dir)
    assert (
        not any(reload_report.rows_inserted.values())
        and reload_report.rows_quarantined == 0
    )

    csv_report = load_warehouse(
        Warehouse(spark, f"{tmp_path}/other"),
        f"{landing_dir}/data/products",
        f"{landing_dir}/data/sales",
    )
    assert csv_report.rows_inserted == report.rows_inserted == dict.fromkeys(TABLES, 1)


def test_daily_load_reads_only_new_or_modified_files(warehouse, tmp_path):
    def write_sales_file(name: str, mtime_minutes: int, body: str) -> None:
        write_files(tmp_path, {f"data/sales/{name}": body})
        os.utime(
            tmp_path / "data/sales" / name, (mtime_minutes * 60, mtime_minutes * 60)
        )

    def load_and_get_counts() -> tuple[int, int]:
        report = load_landed_files(warehouse, str(tmp_path))
        return report.rows_read["sales_fact"], report.rows_inserted["sales_fact"]

    assert load_and_get_counts() == (0, 0)
    write_sales_file("b.csv", 1, make_csv_body(SALES_CSV, [make_sales_row(1, "c", 10)]))
    assert load_and_get_counts() == (1, 1)
    # A deliberately invalid checksum file makes any attempt to open b.csv fail.
    invalid_checksum_file = tmp_path / "data/sales/.b.csv.crc"
    invalid_checksum_file.write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(4))
    write_sales_file("a.csv", 2, make_csv_body(SALES_CSV, [make_sales_row(2, "c", 10)]))
    assert load_and_get_counts() == (1, 1)
    assert load_and_get_counts() == (0, 0)
    write_sales_file(
        "back-dated [1].csv", 0, make_csv_body(SALES_CSV, [make_sales_row(4, "c", 10)])
    )
    assert load_and_get_counts() == (1, 1)
    invalid_checksum_file.unlink()
    write_sales_file(
        "b.csv",
        3,
        make_csv_body(
            SALES_CSV, [make_sales_row(1, "c", 10), make_sales_row(3, "c", 10)]
        ),
    )
    assert load_and_get_counts() == (2, 1)
    warehouse.empty()
    assert load_and_get_counts() == (4, 4)


def test_append_sales_accounts_for_every_row(spark, warehouse):
    append_sales(
        warehouse, make_dataframe(spark, "ticket_rows", [make_sales_row(1, "c", 10)])
    )
    rows = [
        make_sales_row(1, "c", 11),
        make_sales_row(2, "c", None),
        make_sales_row(2, "c", 20, row_num=5),
        make_sales_row(2, "c", 20, row_num=5),
    ]
    rows = [row | {"source_file": "a"} for row in rows] + [
        make_sales_row(2, "d", 30, source_file="b")
    ]
    batch = make_dataframe(spark, "ticket_rows", rows)
    assert_same_rows(
        collect_tuples(append_sales(warehouse, batch)),
        [("a", 4, 1, 1, 2, 20), ("b", 1, 0, 0, 1, 0)],
    )
    assert_same_rows(
        collect_tuples(append_sales(warehouse, batch)),
        [("a", 4, 1, 0, 3, 0), ("b", 1, 0, 0, 1, 0)],
    )


@pytest.mark.parametrize("currencies", [1, overview.MOST_ROWS_IN_MEMORY + 1])
def test_daily_load_prunes_other_month_partitions(spark, load, warehouse, currencies):
    load(
        tickets=[
            make_sales_row(1, "c", 10),
            make_sales_row(1, "c", 10, sale_date="2023-12-31"),
        ]
    )
    (december_file,) = Path(warehouse.location).glob(
        "sales_fact/yyyymm=202312/*/*.parquet"
    )
    december_file.write_text("corrupted on purpose, so that reading it would fail")
    batch = [
        make_sales_row(1, "c", 10),
        *(make_sales_row(2, "c", 10, currency=str(i)) for i in range(currencies)),
    ]
    assert load(tickets=batch).rows_inserted["sales_fact"] == 1


def list_fact_files(warehouse: Warehouse) -> list[Path]:
    return list(Path(warehouse.location, "sales_fact").rglob("*.parquet"))


def make_two_month_sales(ticket_ids: range) -> list[dict]:
    return [
        make_sales_row(
            ticket_id, "c", ticket_id, sale_date=f"2024-0{1 + ticket_id % 2}-05"
        )
        for ticket_id in ticket_ids
    ]


def test_load_writes_one_file_per_month_not_per_task(load, warehouse, like_a_cluster):
    load(tickets=make_two_month_sales(range(200)))
    assert len(list_fact_files(warehouse)) == 2


@pytest.mark.parametrize(
    "stops", ["before the copy is in force", "while the table is overwritten"]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    load, warehouse, monkeypatch, stops
):
    def raise_os_error(*_):
        raise OSError("stopped")

    def fail_during_overwrite(folder, df, path, replace="static"):
        if path.endswith("warehouse/sales_fact"):
            list_fact_files(warehouse)[0].unlink()
            raise_os_error()
        original_write(folder, df, path, replace)

    for start_id in (0, 10):
        load(tickets=make_two_month_sales(range(start_id, start_id + 10)))
    original_write = TableFolder._write
    rows_before = collect_tuples(warehouse.stored("sales_fact"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        if stops == "before the copy is in force":
            patch.setattr(storage, "touch", raise_os_error)
        else:
            patch.setattr(TableFolder, "_write", fail_during_overwrite)
        warehouse.compact()
    assert_same_rows(collect_tuples(warehouse.stored("sales_fact")), rows_before)
    assert (
        load(tickets=make_two_month_sales(range(22))).rows_inserted["sales_fact"] == 2
    )
    warehouse.compact()
    assert_same_rows(
        collect_tuples(warehouse.stored("sales_fact").filter("ticket_id < 20")),
        rows_before,
    )
    assert len(list_fact_files(warehouse)) == 2 and not list(
        Path(warehouse.location, "_rewrite").iterdir()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_compaction_and_reload_preserve_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded, compacted, reloaded = loads.compact_sales_fact(spark, data_dir).collect()
    sales = (
        read_tickets(spark, data_dir)
        .dropna(subset="amount")
        .select("ticket_id", "sale_date")
        .distinct()
    )
    assert (
        loaded[1:5] == compacted[1:5] == reloaded[1:5]
        and loaded.row_count == sales.count()
    )
    month_count = (
        loads.stage_sales(spark, data_dir).select("year", "month").distinct().count()
    )
    assert (
        reloaded.data_files
        == compacted.data_files
        <= min(loaded.data_files, month_count)
    )


def test_latest_correction_takes_precedence_regardless_of_apply_order(
    spark, load, warehouse
):
    def apply_resent_sales(day: int, *sales: dict) -> int:
        rows = [
            sale | {"landed_at": datetime(2024, 1, day), "source_file": f"day-{day}"}
            for sale in sales
        ]
        return apply_corrections(warehouse, make_dataframe(spark, "ticket_rows", rows))

    load(
        tickets=[
            *(make_sales_row(ticket_id, "c", 10) for ticket_id in (1, 2, 3)),
            make_sales_row(4, "c", 10, sale_date="2023-12-31"),
        ]
    )
    (december_file,) = Path(warehouse.location).glob(
        "sales_fact/yyyymm=202312/*/*.parquet"
    )
    assert (
        apply_resent_sales(
            8,
            make_sales_row(1, "c", 11),
            make_sales_row(2, "c", 22),
            make_sales_row(3, "c", 33, "another product"),
        )
        == 2
    )
    assert (
        apply_resent_sales(9, make_sales_row(1, "c", 10), make_sales_row(2, "c", None))
        == 1
    )
    assert (
        apply_resent_sales(7, make_sales_row(1, "c", 77))
        == apply_resent_sales(8, make_sales_row(2, "c", 22, row_num=1))
        == 0
    )
    assert apply_resent_sales(6, make_sales_row(3, "c", 66)) == 0
    assert_same_rows(
        collect_tuples(
            get_restated_sales(warehouse).select(
                "ticket_id", "sales", "original_sales", "corrected_by"
            )
        ),
        [(1, 10, 10, None), (2, 22, 10, "day-8"), (3, 10, 10, None), (4, 10, 10, None)],
    )
    assert december_file.exists()


def test_rebuild_from_processed_zone_matches_original(
    spark, odd_dir, warehouse, loaded_at_once, tmp_path
):
    publish_processed(
        read_catalog(spark, odd_dir), read_tickets(spark, odd_dir), str(tmp_path)
    )
    rebuild_warehouse(warehouse, processed_zone_path(str(tmp_path)))
    assert_same_tables(warehouse, loaded_at_once)


def test_daily_grain_keeps_first_valid_ticket_per_colorway_and_day(spark, warehouse):
    batch = DailyGrainBatch(
        make_dataframe(
            spark,
            "ticket_rows",
            [
                make_sales_row(1, "c", None),
                make_sales_row(2, "c", 20),
                make_sales_row(3, "c", 30),
            ],
        )
    )
    assert [
        load_batches(warehouse, batch).rows_inserted["sales_fact"] for _ in range(2)
    ] == [1, 0]
    stored = warehouse.read("sales_fact").select(
        "sales", "ticket_id", "quantity", "currency"
    )
    assert collect_tuples(stored) == [(20, None, None, None)]


def test_date_key_is_consistent_between_rows_and_file_names(spark, load, warehouse):
    load(tickets=[make_sales_row(1, "c", 10)])
    files = make_dataframe(
        spark,
        "landed_files",
        [{"file_path": f"data/sales/a_2024_01_0{day}.csv"} for day in (5, 6)],
    )
    assert load_batches(warehouse, FileDatesBatch(files)).rows_inserted == {
        "date_dim": 1
    }


def test_tables_are_queryable_by_name_until_dropped(spark, tmp_path):
    def count_joined_rows() -> int:
        return spark.sql(
            "SELECT count(*) FROM shop.sales_fact s JOIN shop.color_dim c ON s.product = c.id"
        ).first()[0]

    (tmp_path / "notes.txt").write_text("not the warehouse's")
    warehouse = Warehouse(spark, str(tmp_path), "shop")
    inputs = make_dataframe(
        spark, "catalog_rows", [make_catalog_row("p", "c")]
    ), make_dataframe(spark, "ticket_rows", [make_sales_row(1, "c", 10)])
    warehouse.drop()
    warehouse.create()
    assert all(
        spark.table(f"shop.{name}").dtypes == list(table.columns.items())
        for name, table in TABLES.items()
    )
    assert count_joined_rows() == 0
    load_warehouse(warehouse, *inputs)
    warehouse.create()
    assert count_joined_rows() == 1
    warehouse.empty()
    assert count_joined_rows() == 0
    load_warehouse(warehouse, *inputs)
    assert count_joined_rows() == 1
    warehouse.drop()
    warehouse.drop()
    assert not any(spark.catalog.tableExists(f"shop.{name}") for name in TABLES)
    assert not list(tmp_path.rglob("*.parquet")) and (tmp_path / "notes.txt").exists()
    with pytest.raises(FileNotFoundError, match="has been dropped"):
        warehouse.row_counts()


def test_sql_month_filter_prunes_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "monthly")
    tickets = [
        make_sales_row(1, "c", 10),
        make_sales_row(2, "c", 20, sale_date="2024-02-05"),
    ]
    load_batches(warehouse, SalesBatch(make_dataframe(spark, "ticket_rows", tickets)))
    (january_file,) = tmp_path.glob("sales_fact/*=202401/*/*.parquet")
    january_file.write_text("damaged on purpose, so that opening it fails")
    february_sales = spark.sql(
        "SELECT ticket_id, sale_month FROM monthly.sales_fact_by_month WHERE sale_month > 202401"
    )
    assert collect_tuples(february_sales) == [(2, 202402)]
    warehouse.drop()
    assert not spark.catalog.listTables("monthly")


def test_audit_finds_duplicates_and_orphans(load, warehouse):
    load(
        [make_catalog_row("p", "c")],
        [
            make_sales_row(1, "c", 1),
            make_sales_row(2, "unknown", 1, currency=None),
            make_sales_row(3, "unknown", 1),
        ],
    )
    warehouse.append(
        "copy", {"product_channel_dim": lambda: warehouse.read("product_channel_dim")}
    )
    findings = audit_integrity(warehouse).filter("violations > 0 OR null_rows > 0")
    assert_same_rows(
        collect_tuples(findings),
        [
            ("duplicate_key", "product_channel_dim", 2, 0, 1),
            ("orphan", "sales_fact.product", 3, 0, 2),
            ("orphan", "sales_fact.currency", 3, 1, 0),
        ],
    )


def test_strict_validation_reports_violation_and_accepts_valid_input(spark, tmp_path):
    tickets = make_dataframe(spark, "ticket_rows", [make_sales_row(1, "c", 10)])
    with pytest.raises(InvalidInputError, match="currency is too_long in row 0"):
        validate(
            make_dataframe(
                spark, "catalog_rows", [make_catalog_row("p", "c", currency="DOLLAR")]
            ),
            tickets,
            str(tmp_path),
            strict=True,
        )
    assert validate(
        make_dataframe(spark, "catalog_rows", [make_catalog_row("p", "c")]),
        tickets,
        str(tmp_path),
        strict=True,
    ).isEmpty()
