"""Test that a large load shuffles only candidate duplicates and stores the same rows as a small load would."""

import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.rows import make_csv_body, make_dataframe, make_sales_row, write_files
from tests.volume import capture_shuffle_inputs
from tillhouse.catalog import identity
from tillhouse.operators import key_filter, packed_ids
from tillhouse.plans import sql
from tillhouse.plans.common import cast_keys_to_string
from tillhouse.plans.registry import get_named_queries
from tillhouse.sources.csv_format import SALES_CSV
from tillhouse.sources.tables import read_tickets
from tillhouse.warehouse import integrity, overview, views
from tillhouse.warehouse.facts import SalesBatch
from tillhouse.warehouse.load import load_batches, load_landed_files
from tillhouse.warehouse.store import Warehouse

# Rows in busy_dir that need comparing: five pairs with duplicate keys, plus one outside any high-volume month.
COMPARED_COUNT = 11


def load(warehouse: Warehouse, tickets) -> int:
    return load_batches(
        warehouse, SalesBatch(tickets), only=["sales_fact"]
    ).rows_inserted["sales_fact"]


def assert_agrees_with_sql(spark, query_name: str, data_dir: str) -> None:
    assert_matches_sql(
        get_named_queries()[query_name](spark, data_dir),
        sql.load_query_sql(query_name),
        data_dir,
    )


@pytest.mark.parametrize(
    ("blocks", "most_dates"),
    [(key_filter.BLOCKS, overview.MOST_ROWS_IN_MEMORY), (1, 0)],
)
def test_load_keeps_existing_rows_and_first_row_per_new_key(
    spark, tmp_path, monkeypatch, shuffled_sales, blocks, most_dates
):
    monkeypatch.setattr(key_filter, "BLOCKS", blocks)
    monkeypatch.setattr(overview, "MOST_ROWS_IN_MEMORY", most_dates)
    warehouse = Warehouse(spark, str(tmp_path))
    existing, incoming, redelivered = (
        [make_sales_row(ticket_id, "c", amount) for ticket_id in range(num_rows)]
        for amount, num_rows in ((1, 5), (2, 600), (3, 120))
    )
    assert [
        load(warehouse, make_dataframe(spark, "ticket_rows", rows))
        for rows in (existing, incoming + redelivered)
    ] == [5, 595]
    assert 245 <= shuffled_sales[1] < 600
    warehouse.compact()
    sales = collect_tuples(warehouse.read("sales_fact").select("ticket_id", "sales"))
    assert_same_rows(
        sales, [(ticket_id, 1 if ticket_id < 5 else 2) for ticket_id in range(600)]
    )


def test_null_sale_date_fails_load(spark, busy_dir, tmp_path, shuffled_sales):
    warehouse = Warehouse(spark, str(tmp_path))
    null_date_df = make_dataframe(
        spark, "ticket_rows", [make_sales_row(1, "c", 1, sale_date=None)]
    )
    with pytest.raises(Exception, match="sales_fact.id must not be null"):
        load(warehouse, read_tickets(spark, busy_dir).union(null_date_df))
    assert not warehouse.has_rows("sales_fact")


def test_high_cardinality_color_ids_are_dictionary_encoded(spark, tmp_path):
    ids_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS ticket_id", "sha1(string(id % 40000)) AS uid"
    )
    defaults_df = make_dataframe(
        spark, "ticket_rows", [make_sales_row(1, "c", 1)]
    ).drop(*ids_df.columns)
    assert (
        load(Warehouse(spark, str(tmp_path)), ids_df.crossJoin(defaults_df)) == 200_000
    )
    (footer,) = map(pq.read_metadata, (tmp_path / "sales_fact").rglob("*.parquet"))
    assert (
        footer.row_group(0)
        .column(footer.schema.names.index("product"))
        .total_uncompressed_size
        < 2_500_000
    )


def test_sales_detail_shuffles_only_candidate_duplicates_and_packs_color_ids(
    spark, busy_dir, monkeypatch, shuffled_sales, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(packed_ids, "MOST_PLAIN_ROWS", 100)
    join_inputs = capture_shuffle_inputs(monkeypatch, views, "lookup")
    assert_agrees_with_sql(spark, "stored_sales_detail", busy_dir)
    assert shuffled_sales == [COMPARED_COUNT]
    assert join_inputs[-1].filter("length(color.bytes) = 16").count() > 750


def test_load_shuffles_only_candidate_duplicates_and_is_idempotent(
    spark, busy_dir, tmp_path, shuffled_sales
):
    warehouse = Warehouse(spark, str(tmp_path))
    tickets = read_tickets(spark, busy_dir)
    assert [load(warehouse, tickets), load(warehouse, tickets)] == [802, 0]
    assert_matches_sql(
        cast_keys_to_string(warehouse.read("sales_fact")),
        sql.load_query_sql("load_sales_fact"),
        busy_dir,
    )
    assert shuffled_sales == [COMPARED_COUNT, 0]


def test_audit_detects_duplicate_sales_using_only_id_column(
    spark, busy_dir, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, read_tickets(spark, busy_dir))
    warehouse.append(
        "doubled",
        {"sales_fact": lambda: warehouse.stored("sales_fact").filter("ticket_id = 7")},
    )
    audit_df = integrity.audit_integrity(warehouse)
    audit_df.explain()
    assert re.search(
        r"Exchange .*REPARTITION_BY_NUM.*\n.*FileScan parquet \[id#\d+\]",
        capsys.readouterr().out,
    )
    assert ("duplicate_key", "sales_fact", 804, 0, 2) in collect_tuples(audit_df)


def test_landed_file_for_high_volume_day_is_compared_only_with_matching_stored_keys(
    spark, busy_dir, tmp_path, shuffled_sales
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load(warehouse, read_tickets(spark, busy_dir))
    late_rows = [
        make_sales_row(ticket_id, "c", 99, sale_date="2023-10-05")
        for ticket_id in (7, 5_000)
    ]
    landing_dir = write_files(
        tmp_path / "landing",
        {"data/sales/2023/10/outlet_sales_05.csv": make_csv_body(SALES_CSV, late_rows)},
    )
    assert load_landed_files(warehouse, landing_dir).rows_inserted["sales_fact"] == 1
    assert collect_tuples(
        warehouse.read("sales_fact").filter("sales = 99").select("ticket_id")
    ) == [(5_000,)]
    assert shuffled_sales == [COMPARED_COUNT, 3]


def test_reports_include_shuffled_and_unshuffled_sales(spark, busy_dir, shuffled_sales):
    assert_agrees_with_sql(spark, "run_warehouse_reports", busy_dir)
    assert shuffled_sales == [COMPARED_COUNT]


@pytest.mark.parametrize(
    ("name", "firsts"), [("load_product_dim", 5), ("load_color_dim", 24)]
)
def test_only_first_catalog_row_per_key_is_shuffled_in_full(
    spark, busy_dir, monkeypatch, name, firsts
):
    monkeypatch.setattr(key_filter, "MOST_UNSIFTED_ROWS", 50)
    shuffle_inputs = capture_shuffle_inputs(monkeypatch, identity, "keep_first")
    assert_agrees_with_sql(spark, name, busy_dir)
    assert shuffle_inputs[-1].count() == firsts


def test_rejected_rows_in_high_volume_month_are_quarantined(
    spark, busy_dir, shuffled_sales
):
    assert_agrees_with_sql(spark, "quarantine_summary", busy_dir)
    assert shuffled_sales == [COMPARED_COUNT]


def test_reset_counts_and_deletes_unshuffled_sales(spark, busy_dir, shuffled_sales):
    assert_agrees_with_sql(spark, "reset_warehouse", busy_dir)
    assert shuffled_sales == [COMPARED_COUNT]
