"""Tests for the daily load's shuffle and write overhead beyond the rows it inserts."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import make_csv_body, make_sales_row, write_files
from tillhouse.sources.csv_format import SALES_CSV
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse.load import load_landed_files
from tillhouse.warehouse.store import Warehouse


def test_rejected_rows_are_deduplicated_only_against_same_source_files(
    spark, tmp_path, monkeypatch
):
    def load_invalid_sales(**reject_counts: int) -> int:
        bodies = {
            f"data/sales/{name}.csv": make_csv_body(
                SALES_CSV,
                [make_sales_row(ticket_id, "c", None) for ticket_id in range(count)],
            )
            for name, count in reject_counts.items()
        }
        return load_landed_files(
            warehouse, write_files(tmp_path / "landing", bodies)
        ).rows_quarantined

    def spy_subtract(df, existing_df):
        compared_rows.extend(
            collect_tuples(existing_df.select("source_file", "row_num"))
        )
        return original_subtract(df, existing_df)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    dataframe_cls = type(spark.range(0))
    assert load_invalid_sales(old=20, resent=1) == 21
    compared_rows = []
    original_subtract = dataframe_cls.subtract
    monkeypatch.setattr(dataframe_cls, "subtract", spy_subtract)
    assert load_invalid_sales(resent=2, new=3) == 4
    assert_same_rows(compared_rows, [("data/sales/resent.csv", 0)])
    assert warehouse.read("quarantine").count() == 25


def test_parsed_records_are_stored_with_zstd_compression(spark, tmp_path):
    sales_dir = write_files(
        tmp_path / "sales",
        {"day.csv": make_csv_body(SALES_CSV, [make_sales_row(1, "c", 10)])},
    )
    footers = [
        pq.read_metadata(urlparse(uri).path)
        for uri in read_input(spark, sales_dir, SALES_CSV).rows.inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
