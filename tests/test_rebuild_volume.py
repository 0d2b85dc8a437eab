"""Test the intermediate data that a warehouse rebuild writes to scratch space."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import collect_tuples
from tests.rows import make_dataframe, make_catalog_row, make_sales_row
from tillhouse.warehouse.processed import publish_processed, processed_zone_path
from tillhouse.warehouse.rebuild import rebuild_warehouse
from tillhouse.warehouse.store import Warehouse


def test_rebuild_reads_compressed_zone_and_materializes_parsed_rows_with_zstd(
    spark, tmp_path
):
    inputs = make_dataframe(
        spark, "catalog_rows", [make_catalog_row("p", "c")]
    ), make_dataframe(spark, "ticket_rows", [make_sales_row(1, "c", 5)])
    publish_processed(*inputs, str(tmp_path), compress=True)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    parsed_glob = "*_rows-*/rows/*.parquet"
    existing_files = set(scratch_dir.glob(parsed_glob))
    file_summary_df = rebuild_warehouse(
        Warehouse(spark, f"{tmp_path}/warehouse"), processed_zone_path(str(tmp_path))
    )
    assert sorted(
        collect_tuples(file_summary_df.select("colors", "tickets", "total_sales"))
    ) == [(0, 1, 5), (1, 0, 0)]
    footers = [
        pq.read_metadata(path)
        for path in set(scratch_dir.glob(parsed_glob)) - existing_files
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
