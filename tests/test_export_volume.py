"""Tests for the shuffle volume of raw lake exports."""

import csv

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import make_dataframe, make_catalog_row
from tests.volume import (
    generate_high_volume_sales,
    compressed_size,
    capture_shuffle_inputs,
)
from tillhouse.catalog.export import deduplicate_snapshot_rows
from tillhouse.operators import dedup, packed_ids
from tillhouse.sources import raw_lake


def test_large_sales_export_shuffles_packed_uids_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    tickets = generate_high_volume_sales()
    sales_df = make_dataframe(spark, "ticket_rows", tickets)
    monkeypatch.setattr(packed_ids, "MOST_PLAIN_ROWS", 100)
    monkeypatch.setattr(packed_ids, "ROWS_PER_TASK", 2_000)
    shuffle_inputs = capture_shuffle_inputs(monkeypatch, raw_lake, "sort_with_index")
    raw_lake.export_raw_lake(
        make_dataframe(spark, "catalog_rows", []), sales_df, str(tmp_path)
    )
    records_per_file = [
        list(csv.reader(path.read_text().splitlines(True)))[1:]
        for path in sorted(tmp_path.rglob("part-*.csv"))
    ]
    exported_ids = [
        (int(ticket_id), uid)
        for records in records_per_file
        for _, ticket_id, uid, *_ in records
    ]
    assert len(records_per_file) >= 4 and exported_ids == [
        (sale["ticket_id"], sale["uid"]) for sale in tickets
    ]
    assert all(
        [int(record[0]) for record in records] == list(range(len(records)))
        for records in records_per_file
    )
    assert compressed_size(shuffle_inputs[0], "uid") < 0.55 * compressed_size(
        sales_df, "uid"
    )


def test_catalog_deduplication_shuffles_only_rows_with_duplicate_keys(
    spark, monkeypatch
):
    shuffle_inputs = capture_shuffle_inputs(monkeypatch, dedup, "keep_first")
    catalog_df = make_dataframe(
        spark,
        "catalog_rows",
        [
            make_catalog_row("p", color, color_num=index)
            for index, color in enumerate("abac")
        ],
    )
    assert collect_tuples(
        deduplicate_snapshot_rows(catalog_df).select("color_num")
    ) == [(0,), (1,), (3,)]
    assert [
        sorted(collect_tuples(df.select("color_num"))) for df in shuffle_inputs
    ] == [[(0,), (2,)]]


@pytest.mark.parametrize("most_keys", [1, 2])
def test_drops_sparse_duplicates_regardless_of_key_limit(spark, most_keys):
    df = make_dataframe(
        spark,
        "catalog_rows",
        [
            make_catalog_row("p", "c", title=title)
            for title in ("a", None, "a", None, "b")
        ],
    )
    assert_same_rows(
        collect_tuples(
            dedup.drop_sparse_duplicates(df, ["title"], most_keys).select("row_num")
        ),
        [(0,), (1,), (4,)],
    )
