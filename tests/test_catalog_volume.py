"""Tests that large catalog loads shuffle IDs as bytes and store them in their original form."""

import pytest

from tests.compare import assert_matches_sql
from tests.rows import make_catalog_row, write_tables
from tests.volume import generate_high_volume_sales, capture_shuffle_inputs
from tillhouse.operators import key_filter
from tillhouse.plans import sql
from tillhouse.plans.registry import get_named_queries
from tillhouse.warehouse import dimensions


@pytest.mark.parametrize(
    ("name", "packed"),
    [
        ("reset_warehouse", {"product", "color", "cloud_prod_id"}),
        ("load_color_dim", {"color"}),
        ("load_product_channel_dim", {"cloud_prod_id"}),
    ],
)
def test_standard_ids_are_shuffled_as_bytes_and_nonstandard_ids_remain_distinct(
    spark, tmp_path, monkeypatch, name, packed
):
    uids = [sale["uid"] for sale in generate_high_volume_sales(100, 30)]
    rows = [
        make_catalog_row("p", "c", uid=uid, cloud_prod_id=uid[:36], color_num=index)
        for index, uid in enumerate(uids)
    ]
    data_dir = write_tables(tmp_path, catalog_rows=rows)
    monkeypatch.setattr(key_filter, "MOST_UNSIFTED_ROWS", 50)
    shuffle_inputs = [
        capture_shuffle_inputs(monkeypatch, dimensions, step)
        for step in ("keep_first", "explode_channels")
    ]
    assert_matches_sql(
        get_named_queries()[name](spark, data_dir), sql.load_query_sql(name), data_dir
    )
    df_by_packed_column = {
        column: df
        for dfs in shuffle_inputs
        for df in dfs
        for column, dtype in df.dtypes
        if "bytes:binary" in dtype
    }
    assert df_by_packed_column.keys() == packed
    assert all(
        df.filter(f"length({column}.bytes) = 16").count() > 90
        for column, df in df_by_packed_column.items()
    )
