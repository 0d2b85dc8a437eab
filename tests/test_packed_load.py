"""Test that a large sales batch is shuffled with packed IDs without changing the stored rows."""

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import make_dataframe
from tests.volume import (
    generate_high_volume_sales,
    compressed_size,
    capture_shuffle_inputs,
)
from tillhouse.operators import packed_ids
from tillhouse.sales.tickets import with_color
from tillhouse.warehouse import facts
from tillhouse.warehouse.load import load_batches
from tillhouse.warehouse.store import Warehouse


def test_large_load_shuffles_packed_color_ids_and_stores_same_rows(
    spark, tmp_path, monkeypatch
):
    def load_sales(warehouse_name: str) -> list[tuple]:
        warehouse = Warehouse(spark, str(tmp_path / warehouse_name))
        for batch_df in (initial_df, sales_df):
            load_batches(warehouse, facts.SalesBatch(batch_df), only=["sales_fact"])
        return collect_tuples(warehouse.stored("sales_fact").drop("load_id"))

    sales_df = make_dataframe(spark, "ticket_rows", generate_high_volume_sales())
    initial_df = sales_df.filter("ticket_id % 2 = 1")
    expected = load_sales("plain")
    monkeypatch.setattr(packed_ids, "MOST_PLAIN_ROWS", 100)
    shuffle_inputs = capture_shuffle_inputs(monkeypatch, facts, "in_slices")
    assert_same_rows(load_sales("packed"), expected)
    for packed_df, source_df in zip(
        shuffle_inputs, (initial_df, sales_df), strict=True
    ):
        assert compressed_size(packed_df, "color") < 0.55 * compressed_size(
            with_color(source_df), "color"
        )
