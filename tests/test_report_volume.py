"""Test the shuffle inputs of the five reports when they are built from warehouse tables."""

from tests.compare import assert_matches_sql
from tests.volume import capture_shuffle_inputs
from tillhouse.operators import packed_ids
from tillhouse.plans import sql
from tillhouse.plans.rankings import run_warehouse_reports
from tillhouse.reports import rankings


def test_reports_aggregate_by_packed_color_id_and_join_products_once(
    spark, busy_dir, monkeypatch
):
    monkeypatch.setattr(packed_ids, "MOST_PLAIN_ROWS", 100)
    aggregation_inputs, *ranking_inputs = (
        capture_shuffle_inputs(monkeypatch, rankings, func_name)
        for func_name in ("sales_by_product", "top_k", "bottom_k", "top_k_per_group")
    )
    assert_matches_sql(
        run_warehouse_reports(spark, busy_dir),
        sql.load_query_sql("run_warehouse_reports"),
        busy_dir,
    )
    reads_product_dim = [
        any("/product_dim/" in uri for uri in df.inputFiles())
        for inputs in ranking_inputs
        for df in inputs
    ]
    assert reads_product_dim == [False] * 5
    assert aggregation_inputs[0].filter("length(product.bytes) = 16").count() > 750
