"""Test the physical plan properties that queries need in order to scale on a large cluster."""

import re

import pytest

from tillhouse.plans import analytics, assortment, audits, crawls, planning, rankings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(query) -> str:
        query(spark, shop_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_products_per_category_prunes_columns_and_reduces_rows_before_each_shuffle(
    plan_of,
):
    plan = plan_of(rankings.top_products_per_category)
    assert "PushedFilters: [IsNotNull(amount)]" in plan
    assert (
        max(schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)) <= 6
    )
    assert (
        len(re.findall(r"\) Window$", plan, re.M))
        == len(re.findall(", Partial$", plan, re.M))
        == 5
    )


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_products_per_category,
        analytics.sales_with_product,
        analytics.sales_by_channel,
        analytics.catalog_calendar,
        analytics.markdown_sales,
        assortment.catalog_snapshot_diff,
        audits.sales_delivery_audit,
        crawls.ingest_counts,
        planning.price_elasticity,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unbounded_broadcast(plan_of, query):
    plan = plan_of(query)
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", plan)
    # Size-checked tables are held in memory, so they appear as LocalTableScan.
    assert all(
        "LocalTableScan" in child
        for child in re.findall(r"- BroadcastExchange.*\n(.*)", plan)
    )


def test_feed_page_json_is_parsed_once(plan_of):
    assert plan_of(crawls.flatten_colorways).count("from_json(StructField(value") == 1


def test_product_page_is_parsed_once(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython", plan_of(crawls.backfill_page_details), re.M
            )
        )
        == 1
    )


def test_page_status_requires_no_extra_shuffle(plan_of):
    assert not re.search(
        r"\) (Exchange|Sort|Window)$", plan_of(crawls.feed_page_cutoff), re.M
    )


def test_product_pages_are_filtered_by_semi_join_before_sort(plan_of):
    sort_inputs = re.findall(
        r"- Sort .*\n(?:.*- Project .*\n)?(.*)", plan_of(crawls.backfill_page_details)
    )
    assert any("LeftSemi" in node for node in sort_inputs)
