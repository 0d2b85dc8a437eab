"""Test that every named query with reference SQL returns the same columns and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillhouse.plans import sql
from tillhouse.plans.registry import get_named_queries


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle on small tables."""

    def compare(query_name: str, data_dir: str) -> None:
        assert_matches_sql(
            get_named_queries()[query_name](spark, data_dir),
            sql.load_query_sql(query_name),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
