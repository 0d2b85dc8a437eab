"""Tests that sketch estimates stay within their error bounds, including on inputs too large to store exactly."""

import bisect
import random

import pytest

from tests.compare import connect, collect_tuples
from tests.rows import make_catalog_row, make_sales_row, write_tables
from tillhouse.plans import analytics, sql
from tillhouse.reports.estimates import estimate_colors_sold, store_color_sketches
from tillhouse.sources.tables import read_tickets


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    colors = [str(int(60_000 ** rng.random()) if n % 2 else -n) for n in range(120_000)]
    tickets = [
        make_sales_row(
            n,
            color,
            round(rng.lognormvariate(4, 1), 2),
            sale_date=f"2024-01-0{n % 3 + 1}",
        )
        for n, color in enumerate(colors)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long-tail"),
        ticket_rows=tickets,
        catalog_rows=[make_catalog_row("p", "1")],
    )


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir", "long_tail_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_results(data_dir: str, query: str) -> dict:
    """Run a reference query and return its rows keyed by the first two columns."""
    return {
        row[:2]: row[2:]
        for row in connect(data_dir).sql(sql.with_shared_ctes(query)).fetchall()
    }


def assert_colors_sold(estimates: list[tuple], data_dir: str) -> None:
    exact_results = get_exact_results(
        data_dir,
        """WITH sold AS (SELECT * FROM tickets WHERE amount IS NOT NULL AND sale_day IS NOT NULL)
           SELECT 'day', sale_day, count(DISTINCT color) FROM sold GROUP BY 2
           UNION ALL SELECT 'month', date_trunc('month', sale_day)::DATE, count(DISTINCT color) FROM sold GROUP BY 2
           UNION ALL SELECT 'all', NULL, count(DISTINCT color) FROM sold""",
    )
    assert len(estimates) == len(exact_results)
    for grain, period_start, estimate in estimates:
        assert estimate == pytest.approx(
            exact_results[grain, period_start][0], rel=0.03, abs=2
        )


def test_approx_colors_sold_within_error_bounds(spark, data_dir):
    assert_colors_sold(
        collect_tuples(analytics.approx_colors_sold(spark, data_dir)), data_dir
    )


def test_sketches_of_overlapping_batches_do_not_double_count_colors(
    spark, shop_dir, tmp_path
):
    for batch_filter in ("row_num < 100", "row_num > 50"):
        store_color_sketches(
            read_tickets(spark, shop_dir).filter(batch_filter), str(tmp_path)
        )
    assert_colors_sold(
        collect_tuples(estimate_colors_sold(spark, str(tmp_path))), shop_dir
    )


def test_approx_ticket_quantiles_within_error_bounds(spark, data_dir):
    exact_results = get_exact_results(
        data_dir,
        "SELECT category, currency, list(amount ORDER BY amount) FROM credited_sales GROUP BY ALL",
    )
    estimates = collect_tuples(analytics.approx_ticket_quantiles(spark, data_dir))
    assert len(estimates) == len(exact_results)
    for category, currency, ticket_count, *quantiles in estimates:
        (amounts,) = exact_results[category, currency]
        assert ticket_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect.bisect_left(amounts, amount)
            upper_rank = bisect.bisect_right(amounts, amount)
            assert (
                lower_rank < upper_rank
                and lower_rank / ticket_count <= probability + 0.002
                and upper_rank / ticket_count >= probability - 0.002
            )


def test_approx_best_selling_colors_within_error_bounds(spark, data_dir):
    exact_results = get_exact_results(
        data_dir,
        """SELECT month, color, count(*), sum(count(*)) OVER (PARTITION BY month)
           FROM (SELECT *, date_trunc('month', sale_day)::DATE AS month FROM tickets WHERE sale_day IS NOT NULL)
           GROUP BY month, color""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(analytics.approx_best_selling_colors(spark, data_dir))
    }
    assert {
        key
        for key, (exact_count, month_total) in exact_results.items()
        if exact_count >= 0.001 * month_total
    } <= estimates.keys()
    for key, (month_total, estimate) in estimates.items():
        exact_count, exact_month_total = exact_results[key]
        assert month_total == exact_month_total
        assert abs(estimate - exact_count) <= 0.0005 * month_total <= exact_count
