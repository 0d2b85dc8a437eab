"""Test that the models recover known patterns in synthetic data and beat simple baselines on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, connect, collect_tuples
from tests.rows import make_dataframe, make_catalog_row, read_rows, make_sales_row
from tillhouse.models.classifier import suggest_categories, train
from tillhouse.models.elasticity import estimate_price_elasticity
from tillhouse.models.forecast import backtest
from tillhouse.models.segments import assign_demand_segments
from tillhouse.models.tiers import price_tiers
from tillhouse.plans import planning, sql

MONDAY = date(2024, 1, 1)


@pytest.mark.parametrize("iterations", [1, 6, 20])
def test_price_tiers_match_brute_force_after_n_iterations(spark, iterations):
    rng = random.Random(0)
    long_tail = [round(rng.lognormvariate(4, 1.5), 2) for _ in range(400)]
    prices = {"slow": long_tail, "ties": range(-9, 11), "one": [5] * 9}
    catalog_rows = [
        make_catalog_row(
            "p",
            f"{currency}{n}",
            currency=currency,
            color_current_price=brute_force.money(str(price)),
            row_num=n,
        )
        for currency, values in prices.items()
        for n, price in enumerate(values)
    ]
    tiers_df = price_tiers(
        make_dataframe(spark, "catalog_rows", catalog_rows), max_iterations=iterations
    )
    assert_same_rows(
        collect_tuples(tiers_df),
        brute_force.compute_price_tiers(catalog_rows, iterations),
    )


def test_elasticity_is_not_biased_by_expensive_high_volume_product(spark):
    observations = {
        "cheap": [(10, 16), (20, 4), (40, 1)],
        "dear": [(100, 400), (200, 100)],
    }
    tickets = [
        make_sales_row(
            price, product, price * units, quantity=units, sale_date=f"2024-0{month}-01"
        )
        for product, monthly_sales in observations.items()
        for month, (price, units) in enumerate(monthly_sales, 1)
    ]
    catalog_df = make_dataframe(
        spark,
        "catalog_rows",
        [make_catalog_row(product, product) for product in observations],
    )
    assert_same_rows(
        collect_tuples(
            estimate_price_elasticity(
                make_dataframe(spark, "ticket_rows", tickets), catalog_df
            )
        ),
        [("running", 2, 5, -2.0)],
    )


def test_forecast_covers_holdout_and_beats_trailing_mean(spark, data_dir):
    query = """SELECT category, sale_day, coalesce(sum(quantity), 0) FROM credited_sales
               WHERE category IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL"""
    units = {
        row[:2]: row[2]
        for row in connect(data_dir).sql(sql.with_shared_ctes(query)).fetchall()
    }
    holdout_start = max((day for _, day in units), default=MONDAY) - timedelta(27)
    categories = {category for category, day in units if day < holdout_start}
    holdout_keys = [
        (category, holdout_start + timedelta(n))
        for category in categories
        for n in range(28)
    ]

    result = collect_tuples(planning.category_demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], [(*key, units.get(key, 0)) for key in holdout_keys]
    )
    assert all(0 <= forecast < math.inf for *_, forecast in result)
    if sum(actual for _, _, actual, _ in result) >= 5000:
        trailing_means = {
            c: sum(
                units.get((c, holdout_start - timedelta(n)), 0) for n in range(1, 29)
            )
            / 28
            for c in categories
        }
        forecast_error = sum(
            abs(actual - forecast) for _, _, actual, forecast in result
        )
        assert forecast_error <= 0.9 * sum(
            abs(actual - trailing_means[category]) for category, _, actual, _ in result
        )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_holdout(spark):
    weekday_units = [10, 10, 20, 20, 30, 60, 0]
    day_multipliers = {50: 9, 52: 0} | dict.fromkeys(range(56, 84), 100)
    daily_sales = [
        (
            category,
            MONDAY + timedelta(n),
            weekday_units[n % 7] * scale * day_multipliers.get(n, 1),
        )
        for category, scale in (("a", 1), ("b", 3))
        for n in range(84)
    ]
    result_df = backtest(
        spark.createDataFrame(daily_sales, "category string, sale_day date, units long")
    )
    for category, day, _, forecast in collect_tuples(result_df):
        assert forecast == pytest.approx(
            weekday_units[day.weekday()] * {"a": 1, "b": 3}[category]
        )


def test_classifier_beats_majority_class_baseline_on_held_out_products(spark, shop_dir):
    result = collect_tuples(planning.category_classifier(spark, shop_dir))
    ((majority_class, _),) = Counter(
        category for _, held_out, category, *_ in result if not held_out
    ).most_common(1)
    holdout = [
        (category, predicted)
        for _, held_out, category, predicted, _ in result
        if held_out
    ]
    accuracy_gain = sum(
        (category == predicted) - (category == majority_class)
        for category, predicted in holdout
    ) / len(holdout)
    assert len(holdout) >= 30 and accuracy_gain >= 0.4
    assert sorted(result) == sorted(
        collect_tuples(planning.category_classifier(spark, shop_dir))
    )


def test_classifier_suggests_known_category_for_every_product(spark, data_dir):
    result = collect_tuples(planning.category_classifier(spark, data_dir))
    products = brute_force.first_row_per_key(
        read_rows(data_dir, "catalog_rows"), lambda row: row["cloud_prod_id"]
    )
    expected = [
        (product, product[-1] in "012", row["category"])
        for product, row in products.items()
    ]
    assert_same_rows([row[:3] for row in result], expected)
    training_categories = {
        category for _, held_out, category, *_ in result if not held_out
    }
    assert all(
        predicted in training_categories and 0 <= confidence <= 1
        for *_, predicted, confidence in result
    )


def test_classifier_is_case_insensitive_and_ignores_holdout_labels(spark):
    catalog_rows = [
        make_catalog_row("p5", "c", title="Straße", category="road"),
        make_catalog_row("p6", "c", title="Mud", category="trail"),
        make_catalog_row("p7", "c", title="Rock", category="trail"),
        make_catalog_row("p0", "c", title="STRASSE", category="secret"),
        make_catalog_row("p1", "c", title="straße", category="secret"),
    ]
    holdout_df = suggest_categories(
        make_dataframe(spark, "catalog_rows", catalog_rows)
    ).filter("held_out")
    ((predicted, _),) = set(
        collect_tuples(holdout_df.select("predicted_category", "confidence"))
    )
    assert predicted == "road"
    for subset, expected_category in (
        (catalog_rows[2:], "trail"),
        (catalog_rows[3:], None),
    ):
        predictions_df = suggest_categories(
            make_dataframe(spark, "catalog_rows", subset)
        )
        assert set(collect_tuples(predictions_df.select("predicted_category"))) == {
            (expected_category,)
        }


def test_classifier_raises_when_category_limit_is_exceeded(spark):
    catalog_rows = [
        make_catalog_row(f"p{n}", "c", category=f"term {n}") for n in range(3)
    ]
    with pytest.raises(ValueError, match="3 categories"):
        train(make_dataframe(spark, "catalog_rows", catalog_rows), most_categories=2)


def test_segments_recover_demand_patterns_from_noisy_sales(spark):
    demand_curves = {
        "steady": lambda t: 0.5,
        "seasonal": lambda t: 0.1 + 0.9 * math.sin(math.pi * t) ** 4,
        "seasonal.dip": lambda t: 1 - 0.3 * t - 0.6 * math.sin(math.pi * t),
        "launching": lambda t: min(1, max(0, 4 * (t - 0.5))),
        "fading": lambda t: max(0, 1 - 1.5 * t),
        "growing": lambda t: 0.25 + 0.75 * t,
        "declining": lambda t: 1 - 0.75 * t,
        "sparse": lambda t: 0.004,
        "unsold": lambda t: 0,
    }
    rng, num_days = random.Random(0), 250
    products = [f"{pattern}.{i}" for pattern in demand_curves for i in range(5)]
    sales = [
        (p, n)
        for p in products
        for n in range(num_days)
        for _ in range(8)
        if rng.random() < demand_curves[p[:-2]](n / num_days)
    ]
    tickets = [
        make_sales_row(ticket_id, p, 1, sale_date=str(MONDAY + timedelta(n + 3)))
        for ticket_id, (p, n) in enumerate(sales)
    ]
    tickets.append(make_sales_row(0, "sparse.0", 1, sale_date="2042-01-01"))
    catalog_df = make_dataframe(
        spark, "catalog_rows", [make_catalog_row(p, p) for p in products]
    )
    segments_df = assign_demand_segments(
        make_dataframe(spark, "ticket_rows", tickets), catalog_df
    )
    expected = [(product, product.split(".")[0]) for product in products]
    assert_same_rows(
        collect_tuples(segments_df.selectExpr("ltrim('-', product)", "segment")),
        expected,
    )


def test_segments_cover_all_products_and_dated_sales(spark, data_dir):
    query = "SELECT product, count(sale_day) FROM products LEFT JOIN credited_sales USING (product) GROUP BY 1"
    segments_df = planning.product_demand_segments(spark, data_dir).filter(
        "segment IS NOT NULL"
    )
    expected = connect(data_dir).sql(sql.with_shared_ctes(query)).fetchall()
    assert_same_rows(collect_tuples(segments_df.select("product", "tickets")), expected)
