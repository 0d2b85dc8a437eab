"""Named queries for pricing and assortment planning models."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import classifier, elasticity, forecast, segments, tiers
from tillhouse.plans.common import read_tickets_and_catalog
from tillhouse.sources.tables import read_catalog


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to five price tiers per currency."""
    return tiers.price_tiers(read_catalog(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return elasticity.estimate_price_elasticity(
        *read_tickets_and_catalog(spark, data_dir)
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's daily unit forecast against actuals for the last four weeks."""
    return forecast.backtest(
        forecast.aggregate_daily_units(*read_tickets_and_catalog(spark, data_dir))
    )


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its text."""
    return classifier.suggest_categories(read_catalog(spark, data_dir))


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a demand segment, such as steady, seasonal, launching or fading."""
    return segments.assign_demand_segments(*read_tickets_and_catalog(spark, data_dir))
