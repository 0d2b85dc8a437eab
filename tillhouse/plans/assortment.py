"""Named queries for catalog history and product families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalog import families, history, latest
from tillhouse.sources.tables import read_catalog
from tillhouse.storage import create_scratch_dir


def catalog_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and price totals per category and snapshot."""
    return history.aggregate_price_totals(read_catalog(spark, data_dir))


def color_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each colour's price history as validity intervals."""
    return history.build_price_history(read_catalog(spark, data_dir))


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colourways added, removed or changed in each snapshot."""
    return history.diff_snapshots(read_catalog(spark, data_dir))


def upsert_latest_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table from older snapshots, upsert the latest snapshot, and return each colour's latest state."""
    catalog = read_catalog(spark, data_dir)
    table_dir = create_scratch_dir(spark, "latest-colors")
    latest.upsert_colors(
        catalog.filter(col("snapshot_at") < history.latest_snapshot_time(catalog)),
        table_dir,
    )
    latest.upsert_colors(history.get_latest_snapshot(catalog), table_dir)
    return latest.read_latest_colors(spark, table_dir)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by shared colours into families."""
    return families.build_product_families(read_catalog(spark, data_dir))
