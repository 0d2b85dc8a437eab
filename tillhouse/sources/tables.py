"""Readers for the raw Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.schemas import INPUT_TABLES, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the input table ``table_name``."""
    storage.require_path(spark, path, f"table {table_name}")
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all catalog snapshots from ``data_dir``."""
    return read_table(spark, data_dir, "catalog_rows")


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all daily sales files from ``data_dir``."""
    return read_table(spark, data_dir, "ticket_rows")
