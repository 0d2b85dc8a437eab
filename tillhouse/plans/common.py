"""Shared helpers for named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import KEY_TYPE
from tillhouse.sources.tables import read_catalog, read_tickets, table_path
from tillhouse.storage import create_scratch_dir
from tillhouse.warehouse.load import LoadReport, load_warehouse
from tillhouse.warehouse.store import Warehouse


def read_tickets_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_tickets(spark, data_dir), read_catalog(spark, data_dir)


def create_scratch_warehouse(
    spark: SparkSession, database: str | None = None
) -> Warehouse:
    """Create a temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), database)


def load_input_tables(
    warehouse: Warehouse, data_dir: str, lake_dir: str | None = None
) -> LoadReport:
    """Load the catalog and sales from ``data_dir`` into all ten warehouse tables."""
    catalog_path = table_path(data_dir, "catalog_rows")
    sales_path = table_path(data_dir, "ticket_rows")
    return load_warehouse(warehouse, catalog_path, sales_path, lake_dir=lake_dir)


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse loaded with the catalog and sales from ``data_dir``."""
    warehouse = create_scratch_warehouse(spark)
    load_input_tables(warehouse, data_dir)
    return warehouse


def cast_keys_to_string(df: DataFrame) -> DataFrame:
    """Cast 80-bit keys to strings, because most clients would read them as floats and lose precision."""
    return df.selectExpr(
        *(
            f"string({name}) AS {name}" if dtype == KEY_TYPE else name
            for name, dtype in df.dtypes
        )
    )
