"""Build a manifest of landed files and their load order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import parse_sales_file_time, parse_snapshot_file_time
from tillhouse.functions.text import file_stem
from tillhouse.operators.ranking import number_rows
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """List catalog and sales files, numbered by path within each kind, with the timestamp parsed from each name."""
    path = col("file_path")
    is_catalog = path.startswith(CATALOG_CSV.folder)
    is_sales = path.startswith(SALES_CSV.folder)
    classified_df = files_df.filter(is_catalog | is_sales).withColumn(
        "kind", when(is_catalog, CATALOG_CSV.kind).otherwise(SALES_CSV.kind)
    )
    filename_ts = when(is_catalog, parse_snapshot_file_time("file_stem")).otherwise(
        parse_sales_file_time("file_stem")
    )
    return (
        number_rows(classified_df, ["kind"], ["file_path"], "list_position")
        .withColumn("file_stem", file_stem(path))
        .select(
            "file_path",
            "kind",
            "list_position",
            "file_stem",
            path.endswith(".csv").alias("is_csv"),
            "size_bytes",
            filename_ts.alias("named_at"),
        )
    )
