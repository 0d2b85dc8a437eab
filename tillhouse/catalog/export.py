"""Lossless export and import of catalog snapshots as partitioned CSV."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import format_snapshot_stamp
from tillhouse.functions.paths import safe_partition_name
from tillhouse.operators.dedup import drop_sparse_duplicates
from tillhouse.operators.ranking import sort_with_index
from tillhouse.schemas import CATALOG_COLUMNS, FILE_ORDER
from tillhouse.sources.csv_format import CATALOG_CSV
from tillhouse.sources.sinks import to_csv_records, read_csv_records, replace_partitions

_PARTITION_COLUMNS = ("snapshot", "category_name")


def deduplicate_snapshot_rows(catalog: DataFrame) -> DataFrame:
    """Keep the first row per uid and ``snapshot``, sort by snapshot and file order, and reassign ``row_num``."""
    with_snapshot = catalog.withColumn("snapshot", format_snapshot_stamp("snapshot_at"))
    return sort_with_index(
        drop_sparse_duplicates(with_snapshot, ["uid", "snapshot"]),
        ["snapshot", *FILE_ORDER],
        "row_num",
    )


def write_snapshots(catalog: DataFrame, output_dir: str) -> None:
    """Export the output of :func:`deduplicate_snapshot_rows`, fully overwriting each snapshot in the input.

    Files are written under ``output_dir/snapshots``, partitioned by snapshot and category.
    """
    snapshot_rows = deduplicate_snapshot_rows(catalog).withColumn(
        "category_name", safe_partition_name("category")
    )
    stamps = [
        stamp
        for (stamp,) in catalog.select(format_snapshot_stamp("snapshot_at"))
        .distinct()
        .collect()
    ]
    replace_partitions(
        to_csv_records(snapshot_rows, CATALOG_CSV, _PARTITION_COLUMNS),
        f"{output_dir}/snapshots",
        _PARTITION_COLUMNS,
        stamps,
    )


def read_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported rows, including their ``snapshot`` stamp and their index as ``row_num``."""
    snapshot_rows = read_csv_records(
        spark, f"{output_dir}/snapshots", CATALOG_CSV, _PARTITION_COLUMNS
    )
    return snapshot_rows.select("snapshot", "row_num", *CATALOG_COLUMNS)
