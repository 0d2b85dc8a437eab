"""Read catalog and sales input from tables or CSV files into the input table schemas."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
)

from tillhouse import storage
from tillhouse.functions.dates import parse_snapshot_file_time
from tillhouse.functions.text import file_stem
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.csv_format import CsvLayout
from tillhouse.sources.csv_reader import bad_records, scan_csv
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.tables import is_parquet, read_parquet

_EXPORT_FOLDER_PATTERN = r"\A(?:[^/]*+/)*?(?:snapshot|crawl|day)=[^/]*+(?=/(?:category_name=[^/]*+/)?part-[^/]*+\z)"


class ParsedInput(NamedTuple):
    """The parsed ``rows`` of an input, plus its ``bad_records`` if the source was CSV."""

    rows: DataFrame
    bad_records: DataFrame | None = None

    def set_aside(self, output_dir: str) -> DataFrame:
        """Add the bad records to ``output_dir/quarantine/records`` and return the rows."""
        if self.bad_records is not None:
            add_to_quarantine(self.bad_records, output_dir, "records")
        return self.rows


def _snapshot_timestamp() -> Column:
    """Parse the timestamp from the file name or ``snapshot=`` partition, falling back to ``landed_at``."""
    partition_suffix = concat(
        lit("_"), regexp_extract("file_path", "snapshot=([^/]*)/", 1)
    )
    return coalesce(
        parse_snapshot_file_time(file_stem("file_path")),
        parse_snapshot_file_time(partition_suffix),
        "landed_at",
    )


def _source_file() -> Column:
    """Return the file path, or the directory of an exported snapshot or day, whose part files share one row index."""
    return coalesce(
        regexp_substr("file_path", lit(_EXPORT_FOLDER_PATTERN)), "file_path"
    )


def split_valid_records(records: DataFrame, layout: CsvLayout) -> ParsedInput:
    """Split records into valid rows and bad records. A record missing a required value also counts as bad."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is missing'" for name in layout.required
    )
    checked_df = records.withColumns(
        {
            "problem": expr(f"coalesce(problem, CASE {null_checks} END)"),
            "record": expr(
                f"coalesce(record, to_json(struct({', '.join(layout.columns)})))"
            ),
        }
    )
    metadata_cols = {
        "source_file": _source_file(),
        "snapshot_at": _snapshot_timestamp(),
    }
    valid_df = (
        checked_df.filter("problem IS NULL")
        .withColumns(metadata_cols)
        .selectExpr(*INPUT_TABLES[layout.table])
    )
    return ParsedInput(
        valid_df, bad_records(checked_df).withColumn("table_name", lit(layout.table))
    )


def parse_once(records: DataFrame, layout: CsvLayout) -> ParsedInput:
    """Apply :func:`split_valid_records` to a materialized copy, since jobs read their input several times."""
    return split_valid_records(
        storage.materialize(records, layout.kind, storage.COMPACT_CODEC), layout
    )


def read_input(
    spark: SparkSession, source: DataFrame | str, layout: CsvLayout
) -> ParsedInput:
    """Read catalog or sales input from a DataFrame, a ``.parquet`` table path or a directory of CSV files."""
    if isinstance(source, DataFrame):
        return ParsedInput(source)
    storage.require_path(spark, source, f"{layout.kind} input")
    if is_parquet(source):
        return ParsedInput(read_parquet(spark, source, layout.table))
    return parse_once(scan_csv(spark, source, layout), layout)
