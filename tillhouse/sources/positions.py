"""Convert visitor positions from JSON files of flat records into a single CSV table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import parse_iso_date
from tillhouse.session import run_concurrently
from tillhouse.sources.json_format import parse_json_column
from tillhouse.sources.landing import open_landing
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.sinks import read_csv, write_csv
from tillhouse.storage import materialize

_RECORDS_SCHEMA = "array<struct<date string, user_id bigint, x_coordinate double, y_coordinate double>>"
_OUTPUT_SCHEMA = {
    "year": "int",
    "month": "int",
    "day": "int",
    "user_id": "bigint",
    "x_coordinate": "double",
    "y_coordinate": "double",
}


def parse_position_records(files_df: DataFrame) -> DataFrame:
    """Return one row per ``record`` with its ``day``, and one per unparseable file. Invalid rows have a ``reason``."""
    records_df = parse_json_column(files_df, "body", _RECORDS_SCHEMA).selectExpr(
        "file_path",
        "value IS NULL AS unusable",
        "posexplode_outer(value) AS (record_no, record)",
    )
    reason_sql = "CASE WHEN unusable THEN 'not a JSON array of records' WHEN day IS NULL THEN 'bad date' END"
    return (
        records_df.filter("unusable OR record_no IS NOT NULL")
        .withColumn("day", parse_iso_date("record.date"))
        .selectExpr(
            "file_path", "record_no", "record", "day", f"{reason_sql} AS reason"
        )
    )


def convert_positions(spark: SparkSession, landing_path: str, output_dir: str) -> None:
    """Overwrite ``output_dir/positions`` with the landed records, splitting each date into year, month and day.

    Truncated files produce no output rows. These files and records with an invalid date are quarantined in
    ``output_dir/quarantine/positions``.
    """
    records_df = materialize(
        parse_position_records(open_landing(spark, landing_path).bodies()), "positions"
    )
    invalid_df = records_df.filter("reason IS NOT NULL").drop("day")
    valid_df = records_df.filter("reason IS NULL").selectExpr(
        "year(day) AS year",
        "month(day) AS month",
        "day(day) AS day",
        "record.* EXCEPT (date)",
    )
    run_concurrently(
        spark,
        {
            "positions": lambda: write_csv(valid_df, f"{output_dir}/positions"),
            "quarantine": lambda: add_to_quarantine(
                invalid_df, output_dir, "positions"
            ),
        },
    )


def read_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of :func:`convert_positions`."""
    return read_csv(spark, f"{output_dir}/positions", _OUTPUT_SCHEMA)
