"""Export sales as CSV, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, lit, to_date

from tillhouse.functions.dates import date_partition_columns, parse_iso_date
from tillhouse.functions.money import sum_amounts
from tillhouse.operators.ranking import sort_with_index
from tillhouse.sales.tickets import filter_valid_dates
from tillhouse.schemas import FILE_ORDER
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import SALES_CSV
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.sinks import to_csv_records, read_csv_records, write_csv

_PARTITION_COLUMNS = ("year", "month", "day")


def quarantine_undated(tickets: DataFrame, output_dir: str) -> None:
    """Add the rows whose date is no real day to ``output_dir/quarantine/sales``."""
    invalid_tickets = tickets.filter(isnull(parse_iso_date("sale_date")))
    add_to_quarantine(
        invalid_tickets.withColumn("reason", lit("sale_date is no real day")),
        output_dir,
        "sales",
    )


def write_daily_sales(tickets: DataFrame, output_dir: str) -> None:
    """Write ``tickets`` to ``output_dir/sales`` by year, month and day, overwriting the affected partitions.

    Partitions are split into files by size, so a high-volume day is written by many tasks. The row index
    follows source file order. Rows with a missing or invalid sale date are quarantined.
    """
    indexed = sort_with_index(
        filter_valid_dates(tickets), ["sale_day", *FILE_ORDER], "row_num"
    )
    records = to_csv_records(
        indexed.withColumns(date_partition_columns("sale_day")),
        SALES_CSV,
        _PARTITION_COLUMNS,
    )
    run_concurrently(
        tickets.sparkSession,
        {
            "sales": lambda: write_csv(
                records, f"{output_dir}/sales", _PARTITION_COLUMNS
            ),
            "quarantine": lambda: quarantine_undated(tickets, output_dir),
        },
    )


def read_daily_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported sales, including the ``year``, ``month`` and ``day`` partition columns."""
    return read_csv_records(spark, f"{output_dir}/sales", SALES_CSV, _PARTITION_COLUMNS)


def summarize_days(exported_sales: DataFrame) -> DataFrame:
    """Return the row count, units and total sales for each daily partition."""
    return (
        exported_sales.groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("units"),
            sum_amounts("amount").alias("total_sales"),
        )
        .select(
            to_date(concat_ws("-", *_PARTITION_COLUMNS)).alias("sale_day"),
            concat_ws("/", *_PARTITION_COLUMNS).alias("day_path"),
            "row_count",
            "units",
            "total_sales",
        )
    )
