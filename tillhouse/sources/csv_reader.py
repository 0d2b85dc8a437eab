"""Parse potentially malformed catalog and sales CSV, from files or from a column of file contents.

Both readers return one row per record: ``file_path``, ``landed_at`` and the columns of
:func:`cast_and_validate_records`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    contains,
    equal_null,
    explode,
    from_csv,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse import storage
from tillhouse.functions import ColumnOrName
from tillhouse.functions.paths import percent_decode
from tillhouse.functions.text import full_match
from tillhouse.schemas import to_ddl
from tillhouse.sources.csv_format import (
    DIALECT,
    CORRUPT_RECORD_COLUMN,
    CsvLayout,
    cast_and_validate_records,
)

_OPTIONS = {**DIALECT, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
_LARGE_BODY_BYTES = 8 * 2**20

# A record ends at the next unquoted line ending. An opening quote is only recognized at the start of a field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf"""(?:(?:(?="(?:[^"]++|"")*+")|(?!")){_FIELD_PATTERN},)*+"(?:[^"]++|"")*+"""
)
# These Unicode noncharacters do not occur in text, so using them as separator and quote reads each line as one field.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff", "quote": "\ufffe"}


def relative_path(spark: SparkSession, uri: ColumnOrName, root: str) -> Column:
    """Convert a file URI reported by Spark to a decoded ``file_path`` relative to ``root``."""
    # A URI without a host can have either one or three slashes after the scheme.
    prefix = storage.to_uri(spark, root).replace(":///", ":/").rstrip("/") + "/"
    relative_uri = substr(replace(uri, lit(":///"), lit(":/")), lit(len(prefix) + 1))
    is_encoded = contains(uri, lit("%"))
    return (
        when(is_encoded, percent_decode(relative_uri))
        .otherwise(relative_uri)
        .alias("file_path")
    )


def _strip_carriage_returns(records: DataFrame, last_column: str) -> DataFrame:
    """Remove the trailing carriage returns and blank rows left by splitting CRLF files on LF.

    A carriage return that ends the last column's actual value is indistinguishable and is also removed.
    """
    non_blank_records = records.filter(~equal_null("row_num", lit("\r")))
    return non_blank_records.withColumn(
        last_column, regexp_replace(last_column, r"\r\z", "")
    )


def _parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each ``line`` into a typed record. A line with an unclosed quote is truncated, so it is marked corrupt."""
    parsed = from_csv(
        "line",
        to_ddl(dict.fromkeys([*layout.columns, CORRUPT_RECORD_COLUMN], "string")),
        _OPTIONS,
    )
    is_truncated = col("line").contains('"') & full_match(
        "line", _UNCLOSED_QUOTE_PATTERN
    )
    fields = when(
        is_truncated, parsed.withField(CORRUPT_RECORD_COLUMN, col("line"))
    ).otherwise(parsed)
    # The explode blocks predicate pushdown, which would duplicate the from_csv call in downstream filters.
    return cast_and_validate_records(
        lines.select("file_path", "landed_at", explode(array(fields)).alias("fields")),
        layout,
    )


def scan_csv(
    spark: SparkSession,
    root: str,
    layout: CsvLayout,
    paths: Sequence[str] = ("",),
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Recursively read the ``.csv`` files at ``paths`` under ``root``, as a stream if ``reader`` is given."""
    locations = [f"{root}/" + re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths]

    def read_files(
        headers: Sequence[str], column_names: Sequence[str], **options
    ) -> DataFrame:
        return (
            (reader or spark.read)
            .schema(to_ddl(dict.fromkeys(headers, "string")))
            .options(
                **options, header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
            )
            .csv(locations[0] if reader else locations)
            .selectExpr(
                "*",
                "_metadata.file_path",
                "CAST(_metadata.file_modification_time AS timestamp_ntz)",
            )
            .toDF(*column_names, "uri", "landed_at")
            .withColumn("file_path", relative_path(spark, "uri", root))
        )

    if not layout.multi_line:
        return _parse_lines(
            read_files(["line"], ["line"], **_WHOLE_LINE_OPTIONS), layout
        )
    headers = [*(field.header for field in layout.fields), CORRUPT_RECORD_COLUMN]
    column_names = [*layout.columns, CORRUPT_RECORD_COLUMN]
    # Disable column pruning so that the parser detects wrong field counts. Set lineSep explicitly because
    # auto-detection would also rewrite line breaks inside quoted fields.
    records = read_files(
        headers,
        column_names,
        **_OPTIONS,
        columnPruning=False,
        multiLine=True,
        lineSep="\n",
    )
    records = _strip_carriage_returns(records, layout.columns[-1])
    return cast_and_validate_records(
        records.select("file_path", "landed_at", struct(*column_names).alias("fields")),
        layout,
    )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    records = posexplode(regexp_extract_all("body", lit(_RECORD_PATTERN), 0)).alias(
        "line_no", "line"
    )
    return files.select("file_path", "landed_at", records).filter("line_no > 0")


def parse_csv_bodies(
    files: DataFrame, layout: CsvLayout, threshold_bytes: int = _LARGE_BODY_BYTES
) -> DataFrame:
    """Parse CSV records from a DataFrame of files with ``file_path``, ``landed_at`` and ``body`` columns.

    Records from files over ``threshold_bytes`` are repartitioned across tasks. The rest are parsed without a shuffle.
    """
    is_large = octet_length("body") > threshold_bytes
    repartitioned_lines = _extract_data_lines(files.filter(is_large)).repartition(
        "file_path", "line_no"
    )
    return _parse_lines(
        _extract_data_lines(files.filter(~is_large)).union(repartitioned_lines), layout
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their source file, row index (if parseable) and failure reason."""
    return records.filter("problem IS NOT NULL").selectExpr(
        "file_path AS source_file", "row_num", "problem AS reason", "record"
    )
