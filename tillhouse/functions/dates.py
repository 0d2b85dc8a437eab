"""Parse and format the dates used in data files. All functions are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    datediff,
    element_at,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_like,
    regexp_substr,
    sequence,
    split,
    try_make_timestamp_ntz,
    try_to_date,
    when,
)

from tillhouse.functions import ColumnOrName
from tillhouse.functions.text import full_match

# Month names in snapshot timestamps such as 04DEC2023_0530.
MONTH_NAMES = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

_YEAR_PATTERN = r"(?!0000)\d{4}"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date. Return null if it is invalid."""
    return when(full_match(text, rf"{_YEAR_PATTERN}-\d\d-\d\d"), try_to_date(text))


def _date_suffix_pattern(separator: str) -> Column:
    escaped_sep = re.escape(separator)
    return lit(
        rf"(?<![^{escaped_sep}])\d{{1,4}}{escaped_sep}\d{{1,4}}{escaped_sep}\d{{1,4}}\z"
    )


def has_date_suffix(text: ColumnOrName, separator: str = "-") -> Column:
    """Check whether the last three delimited parts of ``text`` each consist of one to four digits.

    This is the only validation the date dimension requires. There is no calendar check, so day 32 passes.
    """
    return regexp_like(text, _date_suffix_pattern(separator))


def extract_date_suffix(text: ColumnOrName, separator: str = "-") -> Column:
    """Return the suffix matched by :func:`has_date_suffix` verbatim, or null if there is none."""
    return regexp_substr(text, _date_suffix_pattern(separator))


def extract_date_parts(text: ColumnOrName, separator: str = "-") -> dict[str, Column]:
    """Split the result of :func:`extract_date_suffix` into ``year``, ``month`` and ``day`` by position."""
    parts = split(extract_date_suffix(text, separator), re.escape(separator))
    return {
        name: get(parts, index).cast("int")
        for index, name in enumerate(("year", "month", "day"))
    }


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive. An empty range is null, which explodes to no rows."""
    return when(datediff(end, start) >= 0, sequence(start, end))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a date or time part with zeros."""
    return lpad(number.cast("string"), width, "0")


def date_partition_columns(date: ColumnOrName) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a date."""
    return {
        "year": zero_pad(F.year(date), 4),
        "month": zero_pad(F.month(date), 2),
        "day": zero_pad(F.day(date), 2),
    }


def format_snapshot_stamp(timestamp: ColumnOrName) -> Column:
    """A zoneless time written like ``04DEC2023_0530``."""
    return concat(
        zero_pad(F.day(timestamp), 2),
        element_at(lit(MONTH_NAMES), F.month(timestamp)),
        zero_pad(F.year(timestamp), 4),
        lit("_"),
        zero_pad(F.hour(timestamp), 2),
        zero_pad(F.minute(timestamp), 2),
    )


def _extract_int_groups(text: ColumnOrName, pattern: str, *groups: int) -> list[Column]:
    return [regexp_extract(text, pattern, group).try_cast("int") for group in groups]


def parse_snapshot_file_time(stem: ColumnOrName) -> Column:
    """Parse the timestamp suffix of a file stem like ``shop_03APR2024_0612``. Return null if it is invalid."""
    pattern = rf"_(\d\d)([A-Z]{{3}})({_YEAR_PATTERN})_(\d\d)(\d\d)\z"
    day, year, hour, minute = _extract_int_groups(stem, pattern, 1, 3, 4, 5)
    month = array_position(lit(MONTH_NAMES), regexp_extract(stem, pattern, 2)).cast(
        "int"
    )
    return try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))


def parse_sales_file_time(stem: ColumnOrName) -> Column:
    """Parse the date suffix of a file stem like ``shop_sales_2024_04_03`` as midnight. Return null if it is invalid."""
    year, month, day = _extract_int_groups(
        stem, rf"_({_YEAR_PATTERN})_(\d\d)_(\d\d)\z", 1, 2, 3
    )
    return try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
