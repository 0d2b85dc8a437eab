"""Validate input values against the warehouse's length, not-null and format constraints."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    inline,
    isnull,
    length,
    when,
)

from tillhouse.functions.dates import has_date_suffix
from tillhouse.functions.keys import ID_LENGTH, SHORT_ID_LENGTH
from tillhouse.functions.lists import is_list_literal
from tillhouse.functions.text import delete_quotes
from tillhouse.schemas import FILE_ORDER
from tillhouse.warehouse.tables import ACRONYM_LENGTH, NAME_LENGTH

# Maximum length in characters that the warehouse declares for each catalog column.
DECLARED_LENGTHS = {
    "currency": ACRONYM_LENGTH,
    "short_id": SHORT_ID_LENGTH,
    "cloud_prod_id": ID_LENGTH,
    "product_id": ID_LENGTH,
    "prebuild_id": ID_LENGTH,
    "category": NAME_LENGTH,
    "product_type": NAME_LENGTH,
    "label": NAME_LENGTH,
}


class InvalidInputError(ValueError):
    """Strict validation found input that violates the warehouse's constraints."""


class Check(NamedTuple):
    """A validation rule: the ``column`` checked, the ``problem`` reported and the failure condition."""

    column: str
    problem: str
    fails: Column


def missing(column: str) -> Check:
    return Check(column, "missing", isnull(column))


def too_long(column: str, stored_value: Column | None = None) -> Check:
    """Build a length check on the stored value, which defaults to the column with its quotes removed."""
    text = delete_quotes(column) if stored_value is None else stored_value
    return Check(column, "too_long", length(text) > DECLARED_LENGTHS[column])


def malformed_channel_check() -> Check:
    return Check("channel", "malformed", ~is_list_literal("channel"))


def malformed_date_check() -> Check:
    return Check("sale_date", "malformed", ~has_date_suffix("sale_date"))


def explode_failures(
    df: DataFrame, failure_cases: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Return one row per input row and matching (condition, struct) pair, with the struct's fields appended."""
    has_failure = reduce(operator.or_, (condition for condition, _ in failure_cases))
    failures = array_compact(
        array(*(when(condition, details) for condition, details in failure_cases))
    )
    return df.filter(has_failure).select("*", inline(failures))


def _run_checks(df: DataFrame, source_table: str, checks: Sequence[Check]) -> DataFrame:
    template = (
        "struct('{0}' AS column_name, '{1}' AS problem, string({0}) AS bad_value)"
    )
    failures = explode_failures(
        df,
        [
            (check.fails, expr(template.format(check.column, check.problem)))
            for check in checks
        ],
    )
    return failures.selectExpr(
        f"'{source_table}' AS source_table",
        "source_file",
        "row_num",
        "column_name",
        "problem",
        "bad_value",
    )


def find_validation_errors(catalog: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per input value that is ``missing``, ``too_long`` or ``malformed``."""
    catalog_checks = [
        *map(missing, ("currency", "label", "channel")),
        *map(too_long, DECLARED_LENGTHS),
        malformed_channel_check(),
    ]
    ticket_checks = [missing("amount"), missing("currency"), malformed_date_check()]
    return (
        _run_checks(catalog, "catalog_rows", catalog_checks)
        .union(_run_checks(tickets, "ticket_rows", ticket_checks))
        .distinct()
    )


def validate(
    catalog: DataFrame,
    tickets: DataFrame,
    output_dir: str,
    strict: bool = False,
    bad_records: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write the input's validation errors to the table ``output_dir/findings`` and return that table.

    ``bad_records`` are CSV records that failed to parse. Each is reported as a record-level error with no column.

    Raises:
        InvalidInputError: in ``strict`` mode, if there are any validation errors.
    """
    path = f"{output_dir}/findings"
    errors = find_validation_errors(catalog, tickets)
    for df in bad_records:
        errors = errors.union(
            df.selectExpr("table_name", *FILE_ORDER, "NULL", "reason", "record")
        )
    errors.write.mode("overwrite").parquet(path)
    findings = catalog.sparkSession.read.schema(errors.schema).parquet(path)
    if strict and (example := findings.first()):
        description = " is ".join(filter(None, [example.column_name, example.problem]))
        raise InvalidInputError(
            f"the input breaks the warehouse's declarations in {findings.count()} places; see {path}. "
            f"For example, {description} in row {example.row_num} of {example.source_file}."
        )
    return findings
