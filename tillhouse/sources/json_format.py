"""Parse whole JSON documents, distinguishing missing fields from malformed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mismatch",
}


def _wrap_in_envelope(column: str, prefix: str = "", suffix: str = "") -> Column:
    return concat(lit('{"value":' + prefix), column, lit(suffix + ',"_closed":true}'))


def _is_envelope_closed(envelope: Column) -> Column:
    """Check whether the parser can skip the wrapped document and reach the envelope's trailing sentinel field."""
    return from_json(envelope, "_closed boolean", _STRICT_JSON_OPTIONS)[
        "_closed"
    ].isNotNull()


def parse_json_column(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Add ``readable`` (whether ``column`` is valid JSON) and ``value`` (parsed with ``schema``, null if invalid).

    Spark's parser stops after the first value and treats syntax errors like type mismatches. Each document is therefore
    wrapped in an envelope with a trailing sentinel field, once as an object field and once as an array element. No
    trailing content is valid in both positions, so both envelopes parse only if the document is exactly one value. The
    few documents that do not match the schema are parsed again to check only their syntax.
    """
    parsed = from_json(
        _wrap_in_envelope(column),
        f"value {schema}, _closed boolean, _mismatch string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_field = when(isnull("_mismatch"), isnotnull("_closed")).otherwise(
        _is_envelope_closed(_wrap_in_envelope(column))
    )
    # Use a generator so the optimizer cannot rewrite downstream filters into extra parser calls.
    return (
        df.select("*", inline(array(parsed)))
        .withColumn(
            "readable",
            explode(
                array(
                    is_valid_field
                    & _is_envelope_closed(_wrap_in_envelope(column, "[", "]"))
                )
            ),
        )
        .withColumn("value", expr("if(readable, value, NULL)"))
        .drop("_closed", "_mismatch")
    )
