"""Pass input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`nest_input_columns` and append ``result_cols``, which replace input columns of the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in passthrough_cols),
        *result_cols
    )
