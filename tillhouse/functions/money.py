"""Arithmetic on monetary amounts. Amounts stay decimal; only ratios and averages are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tillhouse.functions import ColumnOrName
from tillhouse.schemas import MONEY_TOTAL_TYPE


def line_amount(price_col: str, quantity_col: str) -> Column:
    """Return price times quantity, or null if either is null."""
    return (col(price_col) * col(quantity_col)).cast(MONEY_TOTAL_TYPE)


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum amounts into a fixed decimal type that does not widen on re-aggregation. Null if there are no amounts."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
