"""Single-pass aggregation of a batch into the summary that a load needs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tillhouse.operators.joins import cache_if_small
from tillhouse.storage import materialize

MOST_ROWS_IN_MEMORY = 20_000


class BatchSummary(NamedTuple):
    """Distinct combinations of a batch's low-cardinality columns, with row count (``lines``) and first position.

    ``is_small`` indicates whether the summary is small enough to broadcast. It affects only the join strategy.
    """

    rows: DataFrame
    is_small: bool


def summarize_batch(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> BatchSummary:
    """Aggregate ``df`` by ``columns``. ``order_by`` lists the file-level columns, then the row number column."""
    *file_columns, row_num = order_by
    per_file = df.groupBy(*columns, *file_columns).agg(
        F.min(row_num).alias(row_num), count("*").alias("lines")
    )
    summary_df = (
        per_file.groupBy(*columns)
        .agg(F.min(struct(*order_by)).alias("first"), F.sum("lines").alias("lines"))
        .select(*columns, "first.*", "lines")
    )
    cached = cache_if_small(summary_df, MOST_ROWS_IN_MEMORY)
    return (
        BatchSummary(materialize(summary_df, "overview"), False)
        if cached is None
        else BatchSummary(cached, True)
    )
