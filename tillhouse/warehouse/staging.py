"""Staging transforms that add the derived key columns needed by loads to raw rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, equal_null, when

from tillhouse.functions import ColumnOrName
from tillhouse.functions.dates import extract_date_parts
from tillhouse.functions.keys import extract_color_id, composite_key, date_key, hash_key
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import cache_if_small, null_safe_left_join

STAGED_CATALOG_COLUMNS = {
    "color_full_uid": lambda: extract_color_id("uid"),
    "currency_id": lambda: hash_key("currency"),
    "product_type_id": lambda: hash_key("product_type"),
    "label_id": lambda: hash_key("label"),
    "type_id": lambda: hash_key("product_type"),
    "category_id": lambda: composite_key("category", "product_type"),
    "is_main": lambda: equal_null("cloud_prod_id", extract_color_id("uid")),
}
STAGED_SALES_COLUMNS = (
    "product_color_id",
    "sales_id",
    "date_id",
    "year",
    "month",
    "day",
    "currency_id",
)

_MAX_BROADCAST_PAIRS = 20_000


def stage_catalog(
    catalog: DataFrame, columns: Iterable[str] = STAGED_CATALOG_COLUMNS
) -> DataFrame:
    """Add the given derived ``columns``: by default the colour id, dimension keys and main-colour flag."""
    return catalog.withColumns(
        {name: STAGED_CATALOG_COLUMNS[name]() for name in columns}
    )


def sale_month(sale_date: ColumnOrName) -> Column:
    """Return the partition value for a sale date: ``yyyyMM``, or 0 if it has no valid calendar month."""
    parts = extract_date_parts(sale_date)
    return zero_if_null(
        when(parts["month"].between(1, 12), parts["year"] * 100 + parts["month"])
    )


def get_date_currency_pairs(tickets: DataFrame) -> DataFrame | None:
    """Return the distinct (``sale_date``, ``currency``) pairs, or ``None`` if there are too many to broadcast."""
    return cache_if_small(
        tickets.select("sale_date", "currency").distinct(), _MAX_BROADCAST_PAIRS
    )


def stage_sales(tickets: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Add the colour id, the sale, date and currency keys, the date parts and ``sale_month``.

    Given ``pairs`` from :func:`get_date_currency_pairs`, columns derived from date and currency are computed once
    per pair rather than once per row, which saves two of the three per-row hashes and every regex match.
    """
    date_currency_columns = {
        "date_id": date_key("sale_date"),
        **extract_date_parts("sale_date"),
        "currency_id": hash_key("currency"),
        "sale_month": sale_month("sale_date"),
    }
    keyed_df = tickets.withColumns(
        {
            "product_color_id": extract_color_id("uid"),
            "sales_id": composite_key(col("ticket_id").cast("string"), "sale_date"),
        }
    )
    if pairs is None:
        return keyed_df.withColumns(date_currency_columns)
    return null_safe_left_join(
        keyed_df, broadcast(pairs.withColumns(date_currency_columns)), pairs.columns
    )
