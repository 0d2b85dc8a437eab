"""Select the canonical catalog row for each product or color. As in the warehouse, the first row is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tillhouse.functions.keys import extract_color_id
from tillhouse.functions.lists import parse_list_literal
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.schemas import FILE_ORDER


def with_ids(catalog: DataFrame) -> DataFrame:
    """Add the ``product`` and ``color`` ID columns."""
    return catalog.withColumns(
        {"product": col("cloud_prod_id"), "color": extract_color_id("uid")}
    )


def deduplicate_products(
    catalog: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep the first row per ``product``."""
    return keep_first(with_ids(catalog), ["product"], order_by)


def deduplicate_colors(
    catalog: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep the first row per ``color``. All of the color's sales are attributed to that row's ``product``."""
    return keep_first(with_ids(catalog), ["color"], order_by)


def deduplicate_colors_per_snapshot(catalog: DataFrame) -> DataFrame:
    """Keep the first row per ``color`` in each snapshot."""
    return keep_first(with_ids(catalog), ["color", "snapshot_at"])


def colors_with_products(
    catalog: DataFrame,
    product_columns: Sequence[str],
    color_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each ``color`` to its ``product``, taking the requested columns from the first row of each."""
    colors = deduplicate_colors(catalog).select("color", *color_columns, "product")
    products = deduplicate_products(catalog).select("product", *product_columns)
    return lookup(
        colors, products, ["product"], spread_by=["color"], skew_like=with_ids(catalog)
    )


def explode_channels(catalog: DataFrame, *columns: str) -> DataFrame:
    """Explode the channel lists into distinct combinations of ``columns`` and ``channel``.

    Rows repeat the same few lists, so they are deduplicated before parsing.
    """
    channel_lists = catalog.select(*columns, "channel").distinct()
    return channel_lists.select(
        *columns, explode(parse_list_literal("channel")).alias("channel")
    ).distinct()
