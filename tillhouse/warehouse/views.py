"""Denormalized and summary views over the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillhouse.catalog.history import get_latest_snapshot
from tillhouse.catalog.identity import deduplicate_colors
from tillhouse.functions.money import zero_if_null, sum_amounts
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.warehouse.store import Warehouse


def _lookup_dimension(
    rows: DataFrame, warehouse: Warehouse, key: str, *select_exprs: str
) -> DataFrame:
    """Replace the hash key column ``key`` with ``select_exprs`` from the small ``<key>_dim`` table."""
    dim_df = warehouse.read(f"{key}_dim").selectExpr("id AS _key", *select_exprs)
    return (
        rows.withColumnRenamed(key, "_key")
        .join(broadcast_if_small(dim_df), "_key", "left")
        .drop("_key")
    )


def get_sales_detail(warehouse: Warehouse) -> DataFrame:
    """Return the sales fact table joined to its dimensions. Unmatched keys yield null attributes."""
    products = warehouse.read("product_dim").selectExpr(
        "id AS product", "title", "category", "label"
    )
    products = _lookup_dimension(
        products, warehouse, "category", "name AS category", "product_type"
    )
    products = _lookup_dimension(
        products, warehouse, "product_type", "name AS product_type"
    )
    products = _lookup_dimension(products, warehouse, "label", "name AS label")
    colors = warehouse.read("color_dim").selectExpr(
        "id AS color", "description AS color_description", "product"
    )

    sales = warehouse.read("sales_fact").withColumnRenamed("product", "color")
    sales_with_date = _lookup_dimension(
        sales, warehouse, "date", "year", "month", "day"
    )
    packed_ids = PackedIds("color", uuids=1, row_count=sales.count())
    enriched_sales = lookup(
        packed_ids.pack(
            _lookup_dimension(
                sales_with_date, warehouse, "currency", "acronym AS currency"
            )
        ),
        packed_ids.pack(lookup(colors, products, ["product"], spread_by=["color"])),
        ["color"],
        spread_by=["id"],
        skew_like=packed_ids.pack(sales),
        tasks=packed_ids.tasks(warehouse.spark),
    )
    return packed_ids.unpack(enriched_sales)


def get_color_overview(warehouse: Warehouse) -> DataFrame:
    """Return each color's price and stock status with its product's title, rating and channel count."""
    colors = warehouse.read("color_dim").selectExpr(
        "id AS color", "product", "current_price", "in_stock"
    )
    channel_counts = (
        warehouse.read("product_channel_dim")
        .groupBy("product")
        .agg(count("*").alias("channels"))
    )
    products = warehouse.read("product_dim").selectExpr(
        "id AS product", "title", "rating"
    )
    enriched_colors = lookup(
        colors,
        products.join(channel_counts, "product", "left"),
        ["product"],
        spread_by=["color"],
    )
    return enriched_colors.fillna(0, "channels")


def quarantine_summary(warehouse: Warehouse) -> DataFrame:
    """Return quarantined row and file counts by table and reason, with the first source file to investigate."""
    return (
        warehouse.read("quarantine")
        .groupBy("table_name", "reason")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
        )
    )


def find_stale_colors(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Return stored colors whose price or stock status differs from the latest catalog snapshot.

    Rows can become stale because loads are insert-only.
    """
    stored_colors = warehouse.read("color_dim").selectExpr(
        "id AS color",
        "product",
        "current_price AS stored_price",
        "in_stock AS stored_in_stock",
    )
    latest_colors = deduplicate_colors(get_latest_snapshot(catalog)).selectExpr(
        "color",
        "color_current_price AS listed_price",
        "color_in_stock AS listed_in_stock",
    )
    return stored_colors.join(latest_colors, "color").filter(
        "(stored_price, stored_in_stock) != (listed_price, listed_in_stock)"
    )


def get_catalog_listing(warehouse: Warehouse) -> DataFrame:
    """Return each color's price and stock status with its product's details, category and channel count."""
    colors = warehouse.read("color_dim").selectExpr(
        "id AS color", "product", "current_price", "in_stock"
    )
    products = warehouse.read("product_dim").selectExpr(
        "id AS product",
        "title",
        "short_description",
        "rating",
        "category AS category_id",
    )
    categories = warehouse.read("category_dim").selectExpr(
        "id AS category_id", "name AS category"
    )
    channel_counts = (
        warehouse.read("product_channel_dim")
        .groupBy("product")
        .agg(count("*").alias("channels"))
    )
    enriched_products = products.join(
        broadcast_if_small(categories), "category_id", "left"
    ).join(channel_counts, "product", "left")
    listing = lookup(
        colors, enriched_products.drop("category_id"), ["product"], spread_by=["color"]
    )
    return listing.withColumn("channels", zero_if_null("channels"))


def get_fact_stats(warehouse: Warehouse) -> DataFrame:
    """Return one row with the sales fact table's totals and its count of non-empty data files."""
    return warehouse.stored("sales_fact").agg(
        count("*").alias("row_count"),
        count_distinct("product").alias("colors"),
        zero_if_null(F.sum("quantity")).alias("units"),
        zero_if_null(sum_amounts("sales")).alias("total_sales"),
        count_distinct("_metadata.file_path").alias("data_files"),
    )
