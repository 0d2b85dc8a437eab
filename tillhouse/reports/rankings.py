"""The five standard ranking reports.

All joins are left joins, so sales of unknown colors form a null group that is ranked like any other. Amounts
are summed across currencies. Ties are ordered by key so that results are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit

from tillhouse.functions.money import sum_amounts
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.operators.ranking import bottom_k, top_k, top_k_per_group
from tillhouse.sales.tickets import deduplicate_sales
from tillhouse.session import run_concurrently
from tillhouse.storage import COMPACT_CODEC, materialize
from tillhouse.warehouse.dimensions import CatalogBatch
from tillhouse.warehouse.store import Warehouse


def sales_by_product(sales_fact: DataFrame, color_dim: DataFrame) -> DataFrame:
    """Compute ``total_sales`` per ``product``, pre-aggregating by the color ID in the fact's ``product`` column."""
    sales_by_color = sales_fact.groupBy(col("product").alias("id")).agg(
        sum_amounts("sales").alias("sales")
    )
    attributed_sales = sales_by_color.join(
        color_dim.select("id", "product"), "id", "left"
    )
    return attributed_sales.groupBy("product").agg(
        sum_amounts("sales").alias("total_sales")
    )


@dataclass(frozen=True)
class Star:
    """Star schema inputs for the reports: :func:`sales_by_product` and the product and category dimensions.

    ``joined`` optionally holds a precomputed :attr:`sold_products`.
    """

    product_sales: DataFrame
    product_dim: DataFrame
    category_dim: DataFrame
    joined: DataFrame | None = None

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Star":
        """Build the report inputs from the tables of a loaded warehouse."""
        sales_fact = warehouse.read("sales_fact")
        id_packer = PackedIds("product", uuids=1, row_count=sales_fact.count())
        sales = sales_by_product(
            id_packer.pack(sales_fact),
            replace(id_packer, column="id").pack(warehouse.read("color_dim")),
        )
        return cls(sales, warehouse.read("product_dim"), warehouse.read("category_dim"))

    @classmethod
    def derived(cls, catalog: DataFrame, tickets: DataFrame) -> "Star":
        """Build the report inputs from raw data, applying the warehouse load rules without writing any tables."""
        batch = CatalogBatch(catalog)
        sales_fact = deduplicate_sales(tickets).selectExpr(
            "color AS product", "amount AS sales"
        )
        return cls(
            sales_by_product(sales_fact, batch.color_dim()),
            batch.product_dim(),
            batch.category_dim(),
        )

    @cached_property
    def sold_products(self) -> DataFrame:
        """Sales totals left-joined to the product dimension. Unmatched products have null attributes."""
        if self.joined is not None:
            return self.joined
        return self.product_sales.join(self.product_dim, expr("product = id"), "left")


def top_products(star: Star, k: int = 5) -> DataFrame:
    """Return the ``k`` best-selling products."""
    return top_k(star.sold_products, "total_sales", k, ["product"]).select(
        "product", "title", "total_sales"
    )


def _sum_sales_by_category(star: Star) -> DataFrame:
    return star.sold_products.groupBy("category").agg(
        sum_amounts("total_sales").alias("sum_category_sales")
    )


def top_categories(star: Star, k: int = 5) -> DataFrame:
    """Return the keys and totals of the ``k`` best-selling categories."""
    return top_k(_sum_sales_by_category(star), "sum_category_sales", k, ["category"])


def bottom_categories(star: Star, k: int = 5) -> DataFrame:
    """Return the keys and totals of the ``k`` worst-selling categories, excluding those with no sales."""
    return bottom_k(_sum_sales_by_category(star), "sum_category_sales", k, ["category"])


def top_titles(star: Star, k: int = 5) -> DataFrame:
    """Return the title and subtitle of the ``k`` best-selling products. Products sharing both stay separate rows."""
    best_sellers = top_k(star.sold_products, "total_sales", k, ["product"])
    return best_sellers.selectExpr(
        "title", "subtitle", "total_sales AS sum_product_sales"
    )


def top_title_groups(star: Star, k: int = 5) -> DataFrame:
    """Return the ``k`` best-selling (title, subtitle) pairs, summing the products that share both."""
    sales_by_title = star.sold_products.groupBy("title", "subtitle").agg(
        sum_amounts("total_sales").alias("sum_product_sales")
    )
    return top_k(sales_by_title, "sum_product_sales", k, ["title", "subtitle"])


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """Return the products ranked 1 to ``k`` in each category, including ties, sorted by category key and rank."""
    top_ranked = top_k_per_group(
        star.sold_products, ["category"], "total_sales", k, "category_rank"
    )
    return (
        top_ranked.join(
            star.category_dim.selectExpr("id AS category", "name"), "category", "left"
        )
        .selectExpr(
            "category AS category_id",
            "name AS category_name",
            "id AS product_id",
            "title AS product_name",
            "total_sales",
            "category_rank",
        )
        .orderBy(asc_nulls_last("category_id"), "category_rank", "product_id")
    )


# Maps each standard report's name to its builder function and amount column.
REPORTS: dict[str, tuple[Callable[[Star], DataFrame], str]] = {
    "top_products": (top_products, "total_sales"),
    "top_categories": (top_categories, "sum_category_sales"),
    "bottom_categories": (bottom_categories, "sum_category_sales"),
    "top_titles": (top_titles, "sum_product_sales"),
    "top_products_per_category": (top_products_per_category, "total_sales"),
}


def write_reports(warehouse: Warehouse, output_dir: str) -> None:
    """Write each standard report in sorted order to ``output_dir/<report>``, overwriting existing output.

    All five reports share one read of the fact table and one join to the product dimension.
    """
    stored_star = Star.stored(warehouse)
    sold_products = stored_star.sold_products.select(
        "product", "total_sales", "id", "title", "subtitle", "category"
    )
    star = replace(
        stored_star, joined=materialize(sold_products, "product-sales", COMPACT_CODEC)
    )
    jobs = {
        name: partial(
            build_report(star).write.parquet, f"{output_dir}/{name}", mode="overwrite"
        )
        for name, (build_report, _) in REPORTS.items()
    }
    run_concurrently(warehouse.spark, jobs)


def summarize_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and the total, maximum and minimum amount of each written report."""
    summaries = (
        spark.read.parquet(f"{output_dir}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_amounts(amount_column).alias("sales_shown"),
            F.max(amount_column).alias("largest_sales"),
            F.min(amount_column).alias("smallest_sales"),
        )
        for name, (_, amount_column) in REPORTS.items()
    )
    return reduce(DataFrame.union, summaries)
