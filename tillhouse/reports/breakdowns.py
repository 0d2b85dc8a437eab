"""Sales breakdowns by product, category, channel, trait and markdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, when

from tillhouse.catalog.identity import (
    colors_with_products,
    explode_channels,
    deduplicate_products,
    with_ids,
)
from tillhouse.functions.money import (
    line_amount,
    zero_if_null,
    safe_divide,
    sum_amounts,
)
from tillhouse.operators.joins import broadcast_if_small, null_safe_left_join
from tillhouse.operators.ranking import rank_rows, with_running_totals
from tillhouse.sales.tickets import (
    MEASURES,
    SALE_KEY,
    deduplicate_sales,
    join_catalog_as_of_sale,
    lookup_colors,
    measure_aggregates,
    sum_sales_by_product,
    rollup_aggregates,
)
from tillhouse.schemas import MONEY_TOTAL_TYPE
from tillhouse.storage import materialize

CATEGORY_COLUMNS = ("category", "product_type")
TRAIT_COLUMNS = (
    "label",
    "sale",
    "customizable",
    "extended_sizing",
    "sustainable",
    "stars",
)


def enrich_sales_with_product(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each sale with its colour description and product attributes, which are null for unmatched colours."""
    product_cols = ("title", "subtitle", "category", "label")
    sales = deduplicate_sales(tickets).select(
        *SALE_KEY, "amount", "quantity", "currency", "color"
    )
    return lookup_colors(
        sales,
        colors_with_products(catalog, product_cols, ["color_description"]),
        tickets,
    )


def product_totals_with_category(
    sales: DataFrame, catalog: DataFrame, *group_cols: str
) -> DataFrame:
    """Return :func:`sum_sales_by_product` joined to each product's ``category`` and ``product_type``."""
    return sum_sales_by_product(sales, catalog, *group_cols).join(
        deduplicate_products(catalog).select("product", *CATEGORY_COLUMNS),
        "product",
        "left",
    )


def sales_by_category(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sales and ``share`` of total sales for every category that appears in any snapshot."""
    categories = catalog.select(*CATEGORY_COLUMNS).distinct()
    totals = (
        product_totals_with_category(deduplicate_sales(tickets), catalog)
        .unionByName(categories, allowMissingColumns=True)
        .groupBy(*CATEGORY_COLUMNS)
        .agg(count("product").alias("products_sold"), *rollup_aggregates())
        .fillna(0, MEASURES)
    )
    totals = materialize(totals, "category-sales")
    share = safe_divide(col("total_sales"), totals.agg(F.sum("total_sales")).scalar())
    return totals.select(
        *CATEGORY_COLUMNS,
        "tickets",
        "products_sold",
        "units",
        "total_sales",
        share.alias("share")
    )


def rank_in_category(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each sold product's rank and sales share within its category."""
    totals = materialize(
        product_totals_with_category(deduplicate_sales(tickets), catalog).drop("units"),
        "product-sales",
    )
    ranked = rank_rows(
        totals, CATEGORY_COLUMNS, "total_sales", "product", "category_rank"
    )
    category_sales = totals.groupBy(*CATEGORY_COLUMNS).agg(
        F.sum("total_sales").alias("category_sales")
    )
    share = safe_divide(col("total_sales"), col("category_sales"))
    return null_safe_left_join(
        ranked, broadcast_if_small(category_sales), CATEGORY_COLUMNS
    ).select(
        "product",
        *CATEGORY_COLUMNS,
        "tickets",
        "total_sales",
        "category_rank",
        share.alias("category_share")
    )


def assign_abc_classes(
    tickets: DataFrame, catalog: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank sold products by sales and assign ABC classes by the cumulative share of higher-ranked products."""
    totals = (
        sum_sales_by_product(deduplicate_sales(tickets), catalog)
        .filter("product IS NOT NULL")
        .select("product", "total_sales")
    )
    preceding_sales_x100 = (col("running_total") - col("total_sales")) * 100
    grand_total = col("group_total")
    abc_class = (
        when(preceding_sales_x100 < grand_total * a_percent, "A")
        .when(preceding_sales_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return with_running_totals(
        totals, [], [desc("total_sales"), "product"], "total_sales"
    ).select(
        "product",
        "total_sales",
        col("position").alias("sales_position"),
        safe_divide(col("running_total"), grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def sales_by_channel(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sales per channel, fully attributed (``reach_sales``) and split evenly across a product's channels.

    Only ``allocated_sales`` sums to total sales. Sales with no product or channel are grouped under a null channel.
    """
    product_channels = explode_channels(with_ids(catalog), "product")
    channel_counts = product_channels.groupBy("product").agg(count("*").alias("ways"))
    # Pre-aggregate by channel count so that only a few additions use floating point and the rest stay exact.
    sales_by_channel_count = (
        sum_sales_by_product(deduplicate_sales(tickets), catalog)
        .join(channel_counts, "product", "left")
        .join(product_channels, "product", "left")
        .groupBy("channel", "ways")
        .agg(
            count("product").alias("products"),
            sum_amounts("total_sales").alias("sales"),
        )
    )
    return sales_by_channel_count.groupBy("channel").agg(
        F.sum("products").alias("products"),
        sum_amounts("sales").alias("reach_sales"),
        expr("sum(double(sales) / coalesce(ways, 1))").alias("allocated_sales"),
    )


def sales_by_traits(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return product counts and sales for each value of each product trait, including unsold products."""
    sales_by_trait_combination = (
        deduplicate_products(catalog)
        .withColumn("stars", floor("rating"))
        .join(
            sum_sales_by_product(deduplicate_sales(tickets), catalog), "product", "left"
        )
        .groupBy(*(col(trait).cast("string").alias(trait) for trait in TRAIT_COLUMNS))
        .agg(count("*").alias("products"), *rollup_aggregates())
    )
    return (
        sales_by_trait_combination.unpivot(
            ["products", "tickets", "total_sales"],
            list(TRAIT_COLUMNS),
            "trait",
            "trait_value",
        )
        .groupBy("trait", "trait_value")
        .agg(
            F.sum("products").alias("products"),
            zero_if_null(F.sum("tickets")).alias("tickets"),
            zero_if_null(sum_amounts("total_sales")).alias("total_sales"),
        )
        .withColumn(
            "sales_per_product", safe_divide(col("total_sales"), col("products"))
        )
    )


def markdown_sales(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sales and forgone revenue by category and 5% markdown band, using prices as of the sale date."""
    markdown_band = expr(
        "int(greatest((full_price - current_price) * 20 DIV full_price, 0) * 5)"
    )
    return (
        join_catalog_as_of_sale(
            tickets, catalog, "category", "full_price", "current_price"
        )
        .filter("quantity IS NOT NULL AND current_price IS NOT NULL AND full_price > 0")
        .groupBy("category", markdown_band.alias("markdown_band"))
        .agg(
            *measure_aggregates(),
            sum_amounts(line_amount("full_price", "quantity")).alias("full_price_sales")
        )
        .withColumn(
            "forgone_sales",
            expr("full_price_sales - total_sales").cast(MONEY_TOTAL_TYPE),
        )
    )
