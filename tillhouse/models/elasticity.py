"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_sxx, regr_sxy, when

from tillhouse.catalog.identity import deduplicate_products
from tillhouse.sales.tickets import get_dated_sales, sum_sales_by_product

# Below this sum of squares, log prices vary too little to estimate a slope.
_MIN_PRICE_VARIATION = 0.001


def estimate_price_elasticity(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each category's elasticity as the slope of log monthly units on log price paid.

    The regression uses product fixed effects, so the slope measures the response to price changes within a
    product rather than the difference in volume between cheap and expensive products.
    """
    sales = get_dated_sales(tickets).filter("amount > 0 AND quantity > 0")
    monthly_sales = sum_sales_by_product(sales, catalog, "month_start").selectExpr(
        "product",
        "ln(units) AS log_units",
        "ln(double(total_sales) / units) AS log_price",
    )
    product_stats = monthly_sales.groupBy("product").agg(
        count("*").alias("observations"),
        regr_sxx("log_units", "log_price").alias("sxx"),
        regr_sxy("log_units", "log_price").alias("sxy"),
    )
    return (
        product_stats.join(
            deduplicate_products(catalog).select("product", "category"), "product"
        )
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum("observations").alias("observations"),
            when(
                F.sum("sxx") >= _MIN_PRICE_VARIATION, F.sum("sxy") / F.sum("sxx")
            ).alias("elasticity"),
        )
    )
