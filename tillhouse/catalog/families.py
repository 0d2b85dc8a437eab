"""Group products that share colors. Within a family, reports may attribute one product's sales to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.catalog.identity import with_ids
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import with_group_aggregates
from tillhouse.storage import materialize


def build_product_families(catalog: DataFrame) -> DataFrame:
    """Return each product's ``family`` (its lowest product ID) with the family's product and color counts.

    Each product is linked only to the lowest product ID for each of its colors, so a widely shared color
    yields one edge per product rather than one per pair. Each color is counted under that lowest product ID.
    """
    product_colors = with_ids(catalog).select("product", "color").distinct()
    with_min_product = with_group_aggregates(
        product_colors, ["color"], {"lowest": (F.min, "product")}, spread_by=["product"]
    )
    edges = materialize(with_min_product.drop("color"), "product-links")
    components = connected_components(edges, "product", "lowest").withColumnRenamed(
        "node", "product"
    )
    members = (
        edges.groupBy("product")
        .agg(expr("count_if(product = lowest)").alias("colors"))
        .join(components, "product", "left")
        .selectExpr(
            "product", "coalesce(root, product) AS family", "1L AS products", "colors"
        )
    )
    family_aggregates = {
        "family_products": (F.sum, "products"),
        "family_colors": (F.sum, "colors"),
    }
    return with_group_aggregates(
        members, ["family"], family_aggregates, spread_by=["product"]
    ).drop("products", "colors")
