"""Data quality audits of raw sales: rows dropped by the load, misattributed sales and delivery timeliness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
)

from tillhouse.catalog.identity import deduplicate_colors
from tillhouse.functions.dates import date_range
from tillhouse.functions.keys import ID_LENGTH, extract_product_id, ticket_id
from tillhouse.functions.money import line_amount, sum_amounts
from tillhouse.operators.dedup import count_lines, drop_redelivered, keep_first
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows
from tillhouse.sales.tickets import (
    SALE_KEY,
    deduplicate_sales,
    join_catalog_as_of_sale,
    measure_aggregates,
    filter_valid_dates,
    get_sale_days,
    rollup_aggregates,
    drop_missing_amounts,
    with_color,
)
from tillhouse.schemas import FILE_ORDER, MONEY_TOTAL_TYPE
from tillhouse.storage import materialize


def _flag_duplicates(
    df: DataFrame, keys: Sequence[str], among: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add a ``repeated`` flag that is true when the row's key occurs more than once in ``among``."""
    # Materialize so that the planner has accurate size statistics for the small set of duplicate keys.
    duplicate_counts = materialize(
        among.groupBy(*keys).count().filter("count > 1"), "repeated"
    )
    joined = lookup(df, duplicate_counts, keys, spread_by=spread_by, skew_like=among)
    return joined.withColumn("repeated", isnotnull("count")).drop("count")


def ticket_collisions(tickets: DataFrame) -> DataFrame:
    """Find ticket IDs shared by different colorways on the same day, and total the sales that the load drops.

    Duplicate IDs are rare, so a count over just the keys narrows down the rows that need sorting.
    """
    sales = drop_missing_amounts(tickets).select(
        *SALE_KEY, "uid", "amount", *FILE_ORDER
    )
    duplicates = _flag_duplicates(
        drop_redelivered(sales), SALE_KEY, among=sales, spread_by=FILE_ORDER
    ).filter("repeated")
    return (
        keep_first(duplicates, [*SALE_KEY, "uid"])
        .groupBy(*SALE_KEY)
        .agg(
            min_by(struct("uid", "amount"), struct(*FILE_ORDER)).alias("kept"),
            count("*").alias("sales"),
            F.sum("amount").alias("all_amounts"),
        )
        .filter("sales > 1")
        .selectExpr(
            *SALE_KEY,
            "kept.uid AS kept_uid",
            "kept.amount AS kept_amount",
            "sales - 1 AS lost_sales",
            f"CAST(all_amounts - kept.amount AS {MONEY_TOTAL_TYPE}) AS lost_amount",
        )
    )


def renumber_tickets(tickets: DataFrame) -> DataFrame:
    """Assign each distinct (day, ticket ID, uid) a ``new_ticket_id`` that is unique within the day."""
    sales = filter_valid_dates(tickets).select("sale_day", "ticket_id", "uid")
    # Range partitioning co-locates duplicates just as hash partitioning does, and saves a shuffle when numbering rows.
    distinct_sales = sales.repartitionByRange(*sales.columns).distinct()
    numbered = number_rows(distinct_sales, ["sale_day"], ["ticket_id", "uid"], "number")
    return _flag_duplicates(
        numbered, ["ticket_id", "sale_day"], among=numbered, spread_by=["number"]
    ).select(
        col("sale_day").cast("string").alias("sale_date"),
        "ticket_id",
        "uid",
        ticket_id("sale_day", col("number")).alias("new_ticket_id"),
        col("repeated").alias("collided"),
    )


def _attribute_uid_sales(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales per uid, adding the product encoded in the uid and the product its color is attributed to."""
    sales_by_uid = (
        deduplicate_sales(tickets)
        .groupBy("uid")
        .agg(*measure_aggregates(), F.min("source_file").alias("first_file"))
    )
    color_products = deduplicate_colors(catalog).selectExpr(
        "color", "product AS credited_product"
    )
    attributed_sales = lookup(
        with_color(sales_by_uid),
        color_products,
        ["color"],
        spread_by=["uid"],
        skew_like=with_color(tickets),
    )
    return attributed_sales.withColumn("ticket_product", extract_product_id("uid"))


def orphan_sales(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find sold colors missing from every snapshot, with the known product their tickets reference, if any."""
    orphans = materialize(
        _attribute_uid_sales(tickets, catalog)
        .filter("credited_product IS NULL")
        .drop("units"),
        "orphans",
    )
    products = catalog.selectExpr(
        "cloud_prod_id AS ticket_product", "cloud_prod_id AS likely_product"
    ).distinct()
    return (
        lookup(orphans, products, ["ticket_product"], spread_by=["uid"])
        .groupBy("color")
        .agg(
            F.sum("tickets").alias("tickets"),
            sum_amounts("total_sales").alias("total_sales"),
            F.min("first_file").alias("first_file"),
            F.min("likely_product").alias("likely_product"),
        )
    )


def misattributed_sales(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales that go to another product than their ticket names, because that one listed the colour first."""
    return (
        _attribute_uid_sales(tickets, catalog)
        .filter(f"length(uid) = {2 * ID_LENGTH} AND ticket_product != credited_product")
        .groupBy("ticket_product", "credited_product")
        .agg(count("*").alias("colors"), *rollup_aggregates())
        .drop("units")
    )


def ticket_price_audit(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find sales whose amount does not match quantity times the product price as of the sale date, with the reason."""
    sales_with_prices = join_catalog_as_of_sale(
        tickets, catalog, "snapshot_at", "current_price", "currency AS listed_currency"
    )
    finding_expr = """
        CASE WHEN snapshot_at IS NULL THEN 'not_listed'
             WHEN expected_amount IS NULL THEN 'not_priced'
             WHEN currency IS DISTINCT FROM listed_currency THEN 'other_currency'
             WHEN amount != expected_amount THEN 'other_amount'
        END AS finding"""
    return (
        sales_with_prices.withColumn(
            "expected_amount", line_amount("current_price", "quantity")
        )
        .selectExpr(
            "ticket_id",
            "string(sale_day) AS sale_date",
            "uid",
            "amount",
            "snapshot_at",
            "expected_amount",
            finding_expr,
        )
        .filter("finding IS NOT NULL")
    )


def delivery_audit(tickets: DataFrame, grace_days: int = 1) -> DataFrame:
    """Count delivered, duplicate and late (past ``grace_days``) rows for every day in the sales date range."""
    dated_tickets = filter_valid_dates(tickets)
    is_late = datediff("landed_at", "sale_day") > grace_days
    daily_stats = (
        count_lines(dated_tickets, "sale_day", "landed_at")
        .groupBy("sale_day")
        .agg(
            F.sum("rows_delivered").alias("rows_delivered"),
            expr("sum(rows_delivered - distinct_rows)").alias("repeated_rows"),
            count_distinct("source_file").alias("files"),
            F.sum(when(is_late, col("distinct_rows"))).alias("late_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    ticket_counts = dated_tickets.groupBy("sale_day").agg(
        count_distinct("ticket_id").alias("tickets")
    )
    date_spine = get_sale_days(tickets).select(
        explode(date_range(F.min("sale_day"), F.max("sale_day"))).alias("sale_day")
    )
    return (
        date_spine.join(daily_stats, "sale_day", "left")
        .join(ticket_counts, "sale_day", "left")
        .select(
            "sale_day",
            "rows_delivered",
            "repeated_rows",
            "files",
            "tickets",
            "late_rows",
            "last_landed_at",
        )
        .fillna(0)
    )
