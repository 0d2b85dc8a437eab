"""Named queries for data quality audits of raw sales."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.common import read_tickets_and_catalog
from tillhouse.sales import audits
from tillhouse.sources.tables import read_tickets


def ticket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales dropped from the fact table because another colourway has the same ticket number and date."""
    return audits.ticket_collisions(read_tickets(spark, data_dir))


def renumber_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new ticket IDs so that no sale is dropped by a key collision."""
    return audits.renumber_tickets(read_tickets(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold colours with no catalog match, which form the null group in reports."""
    return audits.orphan_sales(*read_tickets_and_catalog(spark, data_dir))


def misattributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales attributed to a different product because the products share a colour."""
    return audits.misattributed_sales(*read_tickets_and_catalog(spark, data_dir))


def ticket_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that do not match the catalog price as of the sale date."""
    return audits.ticket_price_audit(*read_tickets_and_catalog(spark, data_dir))


def sales_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit daily sales deliveries for missing days, replays and late-arriving rows."""
    return audits.delivery_audit(read_tickets(spark, data_dir))
