"""Schemas of the raw inputs and the sort keys that determine row precedence."""

from collections.abc import Mapping
from typing import NamedTuple

KEY_TYPE = "decimal(38,0)"
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Batch loads order files by name; streaming loads order them by arrival.
FILE_ORDER = ("source_file", "row_num")
SALES_ARRIVAL_ORDER = ("landed_at", *FILE_ORDER)
CATALOG_ARRIVAL_ORDER = ("snapshot_at", *FILE_ORDER)


class Field(NamedTuple):
    """A CSV column definition: table column name, data type, CSV header and source field in the feed."""

    name: str
    type: str
    header: str
    feed_field: str | None = None


# The 44 columns of a catalog snapshot, in file order.
CATALOG_FIELDS = (
    Field("uid", "string", "UID"),
    Field("cloud_prod_id", "string", "cloudProdID", "item.cloudProductId"),
    Field("product_id", "string", "productID", "item.id"),
    Field("short_id", "string", "shortID"),
    Field("color_num", "int", "colorNum"),
    Field("title", "string", "title", "item.title"),
    Field("subtitle", "string", "subtitle", "item.subtitle"),
    Field("category", "string", "category"),
    Field("product_type", "string", "type", "item.productType"),
    Field("currency", "string", "currency", "item.price.currency"),
    Field("full_price", MONEY_TYPE, "fullPrice", "item.price.fullPrice"),
    Field("current_price", MONEY_TYPE, "currentPrice", "item.price.currentPrice"),
    Field("sale", "boolean", "sale", "item.price.discounted"),
    Field("top_color", "string", "TopColor", "item.colorDescription"),
    Field("channel", "string", "channel", "item.salesChannel"),
    Field("short_description", "string", "short_description"),
    Field("rating", MONEY_TYPE, "rating"),
    Field("customizable", "boolean", "customizable", "item.customizable"),
    Field("extended_sizing", "boolean", "ExtendedSizing", "item.hasExtendedSizing"),
    Field("in_stock", "boolean", "inStock", "item.inStock"),
    Field("coming_soon", "boolean", "ComingSoon", "item.isComingSoon"),
    Field("best_seller", "boolean", "BestSeller", "item.isBestSeller"),
    Field("is_excluded", "boolean", "Excluded", "item.isExcluded"),
    Field("gift_card", "boolean", "GiftCard", "item.isGiftCard"),
    Field("jersey", "boolean", "Jersey", "item.isJersey"),
    Field("launch", "boolean", "Launch", "item.isLaunch"),
    Field("member_exclusive", "boolean", "MemberExclusive", "item.isMemberExclusive"),
    Field("nba", "boolean", "NBA", "item.isNBA"),
    Field("nfl", "boolean", "NFL", "item.isNFL"),
    Field("sustainable", "boolean", "Sustainable", "item.isSustainable"),
    Field("label", "string", "label", "item.label"),
    Field("prebuild_id", "string", "prebuildId", "item.prebuildId"),
    Field("prod_url", "string", "prod_url"),
    Field("color_id", "string", "color-ID", "colorway.cloudProductId"),
    Field(
        "color_description", "string", "color-Description", "colorway.colorDescription"
    ),
    Field(
        "color_full_price", MONEY_TYPE, "color-FullPrice", "colorway.price.fullPrice"
    ),
    Field(
        "color_current_price",
        MONEY_TYPE,
        "color-CurrentPrice",
        "colorway.price.currentPrice",
    ),
    Field("color_discount", "boolean", "color-Discount", "colorway.price.discounted"),
    Field("color_best_seller", "boolean", "color-BestSeller", "colorway.isBestSeller"),
    Field("color_in_stock", "boolean", "color-InStock", "colorway.inStock"),
    Field(
        "color_member_exclusive",
        "boolean",
        "color-MemberExclusive",
        "colorway.isMemberExclusive",
    ),
    Field("color_new", "boolean", "color-New", "colorway.isNew"),
    Field("color_label", "string", "color-Label", "colorway.label"),
    Field(
        "color_image_url", "string", "color-Image-url", "colorway.images.portraitURL"
    ),
)
CATALOG_COLUMNS = tuple(field.name for field in CATALOG_FIELDS)

# The six columns of a daily sales file, in file order.
SALES_FIELDS = (
    Field("ticket_id", "bigint", "ticket_id"),
    Field("uid", "string", "UID"),
    Field("currency", "string", "currency"),
    Field("amount", MONEY_TYPE, "sales"),
    Field("quantity", "int", "quantity"),
    Field("sale_date", "string", "date"),
)

_LINEAGE_COLUMNS = {"source_file": "string", "row_num": "bigint"}

INPUT_TABLES = {
    "catalog_rows": {
        **{f.name: f.type for f in CATALOG_FIELDS},
        **_LINEAGE_COLUMNS,
        "snapshot_at": "timestamp_ntz",
    },
    "ticket_rows": {
        **{f.name: f.type for f in SALES_FIELDS},
        **_LINEAGE_COLUMNS,
        "landed_at": "timestamp_ntz",
    },
    "feed_pages": {
        "crawl_id": "bigint",
        "category": "string",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "product_pages": {"url": "string", "fetched_at": "timestamp_ntz", "html": "string"},
    "landed_files": {
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "position_files": {"file_path": "string", "body": "string"},
    "search_terms": {"category": "string", "priority": "int"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
