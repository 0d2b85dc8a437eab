"""Build the rows of the eight catalog dimension tables from a batch of catalog records."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exists

from tillhouse.catalog.identity import (
    explode_channels,
    deduplicate_colors,
    deduplicate_products,
    with_ids,
)
from tillhouse.functions import ColumnOrName
from tillhouse.functions.keys import hash_key, pack_id, unpack_id
from tillhouse.functions.lists import parse_list_literal
from tillhouse.functions.text import delete_quotes, sanitize_text
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.key_filter import KeyBloomFilter, should_prefilter
from tillhouse.schemas import FILE_ORDER
from tillhouse.warehouse.overview import BatchSummary, summarize_batch
from tillhouse.warehouse.staging import stage_catalog
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import ACRONYM_LENGTH, NAME_LENGTH
from tillhouse.warehouse.validation import (
    Check,
    malformed_channel_check,
    missing,
    too_long,
)


@dataclass(frozen=True, eq=False)
class CatalogBatch:
    """A batch of catalog rows and its load options. Each table is built by the method of the same name.

    Attributes:
        order: sort order for deduplication; the first row per key is kept.
        keep_quotes: store text unchanged, instead of removing quotes and replacing nulls with empty strings.
            Keys are hashed from the raw text either way.
    """

    rows: DataFrame
    order: Sequence[str] = FILE_ORDER
    keep_quotes: bool = False

    tables = (
        "currency_dim",
        "product_type_dim",
        "channel_dim",
        "label_dim",
        "category_dim",
        "product_dim",
        "product_channel_dim",
        "color_dim",
    )

    @cached_property
    def overview(self) -> BatchSummary:
        """The batch summary used by the five small dimensions and the validation checks."""
        return summarize_batch(
            self.rows,
            ["currency", "product_type", "channel", "label", "category"],
            self.order,
        )

    @cached_property
    def _is_large(self) -> bool:
        return should_prefilter(self.overview.rows.agg(F.sum("lines")).first()[0] or 0)

    def _sifted_for(self, table: str) -> "CatalogBatch":
        """Prefilter a large batch with a Bloom filter, dropping most duplicate product or colour rows.

        Every snapshot repeats the catalog's wide rows, so the first row per key is found from packed IDs and positions.
        """
        key = {"product_dim": "product", "color_dim": "color"}.get(table)
        if key is None or not self._is_large:
            return self
        ids_df = with_ids(self.rows).select(
            pack_id(key, uuids=1).alias(key), *self.order
        )
        position_filter = KeyBloomFilter(
            keep_first(ids_df, [key], self.order).select(*self.order)
        )
        return replace(self, rows=position_filter.matching(self.rows))

    def new_rows(self, table: str, warehouse: Warehouse) -> DataFrame:
        return warehouse.absent(table, getattr(self._sifted_for(table), table)())

    def _name(self, text: ColumnOrName) -> Column:
        return concat(text) if self.keep_quotes else delete_quotes(text)

    def _text(self, column: str, name: str | None = None) -> Column:
        return (col(column) if self.keep_quotes else sanitize_text(column)).alias(
            name or column
        )

    def _named_values(self, values_df: DataFrame, name: str, length: int) -> DataFrame:
        (column,) = values_df.columns
        dim_df = values_df.distinct().select(
            hash_key(column).alias("id"), self._name(column).alias(name)
        )
        return dim_df.filter(F.length(name) <= length)

    def currency_dim(self) -> DataFrame:
        """Build the currency dimension from the catalog. Currencies that appear only in sales are excluded."""
        return self._named_values(
            self.overview.rows.select("currency"), "acronym", ACRONYM_LENGTH
        )

    def product_type_dim(self) -> DataFrame:
        return self._named_values(
            self.overview.rows.select("product_type"), "name", NAME_LENGTH
        )

    def channel_dim(self) -> DataFrame:
        return self._named_values(
            explode_channels(self.overview.rows), "name", NAME_LENGTH
        )

    def label_dim(self) -> DataFrame:
        """Build the label dimension from product labels. Colour-level labels are not loaded."""
        return self._named_values(
            self.overview.rows.select("label"), "name", NAME_LENGTH
        )

    def category_dim(self) -> DataFrame:
        """Build the category dimension. A search term under two product types produces two categories."""
        derived_columns = {
            "key_text": concat("category", "product_type"),
            "name": self._name("category"),
        }
        candidates_df = self.overview.rows.withColumns(derived_columns).filter(
            F.length("name") <= NAME_LENGTH
        )
        staged_df = stage_catalog(
            keep_first(candidates_df, ["key_text"], self.order),
            ["category_id", "product_type_id"],
        )
        return staged_df.selectExpr(
            "category_id AS id", "name", "product_type_id AS product_type"
        )

    def product_dim(self) -> DataFrame:
        """Build the product dimension from each product's first row. Nulls are not filled from later rows."""
        return stage_catalog(
            deduplicate_products(self.rows, self.order), ["label_id", "category_id"]
        ).select(
            col("product").alias("id"),
            self._text("title"),
            self._text("subtitle"),
            self._text("short_description"),
            col("sale").alias("discount"),
            "rating",
            "customizable",
            "extended_sizing",
            "gift_card",
            "jersey",
            "nba",
            "nfl",
            "sustainable",
            self._text("prod_url", "url"),
            col("label_id").alias("label"),
            col("category_id").alias("category"),
            "source_file",
        )

    def product_channel_dim(self) -> DataFrame:
        """Build the product-channel pairs from all rows, including channels that a product no longer lists."""
        df, product_id = self.rows, col("cloud_prod_id")
        if self._is_large:
            df = df.withColumn("cloud_prod_id", pack_id("cloud_prod_id", uuids=1))
            product_id = unpack_id("cloud_prod_id", uuids=1)
        pairs_df = explode_channels(df, "cloud_prod_id")
        return pairs_df.select(
            hash_key("channel").alias("channel"), product_id.alias("product")
        )

    def color_dim(self) -> DataFrame:
        """Build the colour dimension. A colour's parent and marketing flags come from the first product listing it."""
        return stage_catalog(
            deduplicate_colors(self.rows, self.order), ["is_main", "currency_id"]
        ).select(
            col("color").alias("id"),
            col("product_id").alias("offline_id"),
            "short_id",
            "is_main",
            self._text("color_description", "description"),
            "color_num",
            F.round("color_full_price").cast("bigint").alias("full_price"),
            col("color_current_price").alias("current_price"),
            col("color_in_stock").alias("in_stock"),
            "coming_soon",
            "best_seller",
            col("is_excluded").alias("excluded"),
            "launch",
            "member_exclusive",
            self._text("prebuild_id", "pre_build_id"),
            col("color_new").alias("is_new"),
            self._text("color_image_url", "image_url"),
            "product",
            col("currency_id").alias("currency"),
            "source_file",
        )

    def _long_channel_name(self) -> Check:
        has_long_name = exists(
            parse_list_literal("channel"),
            lambda name: F.length(self._name(name)) > NAME_LENGTH,
        )
        return Check(
            "channel", "too_long", (F.length("channel") > NAME_LENGTH) & has_long_name
        )

    def checks(self, table: str) -> list[Check]:
        """Return the validation checks that reject a row, or one of its channels, from ``table``."""
        match table:
            case "currency_dim" | "product_type_dim" | "label_dim" | "category_dim":
                column = table.removesuffix("_dim")
                return [missing(column), too_long(column, self._name(column))]
            case "channel_dim":
                return [malformed_channel_check(), self._long_channel_name()]
            case "product_channel_dim":
                return [malformed_channel_check()]
        return []
