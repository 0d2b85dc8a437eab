"""Maintain each color's latest price, stock and product. Unlike the insert-only warehouse, this table is upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tillhouse.catalog.identity import with_ids
from tillhouse.schemas import FILE_ORDER
from tillhouse.sources.versioned import VersionedTable

_STATE_COLUMNS = ("product", "color_current_price", "color_in_stock", "color_label")


def upsert_colors(snapshots: DataFrame, location: str) -> None:
    """Upsert catalog rows into the table at ``location``.

    New colors are inserted, and existing ones are updated only by a later snapshot. Stored rows retain their
    source file and row number, so the merge is idempotent and independent of the order snapshots are applied in.
    """
    table = VersionedTable(snapshots.sparkSession, location)
    version = table.next_version()
    incoming = with_ids(snapshots).selectExpr(
        "color",
        "snapshot_at AS first_seen",
        "snapshot_at AS last_seen",
        *FILE_ORDER,
        *_STATE_COLUMNS
    )
    age = expr("TIMESTAMP_NTZ '1970-01-01' - last_seen").alias("age")
    merged = (
        table.with_previous(incoming, version)
        .groupBy("color")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.min(struct(age, "last_seen", *FILE_ORDER, *_STATE_COLUMNS)).alias(
                "latest"
            ),
        )
        .selectExpr("color", "first_seen", "latest.* EXCEPT (age)")
    )
    table.write(merged, version)


def read_latest_colors(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored colors, flagging those in the latest merged snapshot as ``still_listed``."""
    colors = VersionedTable(spark, location).read()
    still_listed = col("last_seen") == colors.agg(F.max("last_seen")).scalar()
    return colors.select(
        "color",
        *_STATE_COLUMNS,
        "first_seen",
        "last_seen",
        still_listed.alias("still_listed")
    )
