"""Emit price change events from a stream of catalog snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, isnull, lag, lead, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog.identity import deduplicate_colors_per_snapshot
from tillhouse.schemas import FILE_ORDER, MONEY_TYPE, MONEY_TOTAL_TYPE, to_ddl
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import CATALOG_CSV
from tillhouse.sources.inputs import ParsedInput
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.inbox import Inbox

_EVENT_SCHEMA = {
    "color": "string",
    "snapshot_at": "timestamp_ntz",
    "previous_at": "timestamp_ntz",
    "old_price": MONEY_TYPE,
    "new_price": MONEY_TYPE,
    "price_change": MONEY_TOTAL_TYPE,
}


def _build_price_history(prices_df: DataFrame) -> DataFrame:
    """Return each color's stored price and any newer prices, each with its previous price and an ``is_last`` flag.

    Rows no newer than the stored price are dropped as replays or the remainder of a snapshot split across batches.
    """
    color_window = Window.partitionBy("color")
    ordered_window = color_window.orderBy("snapshot_at")
    return (
        prices_df.withColumn(
            "known_at", expr("max(if(known, snapshot_at, NULL))").over(color_window)
        )
        .filter("known OR known_at IS NULL OR snapshot_at > known_at")
        .select(
            "color",
            "snapshot_at",
            lag("snapshot_at").over(ordered_window).alias("previous_at"),
            lag("price").over(ordered_window).alias("old_price"),
            col("price").alias("new_price"),
            isnull(lead("snapshot_at").over(ordered_window)).alias("is_last"),
        )
    )


def start_price_changes(source: Inbox, output_dir: str) -> StreamingQuery:
    """Start a query that adds an event to ``output_dir/events`` whenever a snapshot changes a color's price.

    Snapshots are expected in time order because events are never retracted. A price older than its color's latest
    price goes to ``output_dir/quarantine/late_prices``, unless its snapshot has already been seen. The state consists
    of the latest price per color and the snapshot timestamps seen so far.
    """
    last_prices = VersionedTable(source.spark, f"{output_dir}/last_prices")
    seen_snapshots = VersionedTable(source.spark, f"{output_dir}/snapshot_times")

    def quarantine_late_prices(prices_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            state_df = last_prices.read(batch_id - 1).selectExpr(
                "color", "snapshot_at AS known_at"
            )
            unseen_df = prices_df.join(
                seen_snapshots.read(batch_id - 1), "snapshot_at", "left_anti"
            )
            late_df = unseen_df.join(state_df, "color").filter("snapshot_at < known_at")
            if not late_df.isEmpty():
                add_to_quarantine(
                    late_df.withColumn("reason", lit("a later price is known")),
                    output_dir,
                    "late_prices",
                )

    def process_batch(batch: ParsedInput, batch_id: int) -> None:
        priced_df = batch.set_aside(output_dir).filter(
            "color_current_price IS NOT NULL"
        )
        prices_df = deduplicate_colors_per_snapshot(priced_df).selectExpr(
            "color", "snapshot_at", *FILE_ORDER, "color_current_price AS price"
        )
        timestamps_df = seen_snapshots.with_previous(
            priced_df.select("snapshot_at"), batch_id
        ).distinct()
        incoming_df = prices_df.selectExpr(
            "color", "snapshot_at", "price", "false AS known"
        )
        history_df = _build_price_history(
            last_prices.with_previous(incoming_df, batch_id)
        )
        events_df = (
            history_df.filter("new_price != old_price")
            .withColumn(
                "price_change", expr("new_price - old_price").cast(MONEY_TOTAL_TYPE)
            )
            .select(*_EVENT_SCHEMA)
        )
        latest_df = history_df.filter("is_last").selectExpr(
            "color", "snapshot_at", "new_price AS price", "true AS known"
        )
        run_concurrently(
            source.spark,
            {
                "events": lambda: events_df.write.parquet(
                    f"{output_dir}/events/batch={batch_id}", mode="overwrite"
                ),
                "state": lambda: last_prices.write(latest_df, batch_id),
                "times": lambda: seen_snapshots.write(timestamps_df, batch_id),
                "late": lambda: quarantine_late_prices(prices_df, batch_id),
            },
        )

    return source.start(CATALOG_CSV, f"{output_dir}/checkpoint", process_batch)


def read_price_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all price change events written so far."""
    return (
        spark.read.schema(to_ddl(_EVENT_SCHEMA))
        .parquet(f"{output_dir}/events")
        .select(*_EVENT_SCHEMA)
    )
