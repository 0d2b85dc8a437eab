"""Streaming warehouse loads. Unlike batch loads, these keep the first row to arrive for each key."""

from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import CATALOG_ARRIVAL_ORDER, SALES_ARRIVAL_ORDER
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.sources.inputs import ParsedInput
from tillhouse.streaming.inbox import Inbox
from tillhouse.warehouse.dimensions import CatalogBatch
from tillhouse.warehouse.facts import SalesBatch
from tillhouse.warehouse.load import load_batches
from tillhouse.warehouse.store import Warehouse


def start_sales_load(
    source: Inbox, warehouse: Warehouse, checkpoint_dir: str
) -> StreamingQuery:
    """Start a query that inserts new dates and sales from incoming files and quarantines rows without an amount."""

    def process_batch(batch: ParsedInput, _batch_id: int) -> None:
        load_batches(
            warehouse, SalesBatch(batch.rows, SALES_ARRIVAL_ORDER), inputs=[batch]
        )

    return source.start(SALES_CSV, checkpoint_dir, process_batch)


def start_catalog_load(
    source: Inbox, warehouse: Warehouse, checkpoint_dir: str
) -> StreamingQuery:
    """Start a query that inserts new rows from incoming snapshots into the eight catalog tables."""

    def process_batch(batch: ParsedInput, _batch_id: int) -> None:
        load_batches(
            warehouse, CatalogBatch(batch.rows, CATALOG_ARRIVAL_ORDER), inputs=[batch]
        )

    return source.start(CATALOG_CSV, checkpoint_dir, process_batch)
