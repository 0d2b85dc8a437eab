"""Update stored sales whose tickets were resent with different values, which a regular load would ignore."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, struct, xxhash64

from tillhouse.functions.keys import hash_key
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tillhouse.sales.tickets import SALE_KEY, drop_missing_amounts, with_color
from tillhouse.schemas import FILE_ORDER
from tillhouse.storage import materialize
from tillhouse.warehouse.facts import SalesBatch, with_uid_hash
from tillhouse.warehouse.slices import get_slice_count
from tillhouse.warehouse.store import Warehouse

_TICKET_JOIN_KEYS = [*SALE_KEY, "product", "uid_hash"]
_VALUES_EXPR = "struct(sales, quantity, currency)"
_SUPERSEDES_CONDITION = """
    sent.landed_at > coalesce(resent.landed_at, landed_at)
    OR sent.landed_at = resent.landed_at AND (sent.source_file, sent.row_num) < (resent.source_file, resent.row_num)"""


def _find_resend_candidates(
    incoming_df: DataFrame, stored_df: DataFrame, tasks: int
) -> DataFrame:
    """Return the (``source_file``, ``sale_date``) pairs that may contain a resend, by joining on a ticket hash.

    Hash collisions only add false positives, since the rows are compared in full afterwards.
    """
    sale_hash = xxhash64(*SALE_KEY, "uid_hash").alias("sale")
    incoming_hashes = incoming_df.select(
        sale_hash, "landed_at", "source_file", "sale_date"
    ).repartition(tasks, "sale")
    stored_hashes = stored_df.select(
        sale_hash, col("landed_at").alias("first_landed_at")
    ).repartition(tasks, "sale")
    candidates_df = incoming_hashes.join(stored_hashes, "sale").filter(
        "landed_at > first_landed_at"
    )
    return materialize(
        candidates_df.select("source_file", "sale_date").distinct(), "resending"
    )


def _merge_updates(
    stored_df: DataFrame, updates_df: DataFrame, update_count: int, dates_df: DataFrame
) -> DataFrame:
    """Merge ``updates_df`` into ``stored_df``. ``dates_df`` must cover every update; only those dates are shuffled."""
    keys_df = updates_df.select(*SALE_KEY)
    affected_df, unaffected_df = (
        stored_df.join(dates_df, "sale_date", how) for how in ("semi", "anti")
    )
    unchanged_df = affected_df.join(
        broadcast(keys_df) if update_count <= MAX_BROADCAST_ROWS else keys_df,
        list(SALE_KEY),
        "anti",
    )
    merged_df = unchanged_df.unionByName(updates_df).hint("rebalance", "sale_date")
    return unaffected_df.unionByName(merged_df).select(*stored_df.columns)


def apply_corrections(warehouse: Warehouse, tickets: DataFrame) -> int:
    """Update each stored sale's amount, quantity and currency from its latest resend, and return the number updated.

    A resend has a non-null amount, matches the sale's ticket number, date and full uid, and landed strictly later than
    the stored row. Ties on landing time go to the first resend in file order. Each sale records its original values
    and the last resend applied, so corrections are idempotent and order-independent. Only month partitions with an
    updated sale are rewritten, and no sales are inserted or deleted.
    """
    warehouse.finish_rewrites()
    incoming_df = with_uid_hash(
        with_color(drop_missing_amounts(tickets))
    ).withColumnRenamed("color", "product")
    batch = SalesBatch(tickets)
    stored_df = warehouse.stored("sales_fact", batch.months)
    candidates_df = _find_resend_candidates(
        incoming_df, stored_df, get_slice_count(batch.line_count + stored_df.count())
    )
    dates_df = broadcast_if_small(candidates_df.select("sale_date").distinct())
    incoming_df = incoming_df.join(
        broadcast_if_small(candidates_df), candidates_df.columns, "semi"
    )
    latest_df = keep_first(
        incoming_df, _TICKET_JOIN_KEYS, [desc("landed_at"), *FILE_ORDER]
    ).select(
        *_TICKET_JOIN_KEYS,
        struct("landed_at", *FILE_ORDER, "amount", "quantity", "currency").alias(
            "sent"
        ),
    )
    update_exprs = {
        "original": expr(f"coalesce(original, {_VALUES_EXPR})"),
        "resent": expr("struct(sent.landed_at, sent.source_file, sent.row_num)"),
        "sales": col("sent.amount"),
        "quantity": col("sent.quantity"),
        "currency": hash_key("sent.currency"),
    }
    superseded_df = (
        stored_df.join(dates_df, "sale_date", "semi")
        .join(latest_df, _TICKET_JOIN_KEYS)
        .filter(_SUPERSEDES_CONDITION)
    )
    updates_df = materialize(
        superseded_df.withColumns(update_exprs).select(*stored_df.columns),
        "corrections",
    )
    update_counts = dict(updates_df.groupBy("sale_month").count().collect())
    if update_counts:
        dfs_by_month = {
            month: _merge_updates(
                warehouse.stored("sales_fact", [month]),
                updates_df.filter(col("sale_month") == month),
                count,
                dates_df,
            )
            for month, count in update_counts.items()
        }
        warehouse.rewrite("sales_fact", dfs_by_month)
    return sum(update_counts.values())


def get_restated_sales(warehouse: Warehouse) -> DataFrame:
    """Return every stored sale with its ``original_sales`` and, if a value changed, the ``corrected_by`` file."""
    return warehouse.stored("sales_fact").selectExpr(
        *SALE_KEY,
        "product",
        "sales",
        "quantity",
        "currency",
        "coalesce(original.sales, sales) AS original_sales",
        f"if(original <=> {_VALUES_EXPR}, NULL, resent.source_file) AS corrected_by",
    )
