"""Audit the primary and foreign key constraints that the warehouse declares but does not enforce."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tillhouse.operators.dedup import count_keys
from tillhouse.operators.joins import null_safe_left_join
from tillhouse.schemas import KEY_TYPE
from tillhouse.warehouse.slices import get_slice_count
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import TABLES, Table

# Every key is a hash, a string or one of each. A common key schema lets all tables be checked in one pass.
_KEY_PART_COLUMNS = ["hash_part", "text_part"]


def _extract_keys(
    df: DataFrame, table: Table, key_columns: Sequence[str], subject: str, parent: str
) -> DataFrame:
    """Project ``key_columns`` to the common key schema, tagged with the check's subject and the referenced table."""
    column_by_type = {table.columns[column]: column for column in key_columns}
    return df.selectExpr(
        f"'{subject}' AS subject",
        f"'{parent}' AS parent",
        f"CAST({column_by_type.get(KEY_TYPE, 'NULL')} AS {KEY_TYPE}) AS hash_part",
        f"string({column_by_type.get('string', 'NULL')}) AS text_part",
        f"{' OR '.join(f'{column} IS NULL' for column in key_columns)} AS is_null",
    )


def _count_keys(key_dfs: Iterable[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("subject", "parent", *_KEY_PART_COLUMNS, "is_null")
        .count()
    )


def audit_integrity(warehouse: Warehouse) -> DataFrame:
    """Count duplicate keys per table and orphaned rows per foreign key, without modifying the warehouse."""
    table_dfs = {name: warehouse.read(name) for name in TABLES}
    foreign_keys = {
        f"{name}.{column}": _extract_keys(
            table_dfs[name], table, [column], f"{name}.{column}", parent
        )
        for name, table in TABLES.items()
        for column, parent in table.parents.items()
    }
    primary_keys = {
        name: _extract_keys(table_dfs[name], table, table.key, name, name)
        for name, table in TABLES.items()
    }
    parents = {parent for table in TABLES.values() for parent in table.parents.values()}
    parent_keys_df = _count_keys(
        primary_keys[name] for name in TABLES if name in parents
    ).selectExpr("parent", *_KEY_PART_COLUMNS, "true AS known")

    # The fact table holds nearly all the keys, so shuffle only its ID column.
    fact_ids_df = table_dfs["sales_fact"].select("id")
    fact_counts_df = count_keys(fact_ids_df, get_slice_count(fact_ids_df.count()))
    fact_counts_df = fact_counts_df.selectExpr(
        "'sales_fact' AS subject", "id IS NULL AS is_null", "count"
    )
    dim_counts_df = _count_keys(
        primary_keys[name] for name in TABLES if name != "sales_fact"
    ).select(*fact_counts_df.columns)
    duplicates_df = fact_counts_df.union(dim_counts_df).withColumn(
        "bad", expr("count - int(NOT is_null)")
    )
    orphans_df = null_safe_left_join(
        _count_keys(foreign_keys.values()),
        parent_keys_df,
        ["parent", *_KEY_PART_COLUMNS],
    ).selectExpr("subject", "is_null", "count", "if(is_null OR known, 0, count) AS bad")
    zero_counts_df = (
        warehouse.spark.range(1)
        .select(explode(lit([*primary_keys, *foreign_keys])).alias("subject"))
        .selectExpr("subject", "false AS is_null", "0L AS count", "0L AS bad")
    )
    return (
        reduce(DataFrame.union, [duplicates_df, orphans_df, zero_counts_df])
        .groupBy(
            expr("if(contains(subject, '.'), 'orphan', 'duplicate_key')").alias(
                "check_type"
            ),
            "subject",
        )
        .agg(
            F.sum("count").alias("rows_checked"),
            expr("sum(if(is_null, count, 0))").alias("null_rows"),
            F.sum("bad").alias("violations"),
        )
    )
