"""The lake's processed zone: the staged form of every input file, as CSV under a path that mirrors its source.

``data/sales/2023/08/21/a.csv`` is published in the folder ``processed/sales/2023/08/21/<stage>/a.csv``. Part file
names identify the output they contain. Paths are escaped reversibly, and a ``~`` marks a file from outside ``data/``.
Staged rows are long and repetitive, so the part files of a large batch are written as ``.csv.gz``.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    regexp_replace,
    rtrim,
    when,
)

from tillhouse import storage
from tillhouse.catalog.identity import explode_channels
from tillhouse.functions import ColumnOrName
from tillhouse.functions.keys import hash_key
from tillhouse.functions.paths import escape_path, unescape_path
from tillhouse.operators.dedup import count_lines, drop_redelivered
from tillhouse.operators.joins import cache_or_materialize
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.schemas import INPUT_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import format_booleans
from tillhouse.sources.csv_reader import relative_path
from tillhouse.sources.sinks import read_csv, write_named_csv
from tillhouse.warehouse.facts import SalesBatch
from tillhouse.warehouse.staging import (
    STAGED_CATALOG_COLUMNS,
    STAGED_SALES_COLUMNS,
    stage_catalog,
)

MOST_PLAIN_LINES = 50_000

_LINES_PER_RUN = 200_000
_RAW_FOLDER = "data/"


class OutputSpec(NamedTuple):
    """A published output: its ``stage``, the ``label`` in its part file names, its schema and its sort ``order``."""

    stage: str
    label: str
    columns: Mapping[str, str]
    order: Sequence[str] = ("row_num",)


def _string_schema(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


SALES = OutputSpec(
    "additional_properties",
    "sales",
    INPUT_TABLES["ticket_rows"] | _string_schema(*STAGED_SALES_COLUMNS),
)
CATALOG = OutputSpec(
    "additional_properties",
    "catalog",
    INPUT_TABLES["catalog_rows"] | _string_schema(*STAGED_CATALOG_COLUMNS),
)
CHANNELS = OutputSpec("channel", "channel", _string_schema("id", "name"), ("name",))
PRODUCT_CHANNELS = OutputSpec(
    "product_channel",
    "product_channel",
    _string_schema("channel", "product"),
    ("product", "channel"),
)


def processed_zone_path(lake_dir: str) -> str:
    return f"{lake_dir}/processed"


def mirrored_path(source_file: ColumnOrName, stage: str) -> Column:
    """Return the unescaped output path for a source file and stage, relative to the processed zone."""
    return regexp_replace(
        source_file, f"(?s)\\A(?:{_RAW_FOLDER})?(.*/|)", f"$1{stage}/"
    )


def _repartition_by_file(
    rows: DataFrame, *extra_keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by source file and ``extra_keys`` into ``tasks`` partitions.

    Without ``tasks``, use a rebalance hint, which coalesces small partitions and splits oversized ones.
    """
    partition_keys = ("source_file", *extra_keys)
    return (
        rows.repartition(tasks, *partition_keys)
        if tasks
        else rows.hint("rebalance", *partition_keys)
    )


def _lines_by_file(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition by source file, splitting large files into row ranges that can be written in parallel."""
    chunked_df = df.withColumn("run", expr(f"row_num DIV {_LINES_PER_RUN}"))
    return _repartition_by_file(chunked_df, "run", tasks=tasks)


def _count_lines(files: DataFrame) -> int:
    return files.agg(F.sum("distinct_rows")).first()[0] or 0


def _publish(
    rows: DataFrame,
    files: DataFrame,
    output: OutputSpec,
    zone_path: str,
    compress: bool,
) -> None:
    external_suffix = when(col("source_file").startswith(_RAW_FOLDER), "").otherwise(
        "~"
    )
    destinations = files.select(
        md5("source_file").alias("owner"),
        concat(
            escape_path(mirrored_path("source_file", output.stage)), external_suffix
        ).alias("folder"),
        lit(f".{output.label}").alias("ending"),
    )
    # Sort last, because Spark eliminates a sort that precedes a join.
    sorted_df = rows.withColumn("owner", md5("source_file")).sortWithinPartitions(
        "owner", *output.order
    )
    records = format_booleans(sorted_df.select(*output.columns, "owner"))
    write_named_csv(
        records, destinations, zone_path, keep_empty_text=True, compress=compress
    )


def _publish_sales(batch: SalesBatch, zone_path: str, compress: bool | None) -> None:
    line_counts = cache_or_materialize(count_lines(batch.rows))
    row_count = _count_lines(line_counts)
    compress = row_count > MOST_PLAIN_LINES if compress is None else compress
    uid_packer = PackedIds("uid", uuids=2, row_count=row_count)
    packed_df = uid_packer.pack(drop_redelivered(batch.rows, line_counts=line_counts))
    staged_df = batch.stage(
        uid_packer.unpack(
            _lines_by_file(packed_df, uid_packer.tasks(packed_df.sparkSession))
        )
    )
    _publish(staged_df, line_counts, SALES, zone_path, compress)


def _publish_catalog(catalog: DataFrame, zone_path: str, compress: bool | None) -> None:
    line_counts = cache_or_materialize(count_lines(catalog))
    channel_key = hash_key("channel")
    compress = (
        _count_lines(line_counts) > MOST_PLAIN_LINES if compress is None else compress
    )
    product_channels = storage.materialize(
        explode_channels(catalog, "source_file", "cloud_prod_id"), "channels"
    )
    channels = _repartition_by_file(product_channels.drop("cloud_prod_id").distinct())
    product_channels = _repartition_by_file(product_channels)
    stages = (
        (
            CATALOG,
            stage_catalog(
                _lines_by_file(drop_redelivered(catalog, line_counts=line_counts))
            ),
        ),
        (CHANNELS, channels.withColumns({"id": channel_key, "name": col("channel")})),
        (
            PRODUCT_CHANNELS,
            product_channels.withColumns(
                {"channel": channel_key, "product": col("cloud_prod_id")}
            ),
        ),
    )
    jobs = {
        output.label: partial(_publish, df, line_counts, output, zone_path, compress)
        for output, df in stages
    }
    run_concurrently(catalog.sparkSession, jobs)


def publish_processed(
    catalog: DataFrame,
    sales: DataFrame | SalesBatch,
    lake_dir: str,
    compress: bool | None = None,
) -> None:
    """Publish the staged outputs of each source file, overwriting previous output for those files only.

    A load passes its own ``SalesBatch`` as ``sales`` to reuse the results it has already computed.
    If ``compress`` is ``None``, catalog and sales are each gzipped when they exceed ``MOST_PLAIN_LINES`` rows.
    """
    batch = sales if isinstance(sales, SalesBatch) else SalesBatch(sales)
    zone_path = processed_zone_path(lake_dir)
    jobs = {
        "sales": partial(_publish_sales, batch, zone_path, compress),
        "catalog": partial(_publish_catalog, catalog, zone_path, compress),
    }
    run_concurrently(catalog.sparkSession, jobs)


def read_processed(
    spark: SparkSession, zone_path: str, output: OutputSpec
) -> DataFrame:
    """Read one output for all published files, with ``source_file``. Nulls and empty strings remain distinct."""
    storage.require_path(spark, zone_path, "processed zone")
    df = read_csv(
        spark,
        zone_path,
        output.columns,
        names=f"part-*.{output.label}.{{csv,csv.gz}}",
        keep_empty_text=True,
    )
    if "source_file" in output.columns:
        return df
    folder = regexp_replace(
        relative_path(spark, "_metadata.file_path", zone_path), r"/[^/]*\z", ""
    )
    subpath = regexp_replace(
        unescape_path(rtrim(folder, lit("~"))), rf"{output.stage}/(?=[^/]*\z)", ""
    )
    return df.withColumn(
        "source_file",
        concat(when(folder.endswith("~"), "").otherwise(_RAW_FOLDER), subpath),
    )


def count_processed_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the ``row_count`` per ``source_file`` and ``stage``, read from the published files."""

    def count_rows(output: OutputSpec) -> DataFrame:
        df = read_processed(spark, processed_zone_path(lake_dir), output)
        return df.groupBy("source_file", lit(output.stage).alias("stage")).count()

    catalog_counts = count_rows(CATALOG).selectExpr(
        "source_file",
        f"stack(3, stage, count, '{CHANNELS.stage}', 0L, '{PRODUCT_CHANNELS.stage}', 0L)",
    )
    counts = (
        count_rows(SALES)
        .union(catalog_counts)
        .union(count_rows(CHANNELS))
        .union(count_rows(PRODUCT_CHANNELS))
    )
    return counts.groupBy("source_file", "stage").agg(F.sum("count").alias("row_count"))
