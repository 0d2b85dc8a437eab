"""Idempotent CSV writers: a rerun overwrites only its own output.

Existing output is only ever overwritten. If a rerun has no rows for a file, the file is truncated to its header.
"""

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, count

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.schemas import to_ddl
from tillhouse.sources.csv_format import (
    DIALECT,
    CsvLayout,
    normalize_missing,
    format_booleans,
)

_CSV_OPTIONS = {
    **DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Fields may contain line breaks, so files are not splittable. Cap each at a size that one task can read.
_MAX_RECORDS_PER_FILE = 2_000_000
_MAX_CONCURRENT_FILE_OPERATIONS = 8

# Higher compression levels are much slower and save only a few percent.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def write_csv(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    keep_empty_text: bool = False,
    compress: bool = False,
) -> None:
    """Write ``df`` as CSV with a header, partitioned by ``partition_cols``. Partitions with no new rows are kept.

    With ``keep_empty_text``, empty strings are quoted to distinguish them from nulls. With ``compress``, the files
    are written as ``.csv.gz``.
    """
    (
        df.write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
            emptyValue='""' if keep_empty_text else "",
        )
        .options(**(_GZIP_OPTIONS if compress else {}))
        .option(
            "partitionOverwriteMode",
            "dynamic" if storage.exists(df.sparkSession, path) else "static",
        )
        .partitionBy(*partition_cols)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    partition_cols: Sequence[str] = (),
    names: str | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV output with ``partition_cols`` as strings, or recursively read files matching the ``names`` glob.

    A malformed record raises an error.
    """
    reader = spark.read.schema(
        to_ddl({**schema, **dict.fromkeys(partition_cols, "string")})
    )
    if names:
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=names)
    if keep_empty_text:
        # The parser replaces unquoted empty fields with this sentinel, then converts the sentinel to null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)


def build_csv_header(df: DataFrame, partition_cols: Sequence[str]) -> str:
    return ",".join(df.drop(*partition_cols).columns) + "\n"


def _parallel_for_each(items: Iterable, func: Callable) -> None:
    """Run a file operation on each item in a thread pool. These operations start no Spark jobs and move no rows."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILE_OPERATIONS) as pool:
        for batch in batched(items, 10_000):
            list(pool.map(func, batch))


def _list_part_files(spark: SparkSession, directory: str) -> list[str]:
    """List the CSV part files in a directory, sorted by task number and then by file number within the task."""
    names = [
        name
        for name in storage.list_dir(spark, directory)
        if re.fullmatch(r"part-\d+.*\.csv(\.gz)?", name)
    ]
    return sorted(
        names, key=lambda name: [int(number) for number in re.findall(r"\d+", name)]
    )


def _part_file_name(index: int, suffix: str) -> str:
    return f"part-{index:06}{suffix}.csv"


def replace_partitions(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    partition_values: Iterable[str],
) -> None:
    """Overwrite all output for ``partition_values``, which are plain values of the first partition column.

    Dynamic partition overwrite alone would leave stale rows in partitions with no new data, such as a category removed
    from a snapshot. Spark generates new file names for every job, so any old file that survives the write is stale.
    """
    spark = df.sparkSession
    header = build_csv_header(df, partition_cols)
    old_paths = (
        [f"{root}/{partition_cols[0]}={value}" for value in partition_values]
        if storage.exists(spark, root)
        else []
    )
    for _ in partition_cols:
        old_paths = [
            f"{directory}/{name}"
            for directory in old_paths
            for name in storage.list_dir(spark, directory)
        ]
    write_csv(df, root, partition_cols)
    stale_paths = (
        path
        for path in old_paths
        if path.endswith(".csv") and storage.exists(spark, path)
    )
    _parallel_for_each(
        stale_paths, lambda path: storage.write_text(spark, path, header)
    )


def rename_part_files(
    spark: SparkSession, suffix_by_dir: Mapping[str, str], header: str
) -> None:
    """Rename each directory's part files to ``part-<index><suffix>.csv``. If it has none, write a header-only file."""

    def rename_in_dir(directory: str) -> None:
        part_files = _list_part_files(spark, directory)
        for index, old_name in enumerate(part_files):
            if old_name != (
                new_name := _part_file_name(index, suffix_by_dir[directory])
            ):
                storage.rename(
                    spark, f"{directory}/{old_name}", f"{directory}/{new_name}"
                )
        if not part_files:
            storage.write_text(
                spark,
                f"{directory}/{_part_file_name(0, suffix_by_dir[directory])}",
                header,
            )

    _parallel_for_each(suffix_by_dir, rename_in_dir)


def write_named_csv(
    df: DataFrame,
    destinations_df: DataFrame,
    root: str,
    keep_empty_text: bool = False,
    compress: bool = False,
) -> None:
    """Write each ``owner`` partition to ``root/<folder>/part-<index><ending>.csv``, preserving row order.

    One Spark job writes all rows to a staging directory. The files are then renamed into place, overwriting earlier
    output. Like Spark's commit protocol, this takes a few file system calls per file and no extra pass over the data.

    Args:
        destinations_df: the ``folder`` and file name suffix (``ending``) for each ``owner``, including those with no
            rows. ``owner`` values must be short strings without special characters.
        compress: write ``.csv.gz`` files. Either format replaces rows that an earlier run wrote in the other.
    """
    spark = df.sparkSession
    header = build_csv_header(df, ["owner"])

    def overwrite_parts(
        target_dir: str, suffix: str, staged_paths: Sequence[str], is_gzip: bool
    ) -> None:
        extension, header_bytes = (
            (".gz", gzip.compress(header.encode(), mtime=0))
            if is_gzip
            else ("", header.encode())
        )
        for index in count():
            path = f"{target_dir}/{_part_file_name(index, suffix)}{extension}"
            if index < len(staged_paths):
                storage.put_in_place(spark, staged_paths[index], path)
            elif (index == 0 and is_gzip == compress) or storage.exists(spark, path):
                storage.write_bytes(spark, path, header_bytes)
            else:
                return

    def commit_partition(partition_value: str, subdir: str, suffix: str) -> None:
        source_dir = f"{staging_dir}/rows/owner={partition_value}"
        target_dir = f"{root}/{subdir}"
        storage.make_dir(spark, target_dir)
        overwrite_parts(
            target_dir,
            suffix,
            [f"{source_dir}/{part}" for part in _list_part_files(spark, source_dir)],
            compress,
        )
        overwrite_parts(target_dir, suffix, [], not compress)

    with storage.pending_folder(spark, root) as staging_dir:
        write_csv(df, f"{staging_dir}/rows", ["owner"], keep_empty_text, compress)
        _parallel_for_each(
            destinations_df.select("owner", "folder", "ending").collect(),
            lambda row: commit_partition(*row),
        )


def to_csv_records(
    df: DataFrame, layout: CsvLayout, partition_cols: Sequence[str]
) -> DataFrame:
    """Select the layout's columns in file order, renamed to their CSV headers, followed by the partition columns."""
    headers = [field.header for field in layout.fields]
    return format_booleans(df.select(*layout.columns, *partition_cols)).toDF(
        *headers, *partition_cols
    )


def read_csv_records(
    spark: SparkSession, root: str, layout: CsvLayout, partition_cols: Sequence[str]
) -> DataFrame:
    """Read files written from :func:`to_csv_records`, restoring the table's column names."""
    csv_df = read_csv(
        spark,
        root,
        {field.header: field.type for field in layout.fields},
        partition_cols,
    )
    return normalize_missing(csv_df.toDF(*layout.columns, *partition_cols), layout)
