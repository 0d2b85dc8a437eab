"""Helpers for any file system Spark is configured to use, and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

# For large Parquet tables of IDs and hashes, which the default codec cannot compress.
COMPACT_CODEC = "zstd"
# Parquet's default dictionary fills up at about 25,000 IDs, after which the writer falls back to plain encoding.
# It also falls back if the dictionary saves no space on the first page, so use large pages.
ID_PARQUET_OPTIONS = {
    "compression": COMPACT_CODEC,
    "parquet.dictionary.page.size": 32 * 2**20,
    "parquet.page.size": 8 * 2**20,
    "parquet.page.row.count.limit": 200_000,
}


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@lru_cache(maxsize=4)
def _get_hadoop_handles(spark: SparkSession):
    """Return Hadoop's Path class and configuration, cached as the JVM lookup is slower than most file operations."""
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Fail fast with a descriptive ``FileNotFoundError`` if a required path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"cannot reach the {description} at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI, matching how Spark reports input file paths."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Create or overwrite a small file with ``contents``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(contents)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file with ``text``."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def touch(spark: SparkSession, path: str) -> None:
    write_text(spark, path, "")


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a staged file to ``target``, falling back to a copy if the rename cannot overwrite it."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if not fs.rename(source_path, target_path):
        copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            fs,
            source_path,
            fs,
            target_path,
            False,
            True,
            spark._jsc.hadoopConfiguration(),
        )


def remove_working_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a working directory. Only pass directories created by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def pending_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Yield a new staging directory under ``parent_dir`` that Spark readers ignore, and delete it on exit."""
    path = f"{parent_dir}/_pending-{uuid.uuid4().hex}"
    make_dir(spark, path)
    try:
        yield path
    finally:
        remove_working_dir(spark, path)


def _remove_on_exit(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="tillhouse-")
    _remove_on_exit(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    make_dir(spark, path)
    _remove_on_exit(spark, path)
    return path


def _write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates lineage in a way that survives executor loss. It also enables column pruning in later
    steps and gives the planner an actual table size for choosing join strategies.
    """
    return _write_table(
        rows, f"{create_scratch_dir(rows.sparkSession, name)}/rows", compression
    )


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    should_stop: Callable[[DataFrame], bool],
    name: str,
) -> DataFrame:
    """Apply ``step`` until ``should_stop`` returns true, storing each iteration as :func:`materialize` does.

    Each iteration's output is deleted once the next is written, so the scratch directory holds at most two.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, name)
    iteration = 0
    rows = _write_table(rows, f"{scratch_dir}/{iteration}")
    while not should_stop(rows):
        rows = _write_table(step(rows), f"{scratch_dir}/{iteration + 1}")
        remove_working_dir(rows.sparkSession, f"{scratch_dir}/{iteration}")
        iteration += 1
    return rows
