"""Read raw, unparsed files from the data lake's landing zone.

Files are stored either as a directory tree or in a Parquet archive with one row per file, which avoids
creating millions of small files. Both formats expose the same rows to jobs.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import storage
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.schemas import INPUT_TABLES, to_ddl
from tillhouse.sources.csv_format import CsvLayout
from tillhouse.sources.csv_reader import (
    bad_records,
    parse_csv_bodies,
    relative_path,
    scan_csv,
)
from tillhouse.sources.quarantine import add_to_quarantine
from tillhouse.sources.tables import is_parquet, read_parquet


@dataclass(frozen=True)
class LandingZone(ABC):
    """A landing zone rooted at ``path``. Every ``file_path`` is relative to that root."""

    spark: SparkSession
    path: str

    @abstractmethod
    def files(self) -> DataFrame:
        """Return the ``file_path`` and ``size_bytes`` of every file."""

    @abstractmethod
    def bodies(self) -> DataFrame:
        """Return the ``file_path`` and full text (``body``) of every file."""

    @abstractmethod
    def arrivals(self, layout: CsvLayout) -> DataFrame:
        """List ``file_path`` and ``landed_at`` for the CSV files in the layout's directory, without reading them."""

    @abstractmethod
    def records(
        self, layout: CsvLayout, selected_files: DataFrame | None = None
    ) -> DataFrame:
        """Parse the layout's CSV files, optionally limited to ``selected_files``, a subset of :meth:`arrivals`."""


class LandingArchive(LandingZone):
    """A landing zone stored as a Parquet table with one row per file."""

    def files(self) -> DataFrame:
        return self.bodies().selectExpr(
            "file_path", "bigint(octet_length(body)) AS size_bytes"
        )

    def bodies(self) -> DataFrame:
        return read_parquet(self.spark, self.path, "landed_files")

    def _csv_files(self, layout: CsvLayout) -> DataFrame:
        path = col("file_path")
        return self.bodies().filter(
            path.startswith(layout.folder) & path.endswith(".csv")
        )

    def arrivals(self, layout: CsvLayout) -> DataFrame:
        return self._csv_files(layout).drop("body")

    def records(
        self, layout: CsvLayout, selected_files: DataFrame | None = None
    ) -> DataFrame:
        files_df = self._csv_files(layout)
        if selected_files is not None:
            # The lower bound on landed_at lets the scan skip entire row groups of older files.
            (min_landed_at,) = selected_files.selectExpr(
                "string(min(landed_at))"
            ).first()
            recent_df = files_df.filter(
                col("landed_at") >= lit(min_landed_at).cast("timestamp_ntz")
            )
            files_df = recent_df.join(
                broadcast_if_small(selected_files.select("file_path")),
                "file_path",
                "left_semi",
            )
        return parse_csv_bodies(files_df, layout)


def _list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, parallelized in the JVM to keep the list out of Python and the plan."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.JavaConverters.seqAsJavaList(
        jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles())
    )
    uri_rdd = spark._jsc.parallelize(paths)
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class LandingFolder(LandingZone):
    """A landing zone stored as a directory tree. Names starting with ``_`` or ``.`` count as incomplete uploads."""

    def _scan(self, subdir: str = "", glob_pattern: str = "*") -> DataFrame:
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )
        files_df = reader.load(f"{self.path}/{subdir}")
        return files_df.select(
            relative_path(self.spark, "_metadata.file_path", self.path), "*"
        )

    def _with_empty_files(self) -> DataFrame:
        """Left join the file listing to the scan to include empty files, which the scan skips."""
        scan_df = self._scan()
        return (
            _list_scanned_files(scan_df)
            .select(relative_path(self.spark, "uri", self.path))
            .join(scan_df, "file_path", "left")
        )

    def _has_folder(self, layout: CsvLayout) -> bool:
        return storage.exists(self.spark, f"{self.path}/{layout.folder}")

    def _no_files(self) -> DataFrame:
        return self.spark.createDataFrame([], to_ddl(INPUT_TABLES["landed_files"]))

    def files(self) -> DataFrame:
        return self._with_empty_files().selectExpr(
            "file_path", "coalesce(length, 0) AS size_bytes"
        )

    def bodies(self) -> DataFrame:
        empty_files_df = (
            self.files().filter("size_bytes = 0").selectExpr("file_path", "'' AS body")
        )
        return (
            self._scan()
            .selectExpr("file_path", "string(content) AS body")
            .union(empty_files_df)
        )

    def arrivals(self, layout: CsvLayout) -> DataFrame:
        if not self._has_folder(layout):
            return self._no_files().drop("body")
        files_df = self._scan(layout.folder, "*.csv")
        return files_df.selectExpr(
            "file_path", "CAST(modificationTime AS timestamp_ntz) AS landed_at"
        )

    def records(
        self, layout: CsvLayout, selected_files: DataFrame | None = None
    ) -> DataFrame:
        if selected_files is None:
            paths = [layout.folder] if self._has_folder(layout) else []
        else:
            paths = [
                row.file_path
                for row in selected_files.filter(
                    col("file_path").startswith(layout.folder)
                ).collect()
            ]
        return (
            scan_csv(self.spark, self.path, layout, paths)
            if paths
            else parse_csv_bodies(self._no_files(), layout)
        )


def open_landing(spark: SparkSession, path: str) -> LandingZone:
    """Open the landing zone at ``path``: an archive if it ends in ``.parquet``, otherwise a directory."""
    storage.require_path(spark, path, "landed files")
    return (
        LandingArchive(spark, path) if is_parquet(path) else LandingFolder(spark, path)
    )


def read_landed_csv(
    spark: SparkSession, landing_path: str, layout: CsvLayout, output_dir: str
) -> DataFrame:
    """Parse the layout's landed files and return the valid records. Bad records go to ``output_dir/quarantine``."""
    records_df = storage.materialize(
        open_landing(spark, landing_path).records(layout), layout.kind
    )
    add_to_quarantine(bad_records(records_df), output_dir, f"landed_{layout.kind}")
    return records_df.filter("problem IS NULL").select("file_path", *layout.columns)
