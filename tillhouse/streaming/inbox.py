"""Read files arriving in an inbox directory as a stream."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse import storage
from tillhouse.schemas import INPUT_TABLES, to_ddl
from tillhouse.sources.csv_format import CsvLayout
from tillhouse.sources.csv_reader import scan_csv
from tillhouse.sources.inputs import ParsedInput, split_valid_records

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A streaming file source and its trigger settings.

    Attributes:
        file_format: raw ``csv`` files, or ``parquet`` files with the input table's schema.
        poll_every: the trigger interval for a long-running query, such as ``"5 minutes"``. By default, the query
            processes all available files and stops, to be restarted by a scheduler.
        max_files: the maximum number of files per micro-batch, oldest first. By default, a backlog is one batch.
        archive: a directory outside the inbox where Spark moves files after their batch completes, so the inbox
            listing does not grow over time. By default, files are left in place.
    """

    spark: SparkSession
    folder: str
    file_format: Literal["csv", "parquet"] = "csv"
    poll_every: str | None = None
    max_files: int | None = None
    archive: str | None = None

    def _stream(self, layout: CsvLayout) -> DataFrame:
        storage.require_path(self.spark, self.folder, "inbox")
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        if self.archive:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.archive
            )
        if self.file_format == "csv":
            return scan_csv(self.spark, self.folder, layout, reader=reader)
        return (
            reader.schema(to_ddl(INPUT_TABLES[layout.table]))
            .option("recursiveFileLookup", True)
            .parquet(self.folder)
        )

    def start(
        self,
        layout: CsvLayout,
        checkpoint_dir: str,
        handler: Callable[[ParsedInput, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` for each micro-batch, resuming from ``checkpoint_dir``.

        Batch IDs start at 0. A batch retried after a failure has the same ID and files.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.file_format == "parquet":
                handler(ParsedInput(batch_df), batch_id)
                return
            # Cache the batch: it is read several times, and CSV parsing dominates the cost of each read.
            try:
                handler(split_valid_records(batch_df.persist(), layout), batch_id)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            self._stream(layout)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
        )
        return writer.trigger(**trigger).start()
