"""Helpers for starting file-based streaming queries and awaiting their termination."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from ledgerloom.functions.dates import utc_day
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.formats import PARQUET, FileFormat
from ledgerloom.sources.schemas import SCHEMAS

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's Parquet source, output and checkpoint (``progress``) locations, and its run settings.

    Without a trigger ``interval``, such as ``"1 minute"``, the job processes the available files and returns; with one
    it keeps running. ``files_per_batch`` splits a large backlog into smaller micro-batches.

    Spark tracks each file name until the file is ``max_file_age`` older than the newest one, and ignores new files
    with timestamps that old. The default skips no files; lower it for a stream that runs for years.

    ``lateness`` is the watermark delay, for jobs that use one. Later rows are still processed, but at a higher cost.
    """

    spark: SparkSession
    source: str
    output: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None
    max_file_age: str = "36500d"
    lateness: str = "10 minutes"

    def read(self, table: str, source: str | None = None, **options: str) -> DataFrame:
        """Stream files from the source folder using the declared schema of ``table``."""
        reader = self._reader(SCHEMAS[table]).options(**options)
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(source or self.source)

    def follow(self, log: AppendLog) -> DataFrame:
        """Stream the rows that another sink appends to a Parquet log, dropping its partition columns."""
        Folder(self.spark, log.path).create()
        return self._reader(log.schema).parquet(log.path).drop(*log.partition_by)

    def _reader(self, schema: str) -> DataStreamReader:
        return self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=self.max_file_age
        )

    def is_behind_watermark(
        self, sink_name: str, batch_name: str, timestamp_col: str
    ) -> Column:
        """Flag all rows that stateful operators may drop as late, using the batch's watermark from the offset log."""
        offset_log = Folder(self.spark, f"{self.progress}/{sink_name}").read_text(
            f"offsets/{batch_name.rpartition('-')[2]}"
        )
        return (
            F.unix_millis(timestamp_col)
            <= json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
        )

    def last_committed_files(self, sink_name: str) -> list[str]:
        """Return the input files of the sink's last committed micro-batch, according to its checkpoint logs."""
        checkpoint = Folder(self.spark, f"{self.progress}/{sink_name}")
        if (
            batch_id := max(map(int, checkpoint.children("commits")), default=None)
        ) is None:
            return []
        log_path = f"sources/0/{batch_id}"
        _, *entries = checkpoint.read_text(
            log_path if checkpoint.has(log_path) else f"{log_path}.compact"
        ).splitlines()
        return [
            entry["path"]
            for entry in map(json.loads, entries)
            if entry["batchId"] == batch_id
        ]

    def daily_log(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        file_format: FileFormat = PARQUET,
    ) -> AppendLog:
        """Return a day-partitioned output log for rows produced by :func:`with_day_partition`."""
        return AppendLog(
            self.spark,
            f"{self.output}/{name}",
            f"{schema}, day date",
            key,
            ["day"],
            file_format,
        )

    def process(self, **sinks: DataStreamWriter) -> None:
        """Run the sinks concurrently, each with its own checkpoint location. If one fails, stop them all."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            for name, sink in sinks.items():
                active_queries.append(
                    sink.option("checkpointLocation", f"{self.progress}/{name}")
                    .trigger(**trigger)
                    .start()
                )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def process_in_turn(self, **sinks: DataStreamWriter) -> None:
        """Run sinks that each read the previous one's output: concurrently with an ``interval``, else sequentially."""
        for sink_group in (
            [sinks] if self.interval else ({name: sink} for name, sink in sinks.items())
        ):
            self.process(**sink_group)


def with_day_partition(df: DataFrame, timestamp_col: str = "received_at") -> DataFrame:
    """Add the logs' UTC ``day`` partition column. A redelivered row goes to the same partition as the original."""
    return df.selectExpr("*", f"{utc_day(timestamp_col)} AS day")


def foreach_batch_sink(
    df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a sink that calls ``handler`` with each micro-batch and a unique batch name that is stable on replay."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id}")

    return df.writeStream.foreachBatch(process_batch)


def dedup_log_sink(df: DataFrame, log: AppendLog) -> DataStreamWriter:
    """Build a sink that appends deduplicated rows to a daily log."""
    return foreach_batch_sink(
        with_day_partition(df).select(log.columns),
        lambda batch, _: log.append_new(batch),
    )
