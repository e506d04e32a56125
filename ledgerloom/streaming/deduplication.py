"""Stateful deduplication of a stream into a log, avoiding log lookups for on-time rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.folders import Folder
from ledgerloom.streaming.runner import (
    StreamRun,
    foreach_batch_sink,
    with_day_partition,
)
from ledgerloom.workspace import materialize

_LAST_STARTED_BATCH_FILE = "_last_batch_begun"


def stateful_dedup_log_sink(
    run: StreamRun, sink_name: str, df: DataFrame, log: AppendLog
) -> DataStreamWriter:
    """Build a sink that appends each row to a daily log exactly once. It must be run under ``sink_name``.

    The state store deduplicates rows within ``run.lateness``, and its output is appended without a log lookup.
    It would drop rows behind the watermark, so those bypass it and are checked against their day's log partition.
    """
    deduped_df = df.withWatermark(
        "received_at", run.lateness
    ).dropDuplicatesWithinWatermark(list(log.key))
    tagged_df = df.withColumn("by_state", F.lit(False)).union(
        deduped_df.withColumn("by_state", F.lit(True))
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        by_state = F.col("by_state")
        if not _begin_batch(log, batch_name):
            log.append_new(batch_df.filter(~by_state))
            return
        routed_df = materialize(
            batch_df.filter(
                by_state
                != run.is_behind_watermark(sink_name, batch_name, "received_at")
            )
        )
        log.append(
            routed_df.filter(by_state).union(log.unseen(routed_df.filter(~by_state)))
        )

    return foreach_batch_sink(
        with_day_partition(tagged_df).select(*log.columns, "by_state"), process_batch
    )


def _begin_batch(log: AppendLog, batch_name: str) -> bool:
    """Record that a batch is about to write, and return whether it can rely on the state store instead of the log.

    It can if only the preceding batches wrote to the log: no interrupted attempt at this batch, and no query with
    a different checkpoint location. The first batch checks against an empty log, which costs nothing.
    """
    folder, (query_id, _, batch_id) = Folder(
        log.spark, log.path
    ), batch_name.rpartition("-")
    last_started = (
        folder.read_text(_LAST_STARTED_BATCH_FILE)
        if folder.has(_LAST_STARTED_BATCH_FILE)
        else ""
    )
    is_next_batch = last_started == f"{query_id}-{int(batch_id) - 1}"
    is_only_writer = (
        is_next_batch or last_started == batch_name or not folder.children()
    )
    folder.write_text(_LAST_STARTED_BATCH_FILE, batch_name if is_only_writer else "")
    return is_next_batch
