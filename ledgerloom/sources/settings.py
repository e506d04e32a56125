"""Persisted settings that determine a folder's contents and must not change once it is initialized."""

import json

from pyspark.sql import SparkSession

from ledgerloom.sources.folders import Folder

MIN_BUCKETS = 4


def get_or_init_setting[T](
    spark: SparkSession, folder: str, name: str, requested: T | None, default: T
) -> T:
    """Return the folder's persisted setting. The first call stores ``requested``, or ``default`` if that is None.

    Later calls may pass None for ``requested``; requesting a different value raises ``ValueError``.
    """
    root = Folder(spark, folder)
    file_name = f"_{name}.json"
    stored_json = root.read_text(file_name) if root.has(file_name) else ""
    # A file with no trailing newline is a partial write from a run that stopped before storing anything else.
    if not stored_json.endswith("\n"):
        stored_json = json.dumps(default if requested is None else requested) + "\n"
        root.write_text(file_name, stored_json)
    value = json.loads(stored_json)
    if requested is not None and requested != value:
        raise ValueError(
            f"{folder} was begun with {name} = {value!r} and cannot go on with {requested!r}"
        )
    return value


def get_bucket_count(
    spark: SparkSession, folder: str, requested: int | None = None
) -> int:
    """Return the folder's hash bucket count. New folders default to one per two cores, and at least ``MIN_BUCKETS``."""
    if requested is not None and requested < 1:
        raise ValueError("There must be at least one bucket")
    return get_or_init_setting(
        spark,
        folder,
        "buckets",
        requested,
        max(MIN_BUCKETS, spark.sparkContext.defaultParallelism // 2),
    )
