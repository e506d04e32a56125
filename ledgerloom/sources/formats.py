"""File formats with read and write options that round-trip every value losslessly."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import session_settings


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source name with matching read and write options."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: str | StructType) -> DataFrameReader:
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> DataFrameWriter:
        """Return a configured writer for ``df``.

        Partitioned output is rebalanced by default, which reduces the file count and splits skewed partitions.
        With only a few partition values, it is better to skip that shuffle.
        """
        output_df = _rebalance_by_partition(df, partition_by) if rebalance else df
        return (
            output_df.write.format(self.name)
            .options(**self.write_options)
            .partitionBy(*partition_by)
        )

    def save(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Write ``df`` to a new folder."""
        self.writer(df, partition_by, rebalance).save(path)

    def save_counted(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> int:
        """Write ``df`` as in :meth:`save` and return the row count observed by the write tasks.

        Rows are counted after the last shuffle, where Spark counts each task once even if it is retried.
        """
        output_df = _rebalance_by_partition(df, partition_by) if rebalance else df
        observation = Observation()
        self.save(
            output_df.observe(observation, F.count("*").alias("rows")),
            path,
            partition_by,
            rebalance=False,
        )
        return observation.get["rows"]

    def with_options(self, **options: object) -> "FileFormat":
        return FileFormat(
            self.name,
            {**self.read_options, **options},
            {**self.write_options, **options},
        )

    def splittable(self, enabled: bool = True) -> "FileFormat":
        """Return a copy that lets multiple tasks read one large CSV file. Fields must not contain line breaks."""
        return FileFormat(
            self.name,
            {**self.read_options, "multiLine": not enabled},
            self.write_options,
        )


def _rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


PARQUET = FileFormat("parquet")

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

JSON_LINES = FileFormat("json").with_options(timestampFormat=_TIMESTAMP_FORMAT)

CSV = FileFormat(
    "csv",
    # Validate the header against the schema, so a file with mismatched columns fails instead of shifting values.
    # An empty field is null and "" is an empty string. Spark reads both as null unless nullValue is overridden,
    # so set it to a random string that never occurs in the data.
    read_options={
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    },
    # A multiline CSV file is read by a single task, so cap the number of records per file.
    write_options={
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 1_000_000,
    },
).with_options(header=True, escape='"', timestampFormat=_TIMESTAMP_FORMAT)

CSV_LINES = CSV.splittable()
GB2312_CSV = CSV.with_options(encoding="GB2312")


def gb2312_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow actions on ``GB2312_CSV`` inside the block. Spark 4 accepts only Unicode and Latin encodings by default."""
    return session_settings(spark, {"spark.sql.legacy.javaCharsets": "true"})
