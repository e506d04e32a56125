"""An append-only log, deduplicated by key."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources.folders import Folder, is_partition_folder
from ledgerloom.sources.formats import PARQUET, FileFormat
from ledgerloom.sources.tables import create_report_df
from ledgerloom.workspace import materialize


@dataclass(frozen=True)
class AppendLog:
    """A standard, optionally partitioned Spark output folder that supports idempotent appends.

    Incoming rows are deduplicated against the stored data, so a rerun, a redelivery or a restart after a partial
    write adds only the missing rows. Keys must be non-null, and rows with the same key must be exact duplicates.
    Duplicates share a partition, so only the incoming rows' partitions are scanned, regardless of the log's age.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, partitions: set | None = None) -> DataFrame:
        """Read all rows, or only those whose first partition column is in ``partitions``."""
        children = Folder(self.spark, self.path).children()
        if partitions is not None:
            children = [
                name
                for name in children
                if is_partition_folder(name, self.partition_by[0], partitions)
            ]
        return self._load(children, whole=partitions is None)

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows whose first partition column, a date, is on or after ``start_date``."""
        min_partition = f"{self.partition_by[0]}={start_date}"
        return self._load(
            [
                name
                for name in Folder(self.spark, self.path).children()
                if name >= min_partition
            ],
            whole=False,
        )

    def _load(self, children: list[str], whole: bool) -> DataFrame:
        if not children:
            return create_report_df(self.spark, [], self.schema)
        paths = [self.path] if whole else [f"{self.path}/{name}" for name in children]
        reader = self.file_format.reader(self.spark, self.schema).option(
            "basePath", self.path
        )
        return reader.load(paths).select(self.columns)

    def partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct values of the first partition column in ``df``, one per partition folder."""
        return {row[0] for row in df.select(self.partition_by[0]).distinct().collect()}

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop the rows whose key is already stored."""
        df = df.dropDuplicates(list(self.key))
        if not Folder(self.spark, self.path).children():
            return df
        df = materialize(df)
        return df.join(self._stored_beside(df), list(self.key), "left_anti").select(
            df.columns
        )

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``df``."""
        if not self.partition_by:
            return self.read()
        partitions = df.select(*self.partition_by).distinct().collect()
        existing_df = self.read({partition[0] for partition in partitions})
        for name in self.partition_by[1:]:
            existing_df = existing_df.filter(
                F.col(name).isin([partition[name] for partition in partitions])
                | F.isnull(name)
            )
        return existing_df

    def append(self, df: DataFrame) -> None:
        """Append without deduplicating. Use when the rows are known to be new or readers tolerate duplicates."""
        writer = self.file_format.writer(df.select(self.columns), self.partition_by)
        # A killed writer leaves finished task files in its attempt folder; a new attempt must not commit them too.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        )
        writer.mode("append").save(self.path)

    def append_new(self, df: DataFrame) -> None:
        """Append the rows that are not stored yet, creating the folder if it is missing."""
        self.append(self.unseen(df))
