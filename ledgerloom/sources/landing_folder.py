"""Incremental batch ingestion from a landing folder: each run processes only new files."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.folders import Folder
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.versioned_table import VersionedTable

# A file redelivered under the same name is treated as a new file.
_FILE_KEY = ["path", "modificationTime", "length"]


@dataclass(frozen=True)
class FileBatch:
    """The file paths of one run, with glob characters escaped so that Spark matches them literally."""

    spark: SparkSession
    run_no: int
    files: list[str]

    def read(self, table: str) -> DataFrame:
        """Read the files as Parquet using the declared schema of ``table``."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(*self.files)


@dataclass(frozen=True)
class LandingFolder:
    """A file source that checkpoints each run's files in ``progress`` and moves processed files to ``archive``, if set.

    Files must appear atomically, as they do when Spark writes them or when they are renamed into place.
    """

    spark: SparkSession
    path: str
    progress: str
    archive: str | None = None

    @contextmanager
    def next_delivery(self) -> Iterator[FileBatch]:
        """Yield the next batch of unprocessed files, and commit the run when the block exits without an error.

        Until then, every call yields the same run number and files. Files that arrive meanwhile go into the next batch.
        """
        checkpoint_dir = Folder(self.spark, self.progress)
        run_no = int(self._taken.last_batch() or 0)
        if checkpoint_dir.has(f"_loaded/{run_no}"):
            self._retire(run_no)
        if not run_no or checkpoint_dir.has(f"_loaded/{run_no}"):
            run_no += 1
            self._taken.upsert(
                self._untaken().withColumn("run_no", F.lit(run_no)), batch=str(run_no)
            )
        yield self._delivery(run_no, self._taken.read({run_no}))
        checkpoint_dir.write_text(f"_loaded/{run_no}", "")
        self._retire(run_no)

    def taken_before(self, batch: FileBatch) -> FileBatch:
        """Return the files of all runs before ``batch`` that are still in the landing folder and unmodified."""
        processed_df = self._taken.read().filter(F.col("run_no") < batch.run_no)
        return self._delivery(
            batch.run_no - 1, self._landed().join(processed_df, _FILE_KEY, "left_semi")
        )

    def _delivery(self, run_no: int, files_df: DataFrame) -> FileBatch:
        return FileBatch(
            self.spark,
            run_no,
            [
                re.sub(r"([][{}*?\\])", r"\\\1", path)
                for path in _collect_paths(files_df)
            ],
        )

    @property
    def _taken(self) -> VersionedTable:
        return VersionedTable(self.spark, self.progress, "run_no")

    def _landed(self) -> DataFrame:
        """List the files currently in the landing folder without opening them."""
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
            .select(_FILE_KEY)
        )

    def _untaken(self) -> DataFrame:
        """List the files not yet assigned to a run. With archiving enabled, all remaining files are new."""
        if self.archive or not self._taken.exists():
            return self._landed()
        return self._landed().join(self._taken.read(), _FILE_KEY, "left_anti")

    def _retire(self, run_no: int) -> None:
        """Archive a run's files, skipping any that are already archived or have since been replaced."""
        checkpoint_dir = Folder(self.spark, self.progress)
        if self.archive and not checkpoint_dir.has(f"_archived/{run_no}"):
            archive_dir = Folder(self.spark, f"{self.archive}/run_no={run_no}")
            for path in _collect_paths(
                self._landed().join(self._taken.read({run_no}), _FILE_KEY, "left_semi")
            ):
                archive_dir.take_in(quote(path))
            checkpoint_dir.write_text(f"_archived/{run_no}", "")


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect the sorted paths of just the files to process. Spark needs such a list on the driver to plan any scan."""
    return sorted(row.path for row in files_df.select("path").collect())
