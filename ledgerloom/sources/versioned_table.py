"""Atomic commits for a file-based table."""

import errno
import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.per_key import latest_per_key
from ledgerloom.sources.folders import Folder, is_partition_folder
from ledgerloom.sources.formats import PARQUET, FileFormat

VERSION_COLUMN = "version"
_MANIFEST_FILE = "_manifest.json"
_VERSION_HINT_FILE = "_newest_version"

MergeFunction = Callable[[DataFrame], DataFrame]
# Maps each live data folder to its compaction level.
FolderRowCounts = dict[str, int]
# The batch name of a commit, or a function that derives it from the number of rows written.
BatchName = str | Callable[[int], str] | None


class NothingCommitted(FileNotFoundError):
    """Raised when the table has no committed version yet."""


def keep_latest(
    key: Sequence[str], order: Sequence[str] = (VERSION_COLUMN,)
) -> MergeFunction:
    """Return a merge function that keeps the latest row per key by ``order``, which defaults to write order."""
    return lambda df: latest_per_key(df, key, order)


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic commits and snapshot isolation for readers. Supports one writer at a time.

    Each commit is a regular Spark write to a new ``version=N`` folder. It becomes visible once a manifest listing
    the table's live folders is published there, so an interrupted job leaves only an unreferenced folder.
    Data is never overwritten or deleted; :meth:`unused_folders` lists what a retention job can remove.

    ``merge`` reduces rows from multiple upserts to the table's grain, and may use their ``VERSION_COLUMN``.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    merge: MergeFunction | None = None
    file_format: FileFormat = PARQUET
    rebalance: bool = True
    fold_every: int = 8

    def exists(self) -> bool:
        return self._manifest()["schema"] is not None

    def schema(self) -> StructType:
        return StructType.fromJson(self._committed()["schema"])

    def last_batch(self) -> str | None:
        """Return the batch name recorded by the latest commit."""
        return self._manifest()["batch"]

    def read(
        self, partitions: set | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later commits do not affect it.

        ``columns`` prunes columns before the merge; it must include the key and the partition column.
        """
        manifest = self._committed()
        folders = [
            f
            for f in manifest["folders"]
            if partitions is None or self._is_among(f, partitions)
        ]
        fields = (
            field
            for field in StructType.fromJson(manifest["schema"])
            if not columns or field.name in columns
        )
        return self._load(folders, StructType(list(fields)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from :meth:`read`."""
        self._commit(df, kept={})

    def replace_partition(self, df: DataFrame, value: object) -> None:
        """Overwrite one partition with the matching rows of ``df``, leaving it empty if there are none."""
        retained = {
            f: level
            for f, level in self._manifest()["folders"].items()
            if not self._is_among(f, {value})
        }
        self._commit(df.filter(df[self.partition_by].eqNullSafe(value)), retained)

    def upsert(self, df: DataFrame, batch: BatchName = None) -> None:
        """Upsert ``df``, which must already be at the table's grain.

        Only the new rows are written; ``merge`` is applied on read. Once a partition has ``fold_every`` folders
        at the same compaction level, they are compacted into one, so old data is rarely rewritten.

        This is a no-op if ``batch`` matches the last committed batch. That makes replaying a micro-batch
        idempotent even when ``merge`` sums counts.
        """
        manifest = self._manifest()
        if batch is not None and batch == manifest["batch"]:
            return
        folders = self._commit(df, manifest["folders"], batch)
        for level in count():
            folder_counts = Counter(
                _get_partition_path(f)
                for f, folder_level in folders.items()
                if folder_level == level
            )
            to_compact = [
                f
                for f, folder_level in folders.items()
                if folder_level <= level
                and folder_counts[_get_partition_path(f)] >= self.fold_every
            ]
            if not to_compact:
                return
            retained = {
                f: folder_level
                for f, folder_level in folders.items()
                if f not in to_compact
            }
            folders = self._commit(
                self._load(to_compact, df.schema),
                retained,
                self.last_batch(),
                folds=level + 1,
            )

    def live_folders(self) -> dict[str, int]:
        """Map each folder in the current snapshot to the version that wrote it."""
        return {
            f"{self.path}/{name}": int(name.split("/")[0].split("=")[1])
            for name in self._committed()["folders"]
        }

    def unused_folders(self) -> list[str]:
        """List the older version folders that hold no live data."""
        manifest = self._manifest()
        live_versions = {folder.split("/")[0] for folder in manifest["folders"]}
        older_versions = (
            f"{VERSION_COLUMN}={version}"
            for version in self._versions()
            if version < manifest["version"]
        )
        return [
            f"{self.path}/{name}"
            for name in older_versions
            if name not in live_versions
        ]

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.file_format.reader(self.spark, schema).option(
            "basePath", self.path
        )
        df = reader.load([f"{self.path}/{folder}" for folder in folders])
        if len(set(map(_get_partition_path, folders))) < len(folders):
            if self.merge is None:
                raise ValueError(
                    f"{self.path} takes upserts and must be opened with its merge rule"
                )
            df = self.merge(df)
        return df.select(schema.names)

    def _commit(
        self,
        df: DataFrame,
        kept: FolderRowCounts,
        batch: BatchName = None,
        folds: int = 0,
    ) -> FolderRowCounts:
        if VERSION_COLUMN in df.columns:
            raise ValueError(
                f"A versioned table cannot have a column named {VERSION_COLUMN!r}"
            )
        if any(
            _get_partition_path(folder).partition("=")[0] != (self.partition_by or "")
            for folder in kept
        ):
            raise ValueError(f"{self.path} is not partitioned by {self.partition_by}")
        root = Folder(self.spark, self.path)
        version = self._newest_version() + 1
        version_dir = f"{VERSION_COLUMN}={version}"
        root.write_text(_VERSION_HINT_FILE, f"{version}\n")
        save_args = (
            f"{self.path}/{version_dir}",
            [self.partition_by] if self.partition_by else [],
            self.rebalance,
        )
        if not callable(batch):
            self.file_format.save(df, *save_args)
        elif (
            batch := batch(self.file_format.save_counted(df, *save_args))
        ) == self.last_batch():
            return kept
        new_folders = (
            [f"{version_dir}/{child}" for child in root.children(version_dir)]
            if self.partition_by
            else [version_dir]
        )
        folders = kept | dict.fromkeys(new_folders, folds)
        manifest = {
            "version": version,
            "batch": batch,
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }
        root.publish_text(f"{version_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        return folders

    def _versions(self) -> list[int]:
        children = (
            name.partition("=") for name in Folder(self.spark, self.path).children()
        )
        return sorted(
            int(version) for prefix, _, version in children if prefix == VERSION_COLUMN
        )

    def _newest_version(self) -> int:
        """Return the last started version. Falls back to a folder listing if the hint is unreadable or incomplete."""
        try:
            hint = Folder(self.spark, self.path).read_text(_VERSION_HINT_FILE)
        except Py4JJavaError:
            hint = ""
        return int(hint) if hint.endswith("\n") else max(self._versions(), default=0)

    def _committed(self) -> dict:
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise NothingCommitted(
                errno.ENOENT, "Nothing has been committed", self.path
            )
        return manifest

    def _manifest(self) -> dict:
        root = Folder(self.spark, self.path)
        for version in range(self._newest_version() if root.has() else 0, 0, -1):
            if root.has(
                manifest_path := f"{VERSION_COLUMN}={version}/{_MANIFEST_FILE}"
            ):
                return json.loads(root.read_text(manifest_path))
        return {"version": 0, "batch": None, "schema": None, "folders": {}}

    def _is_among(self, folder: str, partitions: set) -> bool:
        return is_partition_folder(
            _get_partition_path(folder), self.partition_by, partitions
        )


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the new snapshot."""
    table = VersionedTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()
