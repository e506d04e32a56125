"""Daily time series stored as bucketed tables in the session catalog. No metastore server is needed."""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import sql_literal, quoted
from ledgerloom.session import session_settings
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.formats import FileFormat
from ledgerloom.sources.settings import get_bucket_count
from ledgerloom.sources.versioned_table import VersionedTable

MONTH_COLUMN = "month"
# Table properties: the path identifies catalog entries created by this module; the version is the last one synced.
_STORED_AT = "ledgerloom.path"
_KNOWN_VERSION = "ledgerloom.version"


def bucketed_joins_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow tables bucketed by a key to join on that key plus a date without a shuffle."""
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


@dataclass(frozen=True, kw_only=True)
class _BucketedFormat(FileFormat):
    key: str
    buckets: int

    def save(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Write bucketed files via a table, as Spark requires. It is external, so dropping it keeps the files."""
        temp_table = f"bucketed_write_{uuid.uuid4().hex}"
        repartitioned_df = df.repartition(
            *partition_by, F.pmod(F.hash(self.key), F.lit(self.buckets))
        )
        writer = self.writer(repartitioned_df, partition_by, rebalance=False).option(
            "path", path
        )
        writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(temp_table)
        df.sparkSession.sql(f"DROP TABLE {temp_table}")


@dataclass(frozen=True)
class CatalogTable:
    """The table ``name``, stored at ``path``, bucketed by ``key`` and partitioned by the ``month`` of a non-null date.

    A partition is overwritten by writing it to a new folder and then updating its location in the catalog. Unlike
    ``INSERT OVERWRITE``, this deletes nothing, so the old data survives a failed write and running queries can read it.
    The ``buckets`` count is persisted with the data; requesting a different count raises an error.
    """

    spark: SparkSession
    name: str
    path: str
    key: str
    date_column: str
    buckets: int | None = None

    @cached_property
    def _stored(self) -> VersionedTable:
        bucketed = _BucketedFormat(
            "parquet",
            key=self.key,
            buckets=get_bucket_count(self.spark, self.path, self.buckets),
        )
        return VersionedTable(
            self.spark,
            Folder(self.spark, self.path).qualified(),
            MONTH_COLUMN,
            file_format=bucketed,
        )

    @property
    def _identifier(self) -> str:
        return ".".join(map(quoted, self.name.split(".")))

    def read(self) -> DataFrame:
        """Read the table from the catalog, including the ``month`` partition column."""
        return self.spark.table(self._identifier)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._check_entry()
        self._stored.replace(self._with_month(df))
        self.register()

    def replace_date(self, df: DataFrame, day: date) -> None:
        """Overwrite one date with its rows in ``df``, even if there are none. No other month is read or written."""
        self._check_entry()
        month = day.replace(day=1)
        is_target_date = F.col(self.date_column) == day
        other_days_df = self._stored.read({month}).filter(~is_target_date)
        self._stored.replace_partition(
            other_days_df.unionByName(self._with_month(df.filter(is_target_date))),
            month,
        )
        self.register()

    def register(self) -> None:
        """Sync the catalog with the stored data. A non-persistent catalog needs this in every session."""
        synced_version = int(self._check_entry().get(_KNOWN_VERSION, 0))
        table = self._identifier
        storage = self._stored
        key = quoted(self.key)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({storage.schema().toNullable().toDDL()}) USING parquet
            PARTITIONED BY ({MONTH_COLUMN}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {storage.file_format.buckets} BUCKETS
            LOCATION {sql_literal(storage.path)} TBLPROPERTIES ('{_STORED_AT}' = {sql_literal(storage.path)})"""
        )
        versions = storage.live_folders()
        locations = {
            _partition_spec_sql(folder): sql_literal(folder) for folder in versions
        }
        registered = {
            _partition_spec_sql(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        relocated = registered & {
            _partition_spec_sql(folder)
            for folder, version in versions.items()
            if version > synced_version
        }
        alter_clauses = [
            f"{partition} SET LOCATION {locations[partition]}"
            for partition in relocated
        ]
        alter_clauses += [
            f"DROP {partition}" for partition in registered - locations.keys()
        ]
        if added := locations.keys() - registered:
            alter_clauses.append(
                "ADD "
                + " ".join(
                    f"{partition} LOCATION {locations[partition]}"
                    for partition in added
                )
            )
        alter_clauses.append(
            f"SET TBLPROPERTIES ('{_KNOWN_VERSION}' = {max(versions.values(), default=0)})"
        )
        for clause in alter_clauses:
            self.spark.sql(f"ALTER TABLE {table} {clause}")
        self.spark.catalog.refreshTable(table)

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH_COLUMN, F.trunc(self.date_column, "month"))

    def _check_entry(self) -> dict[str, str]:
        """Return the table properties, raising ``ValueError`` if the name belongs to a different table."""
        if not self.spark.catalog.tableExists(self._identifier):
            return {}
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._identifier}").collect()
        )
        if properties.get(_STORED_AT) != self._stored.path:
            raise ValueError(
                f"The name {self.name} is taken by a table that is not stored at {self.path}"
            )
        return properties


def _partition_spec_sql(folder: str) -> str:
    return f"PARTITION ({MONTH_COLUMN} = {sql_literal(folder.rpartition('=')[2])})"
