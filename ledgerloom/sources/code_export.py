"""CSV exports that support looking up one security without a full scan."""

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.formats import CSV
from ledgerloom.sources.versioned_table import VersionedTable


@dataclass(frozen=True)
class BucketedCsvExport:
    """A UTF-8 CSV export with a header, partitioned by hash bucket of ``code``.

    Partitioning by code would create millions of small files. The bucket count is stored with the export.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, "code_bucket", file_format=CSV)

    def replace(self, df: DataFrame, num_buckets: int | None = None) -> None:
        """Overwrite the export with ``df``. ``num_buckets`` defaults to the number of shuffle partitions."""
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_col = F.expr(f"crc32(binary(code)) % {num_buckets}").alias(
            "code_bucket", metadata={"buckets": num_buckets}
        )
        self._table.replace(df.select("*", bucket_col))

    def read(self) -> DataFrame:
        return self._table.read().drop("code_bucket")

    def read_code(self, code: str) -> DataFrame:
        num_buckets = self._table.schema()["code_bucket"].metadata["buckets"]
        bucket_df = self._table.read({crc32(code.encode()) % num_buckets})
        return bucket_df.filter(F.col("code") == code).drop("code_bucket")
