"""The input tables of a data folder, each stored as ``<name>.parquet`` (one file or a folder of files)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before work that costs much more per row than a shuffle.

    A small file often has only one or two row groups, which limits parallelism. An input with more
    partitions than cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def get_table_glob(folder: str, name: str) -> str:
    """Return a glob that a streaming file source accepts, whether the table is one file or a folder."""
    return f"{folder}/{{{name}.parquet}}"


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local result (one row per feature, term or cluster) without running a job."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)
