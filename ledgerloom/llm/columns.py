"""Column and DataFrame utilities shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROWS_PER_TASK = 100_000


def coalesce_to_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and coalesce its partitions based on its row count.

    The shuffle partition count is tuned for text data and is far too high for tables of IDs.
    """
    checkpointed_df = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df.coalesce(
            max(parallelism, checkpointed_df.count() // ROWS_PER_TASK)
        )
        if get_shuffle_partitions(df) > parallelism
        else checkpointed_df
    )
