"""Create and persist a deterministic train/test split of accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.numbers import deterministic_uniform
from ledgerloom.sources.versioned_table import VersionedTable

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
SEED = 42


def with_split(
    accounts: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` by hashing the account ID. Unlike ``randomSplit``, it is stable across file layouts and retries."""
    return accounts.selectExpr(
        "*",
        f"IF({deterministic_uniform('account_id', seed)} < {train_fraction}, '{TRAIN}', '{TEST}') AS split",
    )


def get_split_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that stores the train and test sets, partitioned by ``split``."""
    return VersionedTable(spark, path, "split", rebalance=False)


def save_split(accounts: DataFrame, path: str) -> VersionedTable:
    """Write the train and test sets with all columns, overwriting any existing split."""
    table = get_split_table(accounts.sparkSession, path)
    table.replace(with_split(accounts))
    return table
