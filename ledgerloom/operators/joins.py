"""Equi-joins that stay parallel when the join key is heavily skewed.

No broadcast hints are used, so Spark broadcasts a side only if it estimates that side to be small.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import names
from ledgerloom.operators.per_key import aggregate_by_key

SUBSCRIBERS_PER_SHARE = 4
# Maximum number of times a fan-out replicates a subscriber, however hot its key is.
MAX_SALTS = 16
ROWS_PER_SALT = 64
# Target input or output rows per join task, small enough to sort or aggregate in memory.
ROWS_PER_TASK = 500_000


def join_per_key_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to a per-key aggregate.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a
    shuffle, and an aggregate that is already partitioned by the key does not. Adding a hash of the key to the join
    keys forces an exchange on that side, so a hot key's detail rows can be spread over many tasks.
    """
    key_hash = f"xxhash64({names(key)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        aggregated.selectExpr("*", key_hash), [*key, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def estimate_input_partitions(*tables: DataFrame) -> int:
    """Estimate one partition per ``ROWS_PER_TASK`` total input rows, at least one per core. Counts rows eagerly."""
    n_partitions = math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)
    return max(n_partitions, tables[0].sparkSession.sparkContext.defaultParallelism)


def estimate_join_partitions(
    rows: DataFrame, subscribers: DataFrame, key: Sequence[str]
) -> int:
    """Estimate one partition per ``ROWS_PER_TASK`` output rows, at least one per core. Joins only per-key counts."""
    counts = aggregate_by_key(rows, key, _rows="count(*)").join(
        aggregate_by_key(subscribers, key, _copies="count(*)"), list(key)
    )
    (n_partitions,) = counts.selectExpr(
        f"ceil(sum(_rows * _copies) / {ROWS_PER_TASK})"
    ).first()
    return max(n_partitions or 0, rows.sparkSession.sparkContext.defaultParallelism)


def fan_out(
    rows: DataFrame,
    subscribers: DataFrame,
    key: Sequence[str],
    spread_by: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join each row to every subscriber of its key. Reads ``subscribers`` twice.

    A hot key has a small input but a large output, which size-based skew handling cannot detect. Each key's output
    is therefore split into one shard per ``SUBSCRIBERS_PER_SHARE`` subscribers, up to about two per partition. Its
    ``rows`` are hashed on the column ``spread_by`` into at most ``MAX_SALTS`` salts, and its subscribers are
    replicated per salt. More salts would make replication quadratic in the subscriber count, so further shards come
    from hashing the subscribers on all their columns into groups and replicating the rows per group. The join must
    shuffle: a broadcast join would leave a key's rows together in their current partition.

    The partition count is the larger of ``tasks`` and the session's shuffle partitions. It is set explicitly because
    AQE would coalesce partitions by input size. If ``tasks`` is omitted, both sides are eagerly read once more to
    count the output rows.
    """
    tasks = max(
        tasks or estimate_join_partitions(rows, subscribers, key),
        _get_shuffle_partitions(rows),
    )
    n_shards = f"least(ceil(count(*) / {SUBSCRIBERS_PER_SHARE}), {2 * tasks})"
    shard_counts = aggregate_by_key(
        subscribers,
        key,
        _salts=f"least({n_shards}, {MAX_SALTS})",
        _groups=f"ceil({n_shards} / {MAX_SALTS})",
    )
    all_groups = "explode(sequence(0, _groups - 1))"
    hashed_group = f"pmod(hash({names(subscribers.columns)}), _groups)"
    sides = (
        _assign_salt(rows, shard_counts, key, spread_by).selectExpr(
            "* EXCEPT (_groups)", f"{all_groups} AS _group"
        ),
        _replicate_per_salt(subscribers, shard_counts, key).selectExpr(
            "* EXCEPT (_groups)", f"{hashed_group} AS _group"
        ),
    )
    join_keys = [*key, "_salt", "_group"]
    salted, replicated = (side.repartition(tasks, *join_keys) for side in sides)
    return replicated.join(salted.hint("merge"), join_keys).drop("_salt", "_group")


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a many-to-many join where a few keys are hot on both sides and most are small. Reads ``left`` twice.

    Each key gets one salt per ``ROWS_PER_SALT`` left rows, assigned by hashing the SQL expression ``spread_by``, so
    only the right rows of hot keys are replicated. The partition count is set explicitly because AQE would see a
    small input and coalesce the partitions.
    """
    salt_counts = aggregate_by_key(
        left, key, _salts=f"ceil(count(*) / {ROWS_PER_SALT})"
    )
    sides = _assign_salt(left, salt_counts, key, spread_by), _replicate_per_salt(
        right, salt_counts, key
    )
    salted, replicated = (
        side.repartition(_get_shuffle_partitions(left), *key, "_salt") for side in sides
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"]).drop("_salt")


def _assign_salt(
    rows: DataFrame, salt_counts: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Assign each row one of its key's salts by hashing ``spread_by``."""
    return join_per_key_aggregate(rows, salt_counts, key, "inner").selectExpr(
        "* EXCEPT (_salts)", f"pmod(hash({spread_by}), _salts) _salt"
    )


def _replicate_per_salt(
    rows: DataFrame, salt_counts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replicate each row once for every salt of its key."""
    return join_per_key_aggregate(rows, salt_counts, key, "inner").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) _salt"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
