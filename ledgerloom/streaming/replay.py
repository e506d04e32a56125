"""Order-dependent stateful processing for streams with late-arriving rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import names
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.sources.append_log import AppendLog
from ledgerloom.sources.settings import get_bucket_count
from ledgerloom.sources.versioned_table import (
    VERSION_COLUMN,
    VersionedTable,
    keep_latest,
)
from ledgerloom.workspace import materialize


def read_results(
    spark: SparkSession,
    folder: str,
    key: Sequence[str],
    periods: set[date] | None = None,
) -> DataFrame:
    """Read the non-retracted results of the :class:`OrderedReplay` in ``folder``, optionally only for ``periods``."""
    return (
        _get_results_table(spark, folder, key)
        .read(periods)
        .filter("NOT withdrawn")
        .drop("withdrawn", "period")
    )


def _get_results_table(
    spark: SparkSession, folder: str, key: Sequence[str]
) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/results", "period", keep_latest(key))


@dataclass
class OrderedReplay:
    """Incrementally maintains the results of ``evaluate`` as if each key's rows were all processed in ``order``.

    ``evaluate`` returns its results, each with the first ``order`` column of the row that produced it, and a few
    state rows per key. The state must include the key's last position and, combined with later rows, give the same
    results as the full history. In-order rows therefore need no reprocessing.

    ``period`` is a SQL expression over the first ``order`` column giving the partition date of history and results.
    A key's last state in each period is saved as a snapshot. A late row restores the last snapshot before its
    period, replays only the subsequent history in the key's hash bucket, and retracts obsolete results by marking
    them ``withdrawn``. The number of ``buckets`` is persisted in the folder, and a different value is rejected.
    """

    spark: SparkSession
    folder: str
    schema: str
    row_key: Sequence[str]
    key: str
    order: Sequence[str]
    period: str
    result_key: Sequence[str]
    evaluate: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    buckets: int | None = None

    def __post_init__(self) -> None:
        self.buckets = get_bucket_count(self.spark, self.folder, self.buckets)

    @property
    def history(self) -> AppendLog:
        schema = f"{self.schema}, period date, bucket int"
        return AppendLog(
            self.spark,
            f"{self.folder}/history",
            schema,
            self.row_key,
            ["period", "bucket"],
        )

    @property
    def _memory(self) -> VersionedTable:
        """The state table: each key's current state rows, with the periods of its valid ``snapshots``."""
        return self._states("memory", "bucket")

    @property
    def _snapshots(self) -> VersionedTable:
        return self._states("snapshots", "period")

    @property
    def _position(self) -> str:
        return f"struct({names(self.order)})"

    @property
    def _bucket(self) -> str:
        return f"pmod(hash({self.key}), {self.buckets}) AS bucket"

    def _states(self, name: str, partition_by: str) -> VersionedTable:
        def keep_latest_version(df: DataFrame) -> DataFrame:
            latest_versions = aggregate_by_key(
                df,
                [self.key, partition_by],
                **{VERSION_COLUMN: f"max({VERSION_COLUMN})"},
            )
            return join_per_key_aggregate(
                df,
                latest_versions,
                [self.key, partition_by, VERSION_COLUMN],
                "left_semi",
            )

        return VersionedTable(
            self.spark, f"{self.folder}/{name}", partition_by, keep_latest_version
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Process one micro-batch.

        History is written last, so after an earlier failure the rows are treated as new on retry. If the state
        has already advanced past them they are treated as late, which is slower but still correct.
        """
        key = [self.key]
        results_table = _get_results_table(self.spark, self.folder, self.result_key)
        bucketed_rows = batch_df.selectExpr(
            "*", f"{self.period} AS period", self._bucket
        ).select(self.history.columns)
        new_rows = materialize(self.history.unseen(bucketed_rows))
        input_rows = new_rows.drop("period", "bucket")
        key_metadata = None
        late_keys = None
        restored_state = None
        if self._memory.exists():
            prior_rows, key_metadata = self._recall(new_rows)
            if not key_metadata.filter("is_late").isEmpty():
                late_keys = key_metadata.filter("is_late")
                restored_state, replay_rows = self._rewind(late_keys)
                prior_rows = (
                    join_per_key_aggregate(prior_rows, late_keys, key, "left_anti")
                    .unionByName(restored_state)
                    .unionByName(replay_rows)
                )
            input_rows = materialize(input_rows.unionByName(prior_rows))

        results, state = self.evaluate(input_rows)
        changes = results.selectExpr(
            "*", f"{self.period} AS period", "false AS withdrawn"
        ).drop(self.order[0])
        if late_keys is not None:
            changes = materialize(changes)
            changes = changes.unionByName(
                self._withdrawn(results_table, late_keys, changes)
            )
        results_table.upsert(changes)
        self._remember(materialize(self._dated(state)), restored_state, key_metadata)
        self.history.append(new_rows)

    def _recall(self, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored state for the batch's keys, and each key's valid snapshots and late-arrival flag."""
        key = [self.key]
        earliest_arrivals = aggregate_by_key(
            new_rows, key, first_fresh=f"min({self._position})", since="min(period)"
        )
        bucket_state = self._memory.read(
            {row.bucket for row in new_rows.select("bucket").distinct().collect()}
        )
        prior_state = materialize(
            join_per_key_aggregate(bucket_state, earliest_arrivals, key, "inner")
        )
        key_metadata = aggregate_by_key(
            prior_state,
            [*key, "bucket", "since"],
            is_late=f"bool_or(first_fresh <= {self._position})",
            until=f"max({self.period})",
            snapshots="first(snapshots)",
        ).withColumn(
            "snapshots",
            F.expr("filter(snapshots, period -> NOT is_late OR period < since)"),
        )
        return prior_state.drop(
            "bucket", "snapshots", "first_fresh", "since"
        ), materialize(key_metadata)

    def _rewind(self, late_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each late key's state just before its earliest late period, and the history to replay from there.

        The restored state is also snapshotted, so a key that is late in every batch avoids repeated full replays.
        """
        key = [self.key]
        late_keys = late_keys.selectExpr(
            *key, "bucket", "since", "array_max(snapshots) AS period"
        )
        buckets, periods, needs_full_history = late_keys.selectExpr(
            "collect_set(bucket)", "collect_set(period)", "bool_or(period IS NULL)"
        ).first()
        snapshot_state = join_per_key_aggregate(
            self._snapshots.read(set(periods)), late_keys, [*key, "period"], "left_semi"
        ).drop("period")
        replay_bounds = late_keys.select(*key, "since").join(
            aggregate_by_key(snapshot_state, key, through=f"max({self._position})"),
            key,
            "left",
        )
        bucket_history = self.history.read_from(
            date.min if needs_full_history else min(periods)
        ).filter(F.col("bucket").isin(buckets))
        replay_rows = materialize(
            join_per_key_aggregate(bucket_history, replay_bounds, key, "inner").filter(
                f"through IS NULL OR {self._position} > through"
            )
        )
        _, restored_state = self.evaluate(
            materialize(
                snapshot_state.unionByName(
                    replay_rows.filter("period < since").select(snapshot_state.columns)
                )
            )
        )
        return materialize(restored_state), replay_rows.filter(
            "period >= since"
        ).select(snapshot_state.columns)

    def _withdrawn(
        self,
        results_table: VersionedTable,
        late_keys: DataFrame,
        new_results: DataFrame,
    ) -> DataFrame:
        start_date, end_date = late_keys.selectExpr("min(since)", "max(until)").first()
        periods = {
            date.fromordinal(day)
            for day in range(start_date.toordinal(), end_date.toordinal() + 1)
        }
        existing_results = join_per_key_aggregate(
            results_table.read(periods).filter("NOT withdrawn"),
            late_keys,
            [self.key],
            "inner",
        )
        obsolete_results = existing_results.filter("period >= since").join(
            new_results, list(self.result_key), "left_anti"
        )
        return obsolete_results.select(new_results.columns).withColumn(
            "withdrawn", F.lit(True)
        )

    def _dated(self, state: DataFrame) -> DataFrame:
        """Add the ``period`` of each key's last position."""
        return join_per_key_aggregate(
            state,
            aggregate_by_key(state, [self.key], period=f"max({self.period})"),
            [self.key],
        )

    def _remember(
        self,
        state: DataFrame,
        restored_state: DataFrame | None,
        key_metadata: DataFrame | None,
    ) -> None:
        """Persist the snapshots, then the current state.

        A snapshot is valid only once the state table references it, so a failure between the two writes is safe.
        """
        snapshots = (
            state
            if restored_state is None
            else state.unionByName(self._dated(restored_state))
        )
        self._snapshots.upsert(snapshots)
        periods = snapshots.select(self.key, "period")
        if key_metadata is not None:
            periods = periods.union(
                key_metadata.select(self.key, F.explode("snapshots"))
            )
        periods_by_key = aggregate_by_key(
            periods, [self.key], snapshots="collect_set(period)"
        )
        self._memory.upsert(
            join_per_key_aggregate(
                state.drop("period"), periods_by_key, [self.key]
            ).selectExpr("*", self._bucket)
        )
