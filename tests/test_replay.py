"""Late-arriving rows are replayed in order, reprocessing only the recent history of the affected key."""

from datetime import date, timedelta
from itertools import accumulate
from pathlib import Path

import pytest

from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.streaming.replay import OrderedReplay, read_results
from tests.support import to_sorted_tuples

SCHEMA = "name string, day date, amount bigint, carried boolean"
DAYS = [date(2021, 3, 1) + timedelta(offset) for offset in range(6)]
RESULT_KEY = ["name", "as_of"]


def running_totals(rows):
    totals_df = rows.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY name ORDER BY day) AS total"
    )
    results_df = totals_df.filter("NOT carried").selectExpr(
        "name", "day AS as_of", "total", "day"
    )
    return results_df, aggregate_by_key(
        rows, ["name"], day="max(day)", amount="sum(amount)", carried="true"
    )


def test_late_row_reads_only_its_bucket_since_last_snapshot(spark, tmp_path):
    replay = OrderedReplay(
        spark,
        str(tmp_path),
        SCHEMA,
        ["name", "day"],
        "name",
        ["day"],
        "day",
        RESULT_KEY,
        running_totals,
    )
    rows = [
        (name, day, 10**i, False) for name in "abcdef" for i, day in enumerate(DAYS)
    ]
    late_row = rows[4]
    for day in DAYS:
        replay.apply(
            spark.createDataFrame(
                [row for row in rows if row[1] == day and row != late_row], SCHEMA
            )
        )

    # Corrupt every file the late row should not need, so that reading one fails the test.
    bucket = replay.history.read().filter("name = 'a'").first().bucket
    for file in Path(tmp_path).rglob("*.parquet"):
        partition_values = dict(
            part.split("=") for part in file.relative_to(tmp_path).parts if "=" in part
        )
        if partition_values.get("period", "9999") < str(
            DAYS[3]
        ) or partition_values.get("bucket", str(bucket)) != str(bucket):
            file.write_text("corrupted")
    replay.apply(spark.createDataFrame([late_row, rows[5]], SCHEMA))

    cumulative_sums = list(accumulate(10**i for i in range(len(DAYS))))
    expected = [
        (name, day, total)
        for name in "abcdef"
        for day, total in zip(DAYS[3:], cumulative_sums[3:])
    ]
    assert (
        to_sorted_tuples(
            read_results(spark, str(tmp_path), RESULT_KEY, periods=set(DAYS[3:]))
        )
        == expected
    )


def test_bucket_count_is_persisted_and_cannot_change(spark, tmp_path):
    def open_replay(num_buckets):
        row_key = ["name", "day"]
        return OrderedReplay(
            spark,
            str(tmp_path),
            SCHEMA,
            row_key,
            "name",
            ["day"],
            "day",
            [],
            running_totals,
            num_buckets,
        )

    assert open_replay(32).buckets == open_replay(None).buckets == 32
    with pytest.raises(ValueError, match="buckets = 32"):
        open_replay(4)
