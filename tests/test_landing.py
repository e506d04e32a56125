"""Daily loads read only new data, record audit counts and recover from interruptions."""

from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ledgerloom import cli
from ledgerloom.plans.statements import daily_load
from ledgerloom.plans.statements.audit import get_commit_audit_log
from ledgerloom.plans.statements.landing_load import (
    ingest_landing_folder,
    read_quarterly_table,
)
from ledgerloom.plans.statements.watched_load import load_watched_files
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.versioned_table import VersionedTable
from tests.support import (
    JobInterrupted,
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    to_records,
    stop_at_write,
    to_sorted_tuples,
    write_tables,
)
from tests.test_statements import (
    CODE,
    Q1,
    make_april_calendar_and_quotes,
    make_landed_data,
    make_reply,
)
from tests.unreadable import unreadable

ANNUAL_REPORT_DATE = date(2013, 12, 31)


def write_replies(folder, name, replies):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("indicator_vectors", replies), folder / f"{name}.parquet"
    )


def make_replies_for_all_calls(base_id, value, **overrides):
    return [
        make_reply(base_id + call, call, {"BPS": value}, **overrides)
        for call in (1, 2, 3)
    ]


def test_audit_counts_match_table_diff_for_each_batch(spark, data, tmp_path):
    landed = to_records(pq.read_table(f"{data}/indicator_vectors.parquet"))
    target = f"{tmp_path}/target"
    batches = {1: {row["fetch_id"]: row for row in landed if row["fetch_id"] % 5}}
    batches[2] = {row["fetch_id"]: row for row in landed if row["fetch_id"] % 5 < 2}

    expected, ingested, previous_by_key = [], [], {}
    for run_no in batches:
        write_replies(tmp_path / "landing", "replies", list(batches[run_no].values()))
        audit_df = ingest_landing_folder(spark, f"{tmp_path}/landing", target)
        ingested += batches[run_no].values()
        folder = write_tables(tmp_path / str(run_no), indicator_vectors=ingested)
        valid = {
            row["fetch_id"]: row
            for row in to_records(run_reference_query("valid_replies", folder))
        }
        snapshot = to_records(run_reference_query("indicator_landing_stream", folder))
        for day, received in Counter(
            row["report_date"] for row in batches[run_no].values()
        ).items():
            accepted = sum(
                valid[n]["report_date"] == day
                for n in batches[run_no].keys() & valid.keys()
            )
            pairs = [
                (row, previous_by_key.get((row["code"], day)))
                for row in snapshot
                if row["report_date"] == day
            ]
            inserted = sum(prev is None for _, prev in pairs)
            changed = sum(row != prev for row, prev in pairs)
            pending = len(
                {row["code"] for row in valid.values() if row["report_date"] == day}
            ) - len(pairs)
            counts = (
                received,
                received - accepted,
                inserted,
                changed - inserted,
                len(pairs),
                pending,
                39 * changed,
            )
            expected.append((run_no, day, *counts))
        previous_by_key = {(row["code"], row["report_date"]): row for row in snapshot}
    assert to_sorted_tuples(audit_df) == sorted(expected) and any(
        entry[5] for entry in expected
    )
    assert_same_rows(read_quarterly_table(spark, target), snapshot)


def test_interrupted_run_resumes_first_and_preserves_newly_landed_files(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    target = f"{tmp_path}/target"

    def run():
        return ingest_landing_folder(spark, str(landing), target)

    write_replies(
        landing,
        "day [1] 100%",
        make_replies_for_all_calls(0, "1", report_date=ANNUAL_REPORT_DATE)
        + make_replies_for_all_calls(10, "2")[:2],
    )
    run()
    restated = [
        make_reply(20, 1, {"BPS": "3"}, "2014-04-21T10:00"),
        make_reply(21, 3, {"PETTM": "9"}, error_code=5),
    ]
    write_replies(
        landing, "day [1] 100%", make_replies_for_all_calls(10, "2")[2:] + restated * 2
    )
    for interruption in (
        stop_at_write(2),
        stop_at_write(1),
        patch.object(Folder, "take_in", side_effect=JobInterrupted),
    ):
        with unreadable(target, but=f"report_date={Q1}|/runs/"), pytest.raises(
            JobInterrupted
        ), interruption:
            run()
        write_replies(
            landing,
            "meanwhile",
            [
                make_reply(5, 1, {"BPS": "0"}, "2014-04-01T10:00"),
                make_reply(30, 3, {"PETTM": "7"}),
            ],
        )
        assert len(list(landing.iterdir())) == 2

    assert to_sorted_tuples(run()) == [
        (1, ANNUAL_REPORT_DATE, 3, 0, 1, 0, 1, 0, 39),
        (1, Q1, 2, 0, 0, 0, 0, 1, 0),
        (2, Q1, 3, 1, 1, 0, 1, 0, 39),
        (3, Q1, 2, 0, 0, 1, 1, 0, 39),
    ]
    quarterly_df = read_quarterly_table(spark, target)
    assert len(quarterly_df.columns) == 39 and not list(landing.iterdir())
    assert to_sorted_tuples(quarterly_df, "report_date", "bps", "pe_ttm") == [
        (ANNUAL_REPORT_DATE, 1.0, None),
        (Q1, 3.0, 7.0),
    ]
    assert run().count() == 4


def test_daily_load_reads_only_new_files_and_affected_quarters(spark, tmp_path):
    early_code = "000002.SZ"
    output = f"{tmp_path}/output"
    disclosures = [
        (CODE, ANNUAL_REPORT_DATE, 20),
        (CODE, Q1, 20),
        (early_code, Q1, 21),
        (early_code, ANNUAL_REPORT_DATE, 20),
    ]
    calendar = [
        {"code": c, "report_date": q, "actual_disclosure_date": f"2014-04-{d}"}
        for c, q, d in disclosures
    ]

    def load(run_date):
        bars = [{"code": CODE, "bar_date": run_date - timedelta(1), "paused": False}]
        stock = [{"code": CODE}, {"code": early_code}]
        data = write_tables(
            tmp_path / str(run_date),
            disclosure_calendar=calendar,
            stock=stock,
            daily_bars=bars,
        )
        return cli.load_indicators(
            spark, data, output, run_date, files=f"{tmp_path}/landing"
        )

    first_batch = (
        make_replies_for_all_calls(0, "1", report_date=ANNUAL_REPORT_DATE)
        + make_replies_for_all_calls(10, "2")
        + make_replies_for_all_calls(20, "3", code=early_code)
    )
    write_replies(tmp_path / "landing", "first", first_batch)
    load(date(2014, 4, 20))
    with unreadable(tmp_path, but=f"report_date={Q1}|/backlog/|/runs/"):
        write_replies(
            tmp_path / "landing",
            "second",
            [make_reply(30, 1, {"BPS": "4"}, "2014-04-21T10:00")],
        )
        result_df = load(date(2014, 4, 21))
    assert to_sorted_tuples(result_df, "code", "report_date", "bps") == [
        (CODE, ANNUAL_REPORT_DATE, 1.0),
        (CODE, Q1, 4.0),
        (early_code, Q1, 3.0),
    ]
    assert to_sorted_tuples(
        get_commit_audit_log(spark, f"{output}/audit").read(), "row_count"
    ) == [(2,), (2,)]
    assert to_sorted_tuples(
        daily_load.Backlog(spark, f"{output}/backlog").read(), "code", "report_date"
    ) == [(early_code, ANNUAL_REPORT_DATE)]


def test_early_download_is_loaded_on_due_date_without_redelivery(spark, tmp_path):
    folders = daily_load.LoadFolders.under(str(tmp_path))
    for run_date, fetches in (
        (date(2014, 4, 19), [(CODE, 19, "7")]),
        (date(2014, 4, 20), []),
    ):
        calendar_and_quotes = make_april_calendar_and_quotes(
            spark, [CODE], run_date - timedelta(1), lag=5
        )
        result_df = daily_load.load_statements(
            *calendar_and_quotes,
            make_landed_data(spark, "statements", run_date, fetches),
            run_date,
            folders,
        )
    assert to_sorted_tuples(result_df, "quick_ratio") == [(7.0,)]


def test_watched_load_rereads_old_files_only_for_newly_watched_codes(spark, tmp_path):
    run_date = date(2014, 4, 30)
    other_code = "000002.SZ"
    landing = tmp_path / "landing"
    calendar_and_quotes = make_april_calendar_and_quotes(
        spark, [CODE, other_code], date(2014, 4, 19)
    )
    make_landed_data(
        spark, "statements", run_date, [(other_code, 20, "7")]
    ).write.parquet(f"{landing}/documents")

    def load(*codes):
        watch_lists_df = make_dataframe(
            spark,
            "watch_lists",
            [{"list_id": 1, "code": code} for code in (*codes, None)],
        )
        folders = f"{landing}/replies", f"{landing}/documents"
        report_df = load_watched_files(
            watch_lists_df,
            *calendar_and_quotes,
            *folders,
            run_date,
            f"{tmp_path}/output",
        )
        return to_sorted_tuples(report_df, "code", "bps", "statement_status")

    write_replies(
        landing / "replies",
        "first",
        make_replies_for_all_calls(0, "1")
        + make_replies_for_all_calls(10, "2", code=other_code),
    )
    assert load(CODE, other_code) == [
        (CODE, 1.0, "waiting"),
        (other_code, 2.0, "loaded"),
    ]
    with unreadable(landing):
        restated = [
            make_reply(20 + n, 1, {"BPS": "3"}, "2014-04-21T10:00", code=c)
            for n, c in enumerate((CODE, other_code))
        ]
        write_replies(landing / "replies", "second", restated)
        assert load(CODE) == [(CODE, 3.0, "waiting")]
    with pytest.raises(JobInterrupted), stop_at_write(3):
        load(CODE, other_code)
    assert load(CODE, other_code) == [
        (CODE, 3.0, "waiting"),
        (other_code, 3.0, "loaded"),
    ]


@pytest.mark.parametrize("size", [0, 100])
def test_commit_gets_row_count_without_recomputing_input(spark, tmp_path, size):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    table = VersionedTable(spark, str(tmp_path), "part")
    table.upsert(
        spark.range(0, size, 1, 2)
        .mapInArrow(count_rows, "id long")
        .selectExpr("id", "id % 3 AS part"),
        str,
    )
    assert (table.last_batch(), rows_evaluated.value, table.read().count()) == (
        str(size),
        size,
        size,
    )
