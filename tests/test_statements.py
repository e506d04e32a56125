"""Test statement loads, backlog processing and handling of malformed input."""

import json
import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from ledgerloom.plans.statements import (
    daily_load,
    documents,
    due_dates,
    queries,
    quota,
    replies,
)
from ledgerloom.plans.statements.audit import get_commit_audit_log
from ledgerloom.plans.statements.valuation import join_point_in_time_book_value
from ledgerloom.plans.statements.watched_load import load_watched_codes
from ledgerloom.sources.tables import read_table
from tests.support import (
    JobInterrupted,
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    parse_utc_timestamp,
    to_records,
    count_shuffle_records,
    stop_at_write,
    to_sorted_tuples,
    write_tables,
)

Q1 = date(2014, 3, 31)
CODE = "000001.SZ"


def make_reply(fetch_id, call_no, values, fetched_at="2014-04-20T10:00", **overrides):
    row = {
        "fetch_id": fetch_id,
        "code": CODE,
        "report_date": Q1,
        "call_no": call_no,
        "error_code": 0,
    }
    row |= {
        "fetched_at": parse_utc_timestamp(fetched_at),
        "indicators": list(values),
        "vals": list(values.values()),
    }
    return row | overrides


def make_response_body(quarterly):
    return json.dumps(
        {
            "financials": {
                "annuals": {"Fiscal Year": ["2013-12"]},
                "quarterly": quarterly,
            }
        }
    )


def make_statement_docs(spark, *bodies):
    rows = [
        {
            "fetch_id": fetch_id,
            "file_name": f"{CODE}.json",
            "fetched_at": parse_utc_timestamp("2014-05-01"),
            "body": body,
        }
        for fetch_id, body in enumerate(bodies)
    ]
    return make_dataframe(spark, "statement_docs", rows)


VALID_BODY = make_response_body(
    {"Fiscal Year": ["2014-03"], "Preliminary": ["0"], "Quick Ratio": ["1.5"]}
)


def simulate_daily_queue(entries, get_ready_date, end_date, daily_quota):
    """Simulate the queues day by day and return each entry's (day, slot) attempts and load date."""
    attempts = defaultdict(list)
    load_dates = {}
    queues = defaultdict(list)
    for entry in sorted(entries):
        queues[entry[3]].append(entry)
    for queue in queues.values():
        day = queue[0][0]
        while queue and day <= end_date:
            for slot, entry in enumerate(
                [entry for entry in queue if entry[0] <= day][:daily_quota], 1
            ):
                attempts[entry].append((day, slot))
                if get_ready_date(entry) <= day:
                    load_dates[entry] = day
                    queue.remove(entry)
            day += timedelta(days=1)
    return attempts, load_dates


@pytest.fixture(params=[3, 200])
def backlog(request, spark, data, many_partitions):
    inputs = (
        read_table(spark, data, name)
        for name in ("disclosure_calendar", "stock", "daily_bars")
    )
    return (
        due_dates.find_due_entries(
            *inputs, queries.DEFAULT_RUN_DATE, ["indicators"]
        ).drop("feed"),
        request.param,
    )


def test_fetch_schedule_matches_reference_queue(backlog):
    entries, daily_quota = backlog
    attempts, _ = simulate_daily_queue(
        to_sorted_tuples(entries), lambda entry: date.min, date(2100, 1, 1), daily_quota
    )
    expected = [
        (*entry, day, slot, (day - entry[0]).days)
        for entry, [(day, slot)] in attempts.items()
    ]
    assert to_sorted_tuples(quota.build_fetch_schedule(entries, daily_quota)) == sorted(
        expected
    )


def test_backlog_retries_match_reference_queue(spark, data, backlog):
    entries, daily_quota = backlog
    quarters = to_records(run_reference_query("completed_quarters", data))
    ready_dates = {
        (row["code"], row["report_date"]): row["completed_on"] for row in quarters
    }
    pending = to_sorted_tuples(entries)
    attempts, load_dates = simulate_daily_queue(
        pending,
        lambda entry: ready_dates.get(entry[1:3], date.max),
        queries.DEFAULT_RUN_DATE,
        daily_quota,
    )
    completed = replies.completed_quarters(read_table(spark, data, "indicator_vectors"))
    result = quota.simulate_retries(
        entries, completed, queries.DEFAULT_RUN_DATE, daily_quota
    )
    assert to_sorted_tuples(result) == [
        (*entry, len(attempts[entry]), load_dates.get(entry)) for entry in pending
    ]


def test_late_replies_delay_saturated_queue(spark, many_partitions):
    rng = random.Random(1)
    start_date = date(2014, 4, 1)
    run_date = date(2014, 4, 25)
    arrival_dates = [start_date + timedelta(days) for days in (0, 1, 1, 9, 20)]
    pending = sorted(
        {
            (rng.choice(arrival_dates), f"{rng.randrange(70):06}", Q1, "0331")
            for _ in range(99)
        }
    )
    ready_dates = {
        f"{i:06}": start_date + timedelta(rng.randrange(-3, 14))
        for i in range(70)
        if i % 25
    }
    entries = spark.createDataFrame(
        pending, "due_date date, code string, report_date date, period string"
    )
    completed = spark.createDataFrame(
        [(c, Q1, d) for c, d in ready_dates.items()],
        ["code", "report_date", "completed_on"],
    )
    attempts, load_dates = simulate_daily_queue(
        pending, lambda entry: ready_dates.get(entry[1], date.max), run_date, 5
    )
    assert 0 < len(load_dates) < len(pending)
    result = quota.simulate_retries(entries, completed, run_date, quota=5)
    assert to_sorted_tuples(result) == [
        (*entry, len(attempts[entry]), load_dates.get(entry)) for entry in pending
    ]


def test_entries_without_replies_exhaust_daily_quota(spark, tmp_path):
    codes = [f"{i:06}.SZ" for i in range(203)]
    calendar = [
        {"code": code, "report_date": Q1, "actual_disclosure_date": "2014-08-31"}
        for code in [*codes, "other"]
    ]
    calendar += [
        row | {"supplementary_disclosure_date": "2014-02-30"} for row in calendar[:9]
    ]
    fetches = [
        (codes[0], "2014-09-01T23:59"),
        (codes[200], "2014-01-01"),
        (codes[202], "2014-01-01"),
    ]
    reply_rows = [
        make_reply(3 * i + call_no, call_no, {None: None}, fetched_at, code=code)
        for i, (code, fetched_at) in enumerate(fetches)
        for call_no in (1, 2, 3)
    ]
    folder = write_tables(
        tmp_path,
        stock=[{"code": code} for code in codes],
        daily_bars=[{"code": "other", "bar_date": date(2014, 8, 1), "paused": True}],
        disclosure_calendar=calendar,
        indicator_vectors=reply_rows * 2,
    )
    assert to_sorted_tuples(
        queries.backlog_retry_catch_up(spark, folder), "code", "attempts", "loaded_date"
    ) == [
        (codes[0], 2, date(2014, 9, 1)),
        *((code, 3, None) for code in codes[1:200]),
        (codes[200], 1, date(2014, 9, 2)),
        *((code, 0, None) for code in codes[201:]),
    ]


@pytest.fixture(
    params=[
        (
            "indicators",
            daily_load.load_indicators,
            "indicator_vectors",
            "quarterly_indicator_load",
        ),
        (
            "statements",
            daily_load.load_statements,
            "statement_docs",
            "quarterly_statement_load",
        ),
    ],
    ids=lambda feed: feed[0],
)
def feed(request, spark, data, tmp_path):
    """Return two functions: one runs the feed's daily load, the other verifies the final table, backlog and audit log."""
    feed_name, load, source_table, query_name = request.param
    inputs = [
        read_table(spark, data, table)
        for table in ("disclosure_calendar", "stock", "daily_bars", source_table)
    ]
    folders = daily_load.LoadFolders.under(str(tmp_path))

    def verify_load(result_df):
        expected = run_reference_query(query_name, data)
        assert_same_rows(result_df, expected)
        expected_backlog = run_reference_query("backlog_remaining", data).drop_columns(
            "days_waiting"
        )
        backlog_df = daily_load.Backlog(spark, folders.backlog).read()
        assert_same_rows(
            backlog_df,
            [row for row in to_records(expected_backlog) if row["feed"] == feed_name],
        )
        audit_rows = to_records(get_commit_audit_log(spark, folders.audit).read())
        assert (
            sum(row["size"] for row in audit_rows)
            == expected.num_rows * expected.num_columns
        )
        return len(audit_rows)

    return lambda run_date: load(*inputs, run_date, folders), verify_load


def test_incremental_loads_and_rerun_match_single_load(feed):
    run_load, verify_load = feed
    run_load(date(2014, 4, 28))
    run_load(queries.DEFAULT_RUN_DATE)
    assert verify_load(run_load(queries.DEFAULT_RUN_DATE)) == 2


@pytest.mark.parametrize("completed_writes", [1, 2, 3, 4])
def test_interrupted_load_recovers_on_rerun(feed, completed_writes):
    run_load, verify_load = feed
    with pytest.raises(JobInterrupted), stop_at_write(completed_writes):
        run_load(queries.DEFAULT_RUN_DATE)
    assert verify_load(run_load(queries.DEFAULT_RUN_DATE)) == 1


def make_landed_data(spark, feed, run_date, fetches):
    """Build a feed's raw data as of ``run_date`` from (code, day in April, value) fetches."""
    landed_fetches = [
        (code, f"2014-04-{day}", value)
        for code, day, value in fetches
        if date(2014, 4, day) <= run_date
    ]
    if feed == "indicators":
        rows = [
            make_reply(3 * i + call_no, call_no, {"BPS": value}, fetched_at, code=code)
            for i, (code, fetched_at, value) in enumerate(landed_fetches)
            for call_no in (1, 2, 3)
        ]
        return make_dataframe(spark, "indicator_vectors", rows)
    rows = [
        {
            "fetch_id": fetch_id,
            "file_name": code,
            "fetched_at": parse_utc_timestamp(fetched_at),
            "body": VALID_BODY.replace("1.5", value),
        }
        for fetch_id, (code, fetched_at, value) in enumerate(landed_fetches)
    ]
    return make_dataframe(spark, "statement_docs", rows)


def make_april_calendar_and_quotes(spark, codes, last_bar_date, lag=0):
    """Build a calendar with codes due on April 20 and corrections on April 21, plus stocks and quotes through ``last_bar_date``."""
    dates = {
        "actual_disclosure_date": f"2014-04-{20 - lag}",
        "supplementary_disclosure_date": f"2014-04-{21 - lag}",
    }
    return (
        make_dataframe(
            spark,
            "disclosure_calendar",
            [{"code": code, "report_date": Q1} | dates for code in codes],
        ),
        make_dataframe(spark, "stock", [{"code": code} for code in codes]),
        make_dataframe(
            spark,
            "daily_bars",
            [{"code": CODE, "bar_date": last_bar_date, "paused": False}],
        ),
    )


@pytest.mark.parametrize(
    ("feed", "load", "column"),
    [
        ("indicators", daily_load.load_indicators, "bps"),
        ("statements", daily_load.load_statements, "quick_ratio"),
    ],
)
def test_late_arriving_correction_is_applied(spark, tmp_path, feed, load, column):
    folders = daily_load.LoadFolders.under(str(tmp_path))
    fetches = [(CODE, 20, "1"), (CODE, 22, "2")]
    stored_values = []
    for run_date in (date(2014, 4, day) for day in (20, 21, 22)):
        due_date_inputs = make_april_calendar_and_quotes(
            spark, [CODE], run_date - timedelta(1), due_dates.PUBLICATION_LAG_DAYS[feed]
        )
        stored_values += to_sorted_tuples(
            load(
                *due_date_inputs,
                make_landed_data(spark, feed, run_date, fetches),
                run_date,
                folders,
            ),
            column,
        )
    assert stored_values == [(1.0,), (1.0,), (2.0,)]
    assert daily_load.Backlog(spark, folders.backlog).read().isEmpty()
    audit_rows = to_sorted_tuples(
        get_commit_audit_log(spark, folders.audit).read(), "load_date", "row_count"
    )
    assert [row_count for _, row_count in audit_rows] == [1, 0, 1]


def test_same_day_runs_audit_each_row_once(spark, tmp_path):
    folders = daily_load.LoadFolders.under(str(tmp_path))
    run_date = date(2014, 4, 20)
    codes = [CODE, "000002.SZ"]
    due_date_inputs = make_april_calendar_and_quotes(spark, codes, date(2014, 4, 19))
    for fetched_codes in (codes[:1], codes):
        replies_df = make_landed_data(
            spark, "indicators", run_date, [(code, 20, "1") for code in fetched_codes]
        )
        daily_load.load_indicators(*due_date_inputs, replies_df, run_date, folders)
    assert (
        to_sorted_tuples(
            get_commit_audit_log(spark, folders.audit).read(), "load_date", "size"
        )
        == [(run_date, 39)] * 2
    )


def test_watch_list_load_stores_queues_and_audits_only_watched_codes(spark, tmp_path):
    run_date = date(2014, 4, 30)
    codes = [CODE, "000002.SZ", "000003.SZ", "000004.SZ"]
    watch_lists = make_dataframe(
        spark,
        "watch_lists",
        [
            {"list_id": list_id, "code": code}
            for list_id in (1, 2)
            for code in codes[:2]
        ],
    )
    feeds = ("indicators", "statements")
    source_dfs = (
        make_landed_data(spark, feed, run_date, [(CODE, 20, "1"), (codes[2], 20, "3")])
        for feed in feeds
    )
    load_watched_codes(
        watch_lists,
        *make_april_calendar_and_quotes(spark, codes, date(2014, 4, 19)),
        *source_dfs,
        run_date,
        str(tmp_path),
    )
    for folders in (
        daily_load.LoadFolders.under(f"{tmp_path}/{feed}") for feed in feeds
    ):
        assert to_sorted_tuples(
            daily_load.get_quarterly_table(spark, folders.table).read(), "code"
        ) == [(CODE,)]
        assert to_sorted_tuples(
            daily_load.Backlog(spark, folders.backlog).read(), "code"
        ) == [(codes[1],)]
        assert to_sorted_tuples(
            get_commit_audit_log(spark, folders.audit).read(), "row_count"
        ) == [(1,)]


def test_due_list_deduplicates_entries_and_writes_one_header_per_file(
    spark, data, tmp_path
):
    inputs = [
        read_table(spark, data, name)
        for name in ("disclosure_calendar", "stock", "daily_bars")
    ]
    due_list_log = due_dates.get_due_list_log(spark, f"{tmp_path}/not/there/yet")
    for run_date in (
        date(2014, 4, 20),
        queries.DEFAULT_RUN_DATE,
        queries.DEFAULT_RUN_DATE,
    ):
        due_list_log.append_new(due_dates.find_due_entries(*inputs, run_date))
    assert_same_rows(
        due_list_log.read(), run_reference_query("disclosure_due_list", data)
    )
    files = list(Path(due_list_log.path).glob("feed=*/period=*/*.csv"))
    assert files and all(
        file.read_text().count("due_date,code,report_date") == 1 for file in files
    )


def test_quarterly_row_uses_latest_valid_reply_per_call(spark):
    reply_rows = [
        make_reply(1, 1, {"BPS": "1", "DA": "8"}),
        make_reply(2, 1, {"FINANSTATETYPE": " bank", "FCFF": "NaN", "BPS": " 2.5e0 "}),
        make_reply(3, 1, {"BPS": "3"}, "2014-04-21T10:00", error_code=7),
        make_reply(4, 1, {"BPS": "4"}, "2014-04-21T10:00", vals=["4", "5"]),
        make_reply(5, 2, {"ROETTM": "12.5", "EPSTTM": "--"}),
        make_reply(6, 3, {None: "9"}),
        make_reply(7, 1, {"BPS": "1"}, code="000002.SZ"),
    ]
    quarterly_df = replies.build_quarterly_rows(
        make_dataframe(spark, "indicator_vectors", reply_rows * 2)
    )
    columns = (
        "code",
        "bps",
        "depre_amort",
        "cb_type",
        "fcff",
        "roe_ttm",
        "eps_ttm",
        "cfo_ttm",
    )
    assert to_sorted_tuples(quarterly_df, *columns) == [
        (CODE, 2.5, None, " bank", None, 0.125, None, None)
    ]


def test_replies_are_shuffled_before_explode_and_skewed_quarter_is_preaggregated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replies, "CROWDED_QUARTER_REPLIES", 50, raising=False)
    indicators = [f"I{i}" for i in range(20)]
    regular_rows = [
        make_reply(n, 1, dict.fromkeys(indicators, "1"), code=f"{n:06}.SH")
        for n in range(100)
    ]
    skewed_rows = [
        make_reply(n, 1, dict.fromkeys(indicators, str(n))) for n in range(100, 1100)
    ]
    replies_df = read_table(
        spark,
        write_tables(tmp_path, indicator_vectors=regular_rows + skewed_rows),
        "indicator_vectors",
    )
    latest_values = replies.get_latest_values(replies_df)
    assert to_sorted_tuples(latest_values.groupBy("raw_value").count()) == [
        ("1", 100 * 20),
        ("1099", 20),
    ]
    assert sum(count_shuffle_records(latest_values)) < 500


# Synthetic response bodies, most of them deliberately malformed.
BODY_VALIDATION_CASES = [
    (None, "not_json"),
    ("", "not_json"),
    ("<html>busy</html>", "not_json"),
    (VALID_BODY[:-1], "not_json"),
    (VALID_BODY + " x", "not_json"),
    (VALID_BODY + "}", "not_json"),
    (VALID_BODY + "]", "not_json"),
    (VALID_BODY + "," + VALID_BODY, "not_json"),
    (VALID_BODY + VALID_BODY, "not_json"),
    (VALID_BODY + '],"checksum":1}', "not_json"),
    (VALID_BODY + '],"more":[1', "not_json"),
    (VALID_BODY.replace('"', "'"), "not_json"),
    ('{"a": NaN}', "not_json"),
    ("null", "no_quarterly"),
    ("17", "no_quarterly"),
    (f"[{VALID_BODY}]", "no_quarterly"),
    ('{"error": "quota used up"}', "no_quarterly"),
    ('{"financials": {"quarterly": ["Fiscal Year"]}}', "no_quarterly"),
    ('{"financials": {"quarterly": "{}"}}', "no_quarterly"),
    (make_response_body({}), "no_items"),
    (
        make_response_body({"Fiscal Year": ["2014-03"], "Quick Ratio": ["1"]}),
        "no_items",
    ),
    (make_response_body({"fiscal year": ["2014-03"], "a": [], "b": []}), "no_items"),
    (make_response_body({"Fiscal Year": [], "a": None, "b": [None]}), "usable"),
    (json.dumps(json.loads(VALID_BODY), indent=2) + "\n", "usable"),
    (VALID_BODY, "usable"),
]


def test_scan_classifies_malformed_documents(spark):
    scan = documents.scan_documents(
        make_statement_docs(spark, *(body for body, _ in BODY_VALIDATION_CASES))
    )
    assert to_sorted_tuples(scan, "fetch_id", "status") == [
        (fetch_id, status) for fetch_id, (_, status) in enumerate(BODY_VALIDATION_CASES)
    ]
    assert to_sorted_tuples(
        scan.filter("is_current"), "fetch_id", "item_count", "quarter_count"
    ) == [(len(BODY_VALIDATION_CASES) - 1, 1, 1)]


def test_non_array_item_does_not_affect_other_items(spark):
    malformed_body = make_response_body(
        {
            "Fiscal Year": ["2014-03"],
            "Note": "none",
            "Days Payable": {"a": 1},
            "Quick Ratio": ["1.5"],
        }
    )
    quarterly_df = documents.pivot_statement_items(
        documents.get_latest_documents(make_statement_docs(spark, malformed_body))
    )
    assert to_sorted_tuples(quarterly_df, "report_date", "quick_ratio", "days_p") == [
        (Q1, 1.5, None)
    ]


def test_folder_scan_classifies_documents_like_table_scan(spark, data, tmp_path):
    (tmp_path / "may").mkdir()
    (tmp_path / "may" / "000001.SZ_quarterly.json").write_text(
        VALID_BODY, encoding="utf-8-sig"
    )
    (tmp_path / "000002.SZ_quarterly.json").write_bytes(b"\xff\xfe\x00")
    (tmp_path / "may" / "000003.SZ failed+100%.json").touch()
    scan = queries.statement_folder_scan(spark, data, files=str(tmp_path))
    assert to_sorted_tuples(scan, "code", "status", "is_current") == [
        (CODE, "usable", True),
        ("000002.SZ", "not_json", False),
        ("000003.SZ", "not_json", False),
    ]


def test_statement_row_takes_all_values_from_last_entry_of_latest_document(spark):
    older_body = make_response_body(
        {
            "Fiscal Year": ["2013-12", "2014-03"],
            "Quick Ratio": ["1", "2"],
            "Days Payable": ["3", "4"],
        }
    )
    newer_body = make_response_body(
        {
            "Fiscal Year": ["2014-01", "2014-02", "2014-13", None, "2014-04"],
            "Quick Ratio ": ["5", "No Debt", "7", "8", "9", "10"],
            "Common Stock": ["1", "2.5", "3", "4", "0"],
            "Operating Margin %": ["1", "12.5"],
        }
    )
    quarterly_df = documents.pivot_statement_items(
        documents.parse_valid_documents(
            make_statement_docs(spark, older_body, newer_body, "{")
        )
    )
    assert to_sorted_tuples(
        quarterly_df,
        "report_date",
        "fetch_id",
        "quick_ratio",
        "days_p",
        "common_s",
        "operating_margin",
    ) == [
        (date(2013, 12, 31), 0, 1.0, 3.0, None, None),
        (Q1, 1, None, None, 2_500_000.0, 0.125),
        (date(2014, 6, 30), 1, 9.0, None, None, None),
    ]


def test_book_value_is_effective_next_day_and_older_quarter_never_overrides_newer(
    spark,
):
    reply_rows = [
        make_reply(1, 1, {"BPS": "1"}, "2014-04-01T23:59"),
        make_reply(
            2, 1, {"BPS": "2"}, "2014-04-02T00:00", report_date=date(2013, 12, 31)
        ),
        make_reply(3, 1, {"BPS": "3"}, "2014-04-03T00:00"),
        make_reply(4, 1, {"BPS": "None"}, "2014-04-04T00:00"),
    ]
    bars = [
        {"code": CODE, "bar_date": date(2014, 4, day), "paused": day == 2}
        for day in (1, 2, 2, 3, 4, 5)
    ]
    joined_df = join_point_in_time_book_value(
        make_dataframe(spark, "daily_bars", bars),
        make_dataframe(spark, "indicator_vectors", reply_rows),
    )
    assert [bps for _, bps in to_sorted_tuples(joined_df, "bar_date", "bps")] == [
        None,
        1.0,
        1.0,
        3.0,
        3.0,
    ]
