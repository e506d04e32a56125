"""Test the command-line interface."""

import shutil

import pytest

from ledgerloom import cli
from ledgerloom.catalog import QUERIES
from ledgerloom.plans.loans.ingest import write_export
from ledgerloom.plans.statements.daily_load import get_quarterly_table
from ledgerloom.sources.versioned_table import VersionedTable
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    to_sorted_tuples,
)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(
        "backtest --prices p --output o --indicators epv median_ps".split()
    ).indicators == ["epv", "median_ps"]
    assert parse("backtest-pools --data d --output o --cash 50".split()).cash == 50.0
    assert parse("number-loans --export e --output o --splittable".split()).splittable
    assert (
        parse(
            "stream-events --job dice --source s --output o --progress p --buckets 64".split()
        ).buckets
        == 64
    )
    with pytest.raises(SystemExit):
        parse("load-indicators --data d --output o".split())


def test_query_writes_parquet(spark, data, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "watch_list_fetch_symbols",
            "--data",
            data,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_reference_query("watch_list_fetch_symbols", data),
    )


def test_load_indicators_writes_quarterly_table(spark, data, tmp_path):
    cli.main(
        [
            "load-indicators",
            "--data",
            data,
            "--output",
            str(tmp_path),
            "--today",
            "2014-09-02",
        ]
    )
    loaded_df = (
        get_quarterly_table(spark, f"{tmp_path}/table").read().drop("fetch_stamp")
    )
    assert_same_rows(loaded_df, run_reference_query("quarterly_indicator_load", data))


def test_stream_events_handles_empty_source_then_new_file(
    spark, data, tmp_path, capsys
):
    (tmp_path / "source").mkdir()
    path_options = [
        f"--{name}={tmp_path}/{name}" for name in ("source", "output", "progress")
    ]
    cli.main(["stream-events", "--job", "membership", *path_options])
    assert "Nothing has landed" in capsys.readouterr().out

    shutil.copy(f"{data}/bot_events.parquet", tmp_path / "source")
    cli.main(
        [
            "stream-events",
            "--job",
            "membership",
            "--files-per-batch",
            "1",
            *path_options,
        ]
    )
    assert "@chatroom" in capsys.readouterr().out


def test_backtest_pools_reads_commission_schedule_from_csv(spark, data, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "after,buy_rate,sell_rate,minimum_fee\n,0.01,0.02,1\n2012-01-01,0,0,0\n"
    )
    options = [
        "--data",
        data,
        "--output",
        f"{tmp_path}/out",
        "--commissions",
        f"{tmp_path}/rates.csv",
    ]
    cli.main(["backtest-pools", "--report", "positions", *options])
    positions_df = VersionedTable(spark, f"{tmp_path}/out").read()
    rates_df = positions_df.selectExpr("buy_date > '2012-01-01'", "buy_rate").distinct()
    assert to_sorted_tuples(rates_df) == [(False, 0.01), (True, 0.0)]


def test_assign_segments_applies_saved_model_to_new_data(spark, tmp_path):
    for name, amounts in (("known", [1.0, 2.0, 100.0]), ("new", [99.0])):
        loans = [
            {"line_no": n, "cust_id": int(amount), "loan_amt": amount}
            for n, amount in enumerate(amounts)
        ]
        write_export(make_dataframe(spark, "loan_details", loans), f"{tmp_path}/{name}")
    cli.main(
        [
            "fit-segments",
            "--export",
            f"{tmp_path}/known",
            "--output",
            f"{tmp_path}/fit",
            "--k",
            "2",
        ]
    )
    cli.main(
        f"assign-segments --model {tmp_path}/fit/model --export {tmp_path}/new --output {tmp_path}/use".split()
    )
    train_segments_df, new_segments_df = (
        VersionedTable(spark, f"{tmp_path}/{name}/segments").read()
        for name in ("fit", "use")
    )
    assert to_sorted_tuples(new_segments_df, "cluster") == to_sorted_tuples(
        train_segments_df.filter("cust_id = 100"), "cluster"
    )
