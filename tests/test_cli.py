"""Test the CLI end to end, from arguments to written tables and printed output."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from quotelake import catalog, cli
from quotelake.plans.lake import MANIFEST
from tests.support import (
    day,
    make_load_row,
    make_log_entry,
    make_price_rows,
    quotes,
    make_record,
    make_response,
    values,
    write_table,
)


@pytest.fixture
def run(spark, lake, tmp_path, monkeypatch, capsys):
    """Provide a command runner that expands LAKE and INPUTS to ``--lake`` and ``--inputs`` and returns stdout."""
    inputs = {
        "market_snapshots": [
            make_response(1, [*quotes(a=2), None]),
            make_response(2, quotes(a=3), day(2)),
        ],
        "fetch_log": [make_log_entry(1), make_log_entry(2, day(2))],
        "daily_market": make_price_rows("a", [1.0], -1),
        "market_loads": [make_load_row(1, "a", 0, 6.0)],
        "market_records": [
            make_record(1, "small", 1.0, market_cap=1.0),
            make_record(2, "large", 1.0, market_cap=2.0),
        ],
    }
    for name, rows in inputs.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command, status=0):
        command = command.replace("LAKE", f"--lake {lake.root}").replace(
            "INPUTS", f"--inputs {tmp_path}"
        )
        assert cli.main(shlex.split(command)) == status
        return capsys.readouterr().out

    return run_command


def test_lake_lifecycle_end_to_end(run, lake, tmp_path):
    run(f"create LAKE --large --silver-from {tmp_path}/daily_market.parquet")
    report = run("daily LAKE INPUTS --date 2024-03-01")
    assert (
        report
        == "1 rows upserted for 1 keys; 2 gold rows written; responses refused: none\n"
    )
    assert "no row for 2024-03-02" in run("catch-up LAKE INPUTS --first 2024-03-02")
    assert run("correct LAKE INPUTS") == "1 rows upserted for 1 keys; 0 loads refused\n"
    assert values(lake.gold.read(), "date", "return_1d_pct") == [
        (day(-1), None),
        (day(0), 500.0),
        (day(2), -50.0),
    ]
    assert "500.0" in run(
        "sql LAKE 'SELECT max(return_1d_pct) FROM gold JOIN silver USING (coin_id, date)'"
    )
    run("manifest LAKE INPUTS --last 2024-03-01")
    assert values(lake.table(MANIFEST).read(), "fetch_id") == [(1,)]
    assert run("quarantine LAKE") == "1 elements quarantined\n"
    assert f"{lake.silver.path}/write=00000001" in run("superseded LAKE")

    run("rebuild LAKE")
    run("gold LAKE --full")
    assert values(lake.gold.read(), "date", "price_usd") == [
        (day(-1), 1.0),
        (day(0), 2.0),
        (day(2), 3.0),
    ]


def test_withdraw_reverts_load_and_backfill_reports_gaps(run, lake, tmp_path):
    run(f"create LAKE --silver-from {tmp_path}/daily_market.parquet")
    run("correct LAKE INPUTS")
    assert run("withdraw 1 LAKE INPUTS") == "1 deleted\n"
    run("daily LAKE INPUTS --date 2024-03-03")
    assert run("backfill LAKE INPUTS") == "2 open\n"
    assert values(lake.gold.read(), "date", "ma_7") == [(day(-1), 1.0), (day(2), 2.0)]


def test_failed_command_logs_error_and_exits_with_status_1(run, caplog):
    run("daily LAKE INPUTS --date 2024-03-02", status=1)
    assert "there is no payload for 2024-03-02" in caplog.text
    run("query validate_requests INPUTS", status=1)
    assert "watchlists.parquet" in caplog.text


def test_imports_and_replays_responses_from_files(run, lake, tmp_path):
    response_path = tmp_path / "store" / "dt=2024-03-01" / "market.json"
    response_path.parent.mkdir(parents=True)
    response_path.write_text(json.dumps(quotes(a=4)))
    run(f"import-files {tmp_path}/store LAKE")
    run(f"replay {response_path} LAKE --date 2024-03-02 --coins a b")
    assert values(lake.gold.read(), "date", "return_1d_pct") == [
        (day(0), None),
        (day(1), 0.0),
    ]


def test_stream_output_is_queryable_with_sql(run):
    run("stream board LAKE INPUTS")
    assert "large" in run("sql LAKE 'SELECT coin_id FROM quote_board'")


def test_list_prints_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == catalog.QUERIES.keys()
