"""End-to-end job tests: reruns, rejections, interruptions and recovery. The malformed payloads are synthetic."""

import pytest

from quotelake.errors import MissingPayloadError, EmptyLoadError
from quotelake.plans.bronze import land_responses
from quotelake.plans.daily import run_backfill, rebuild, run_daily
from quotelake.plans.lake import DOCUMENT_REQUESTS, REJECTED_RESPONSES, Lake
from tests.support import (
    Stopped,
    day,
    read_all_files,
    make_df,
    hour,
    make_log_entry,
    quotes,
    make_response,
    stop_before_publishing,
    values,
)

RESPONSES = [
    make_response(1, quotes(a=10), day(-1)),
    make_response(2, quotes(a=99, b=1)),
    make_response(3, quotes(a=20), watchlist_id=2),
    make_response(4, "<html>", watchlist_id=2),
    make_response(5, quotes(a="n/a"), day(1)),
    make_response(6, quotes(a=30), day(3)),
]
EXPECTED_GOLD = [
    ("a", day(-1), None, 10.0),
    ("a", day(0), 100.0, 15.0),
    ("a", day(3), 50.0, 20.0),
    ("b", day(0), None, 1.0),
]


@pytest.fixture(scope="module")
def fetches(spark):
    log_entries = [
        make_log_entry(row["fetch_id"], row["dt"], watchlist_id=row["watchlist_id"])
        for row in RESPONSES
    ]
    return make_df(spark, "market_snapshots", RESPONSES), make_df(
        spark, "fetch_log", log_entries
    )


def read_gold_rows(lake):
    return values(lake.gold.read(), "coin_id", "date", "return_1d_pct", "ma_7")


def test_daily_run_populates_all_layers_and_returns_report(lake, fetches):
    report = run_daily(lake, *fetches, day(0), hour(30))
    assert (
        str(report)
        == "3 rows upserted for 2 keys; 2 gold rows written; responses refused: 1 bad_json"
    )
    assert values(lake.bronze.read(), "fetch_id") == [(2,), (3,)]
    assert values(lake.table(DOCUMENT_REQUESTS).read(), "fetch_id", "requested_at") == [
        (2, hour(2)),
        (3, hour(3)),
    ]
    assert values(
        lake.silver.read(), "coin_id", "price_usd", "source", "ingested_at", "origin_id"
    ) == [
        ("a", 20.0, "market_api", hour(30), 3),
        ("b", 1.0, "market_api", hour(30), 2),
    ]
    assert values(lake.gold.read(), "coin_id", "ma_30", "updated_at") == [
        ("a", 20.0, hour(30)),
        ("b", 1.0, hour(30)),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_daily_runs_are_idempotent_and_order_independent(
    spark, tmp_path, fetches, large
):
    lake = Lake(spark, str(tmp_path), large)
    for day_offset in (0, 3, -1, 0):
        run_daily(lake, *fetches, day(day_offset))
    assert read_gold_rows(lake) == EXPECTED_GOLD


@pytest.mark.parametrize(
    ("number", "error"), [(1, EmptyLoadError), (2, MissingPayloadError)]
)
def test_empty_date_fails_before_writing_gold(lake, fetches, number, error):
    with pytest.raises(error):
        run_daily(lake, *fetches, day(number))
    assert lake.gold.current().number == 0


def test_backfill_reports_empty_dates_and_continues(lake, fetches):
    report = run_backfill(lake, *fetches)
    assert (report.rows_upserted, report.keys_written, report.empty_dates) == (
        5,
        4,
        (day(1), day(2)),
    )
    assert values(lake.table(REJECTED_RESPONSES).read(), "fetch_id", "verdict") == [
        (4, "bad_json"),
        (5, "bad_amount"),
    ]
    assert read_gold_rows(lake) == EXPECTED_GOLD


def test_backfill_respects_date_range(lake, fetches):
    assert run_backfill(lake, *fetches, first=day(2), last=day(4)).empty_dates == (
        day(2),
        day(4),
    )
    assert read_gold_rows(lake) == [("a", day(3), None, 30.0)]


@pytest.mark.parametrize("table", ["bronze", "document_requests", "silver", "gold"])
def test_rerun_recovers_from_any_interrupted_write(lake, fetches, table):
    run_backfill(lake, *fetches, last=day(-1))
    with stop_before_publishing(table), pytest.raises(Stopped):
        run_backfill(lake, *fetches)
    assert read_gold_rows(lake) == EXPECTED_GOLD[:1]
    assert lake.silver.read().count() == (4 if table == "gold" else 1)
    run_backfill(lake, *fetches)
    assert read_gold_rows(lake) == EXPECTED_GOLD


def test_next_daily_run_refreshes_stale_gold_after_interruption(lake, fetches):
    run_daily(lake, *fetches, day(0))
    with stop_before_publishing("gold"), pytest.raises(Stopped):
        run_daily(lake, *fetches, day(-1))
    run_daily(lake, *fetches, day(3))
    assert read_gold_rows(lake) == EXPECTED_GOLD


def test_rebuild_requires_only_bronze_and_does_not_modify_it(lake, fetches):
    land_responses(lake, fetches[0])
    bronze_files = read_all_files(lake.bronze.path)
    report = rebuild(lake)
    assert (report.refused, report.empty_dates) == ({"bad_amount": 1}, (day(1),))
    assert read_gold_rows(lake) == EXPECTED_GOLD
    assert read_all_files(lake.bronze.path) == bronze_files
