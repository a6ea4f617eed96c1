"""Test each report against a small example with hand-computed results. The API responses are synthetic."""

import math

import pytest

from quotelake.catalog import QUERIES
from tests.support import (
    day,
    hour,
    make_load_row,
    make_log_entry,
    make_price_rows,
    quotes,
    make_record,
    make_response,
    values,
    write_table,
)


def make_row(coin_id, day_offset, price=None, **overrides):
    return {"coin_id": coin_id, "date": day(day_offset), "price_usd": price} | overrides


def make_labelled_row(coin_id, day_offset, label, price=None):
    return make_row(coin_id, day_offset, price, symbol=label, name=label)


def make_watchlist(watchlist_id, coin_ids, currency="usd"):
    return {"watchlist_id": watchlist_id, "vs_currency": currency, "coin_ids": coin_ids}


def make_quotes_at(*hour_offsets):
    return [{"last_updated": hour(offset).isoformat()} for offset in hour_offsets]


LOADS = [
    *[make_load_row(1, "a", 0, 2.0)] * 2,
    make_load_row(2, "b", 0, 3.0, load_id=1),
    make_load_row(3, "b", 0, 4.0),
    make_load_row(4, "c", 0, 5.0),
    make_load_row(5, "c", 0, 5.0, load_id=4),
    make_load_row(6, None, 0, 6.0),
]
PRE_LOAD_TABLES = {
    "market_loads": LOADS,
    "daily_market": [make_row("a", 0, 1.0), make_row("c", 0, 5.0)],
}
FETCHES = [
    *[make_log_entry(1, status_code=429)] * 2,
    make_log_entry(2, status_code=None),
    make_log_entry(4),
    make_log_entry(5, watchlist_id=2, status_code=500),
    make_log_entry(6, day(1), mode="mock", status_code=None),
]
MARKET = [
    make_row("a", 0, 2.0, market_cap_usd=30.0, volume_24h_usd=1.0),
    make_row("b", 0, 4.0, market_cap_usd=10.0, volume_24h_usd=-1.0),
    make_row("c", 0, 0.0, market_cap_usd=0.0),
    make_row("a", 1, 1.0, market_cap_usd=20.0),
    make_row("b", 1, 8.0, market_cap_usd=20.0),
    make_row("c", 1, 9.0, market_cap_usd=10.0),
]
LINEAGE = [
    make_labelled_row("a", 0, "x", 1.0),
    make_labelled_row("b", 1, "x", 2.0),
    make_labelled_row("b", 2, "y"),
    make_labelled_row("c", 3, "y", 6.0),
]

# Query name -> (input tables, expected rows).
EXAMPLES = {
    "zero_fill_counts": (
        {
            "market_snapshots": [
                make_response(
                    1,
                    [
                        *quotes(a=1, b=None, c="", d=" 2 ", e="n/a"),
                        {"current_price": 1},
                    ],
                )
            ]
        },
        [
            (day(0), "current_price", 1, 0, 1, 1, 1, 1, 2),
            (day(0), "market_cap", 0, 5, 0, 0, 0, 0, 5),
            (day(0), "price_change_percentage_24h", 0, 5, 0, 0, 0, 0, 5),
            (day(0), "total_volume", 0, 5, 0, 0, 0, 0, 5),
        ],
    ),
    "payload_field_profile": (
        {
            "market_snapshots": [
                make_response(1, [{"id": "a", "x": {"y": 1}}, {"id": "b"}]),
                make_response(2, [{"id": "c"}], day(3)),
            ]
        },
        [
            ("id", "string", 3, 2, day(0), day(3), True),
            ("x", "object", 1, 1, day(0), day(0), False),
        ],
    ),
    "misdated_snapshots": (
        {
            "market_snapshots": [
                make_response(1, make_quotes_at(0, 47)),
                make_response(2, make_quotes_at(-1, 5, 48, 49)),
            ]
        },
        [(2, 1, day(0), 4, 1, 2, hour(-1), hour(49))],
    ),
    "refetch_revisions": (
        {
            "market_snapshots": [
                make_response(1, quotes(a=10, b=10, c=0, d=10)),
                make_response(30, quotes(b=12, c=5, d=10.4)),
                make_response(100, quotes(a=None)),
            ]
        },
        [
            ("a", day(0), 1, 100, 4, True, 10.0, 0.0, -100.0),
            ("b", day(0), 1, 30, 1, False, 10.0, 12.0, 20.0),
        ],
    ),
    "request_coverage": (
        {
            "watchlists": [make_watchlist(1, ["a", "a", "B", None])],
            "market_snapshots": [
                make_response(1, quotes(a=1, b=1)),
                make_response(2, [], day(1)),
                make_response(3, "<html>"),
            ],
        },
        [(1, "B", 2, 0, None), (1, "a", 2, 1, day(0))],
    ),
    "fetch_health": (
        {"fetch_log": FETCHES},
        [(day(0), 4, 0, 1, 1, 2, 2, 1, 1), (day(1), 1, 1, 0, 0, 0, 1, 0, 0)],
    ),
    "fetch_retries": (
        {"fetch_log": FETCHES},
        [(1, day(0), 2, 1, 4, 10800.0), (2, day(0), 1, 0, None, None)],
    ),
    "landing_delays": (
        {
            "fetch_log": [make_log_entry(1, watchlist_id=3, status_code=500)],
            "market_snapshots": [
                make_response(25, "<html>"),
                make_response(34, []),
                make_response(26, [], watchlist_id=2),
            ],
        },
        [(day(0), 2, 1, 1, 10.0, hour(34))],
    ),
    "missing_payloads": (
        {
            "fetch_log": FETCHES,
            "market_snapshots": [
                make_response(4, "<html>"),
                make_response(6, None, day(1)),
            ],
        },
        [
            (1, day(1), 1, "not_landed"),
            (2, day(0), 1, "fetch_failed"),
            (2, day(1), 0, "not_requested"),
        ],
    ),
    "load_key_violations": (
        PRE_LOAD_TABLES,
        [
            (4, 5, 4, "c", day(0), "repeated_key", 2),
            (6, 6, 6, None, day(0), "null_key", 1),
        ],
    ),
    "load_row_counts": (
        PRE_LOAD_TABLES,
        [
            (1, 2, True, 1, 1, 2),
            (3, 1, True, 0, 1, 1),
            (4, 2, False, 0, 0, 0),
            (6, 1, False, 0, 0, 0),
        ],
    ),
    "silver_change_feed": (
        PRE_LOAD_TABLES,
        [
            ("a", day(0), "update", "price_usd", 1.0, 2.0, 1),
            ("b", day(0), "insert", None, None, 4.0, 3),
        ],
    ),
    "record_quality_report": (
        {
            "market_records": [
                *[make_record(1, "", 0.0)] * 3,
                make_record(
                    2,
                    "a",
                    5.0,
                    high_24h=4.0,
                    market_cap=100.0,
                    circulating_supply=20.1,
                    last_updated=hour(-25),
                ),
                make_record(
                    3,
                    "a",
                    5.0,
                    market_cap=100.0,
                    circulating_supply=21.0,
                    last_updated=hour(1),
                ),
            ]
        },
        [(day(0), 3, 2, 1, 1, 1, 1, 1, 1)],
    ),
    "reconcile_silver_with_records": (
        {
            "market_records": [
                make_record(1, "a", 104.0),
                make_record(2, "b", 106.0),
                make_record(3, "c", 1.0),
                make_record(4, "d", 1.0),
            ],
            "daily_market": [
                make_row("a", 0, 100.0),
                make_row("b", 0, 100.0),
                make_row("c", 0, 0.0),
                make_row("e", 0, 2.0),
                make_row("e", 1),
            ],
        },
        [
            ("b", day(0), "differs", 106.0, 100.0),
            ("c", day(0), "no_silver_price", 1.0, 0.0),
            ("d", day(0), "only_raw", 1.0, None),
            ("e", day(0), "only_silver", None, 2.0),
        ],
    ),
    "series_gaps": (
        {
            "daily_market": [
                make_row("a", 0, 1.0),
                make_row("a", 1),
                make_row("a", 5, 2.0),
            ]
        },
        [("a", day(2), day(4), 3, None, 2.0)],
    ),
    "price_spikes": (
        {"daily_market": make_price_rows("a", [1.0, 2.0, 0.0, 50.0, 3.0, 4.0])},
        [("a", day(3), 50.0, 2.5, 20.0)],
    ),
    "frozen_prices": (
        {
            "daily_market": make_price_rows(
                "a", [1.0] * 4 + [2.0, 2.0, 0.0, 2.0, 2.0, 2.0]
            )
        },
        [("a", day(4), day(9), 5, 2.0, True)],
    ),
    "reported_change_mismatch": (
        {
            "daily_market": [
                make_row("a", n, 2.0**n, price_change_24h_pct=pct)
                for n, pct in enumerate([9, 99.5, 0, 97])
            ]
        },
        [("a", 2, 1, 3.0, day(3))],
    ),
    "gold_drift_audit": (
        {
            "daily_market": make_price_rows("a", [100.0] * 3),
            "daily_metrics": [
                make_row("a", n, 100.0, ma_7=100.0, ma_30=ma)
                for n, ma in ((0, 100.5), (1, 102), (9, 1))
            ],
        },
        [("a", 1, 1, 1, 1, day(1))],
    ),
    "validate_requests": (
        {
            "watchlists": [
                make_watchlist(1, ["b", "a", "b"]),
                make_watchlist(2, []),
                make_watchlist(3, [None]),
                make_watchlist(4, ["a"], "USD"),
            ]
        },
        [
            (1, "ok", "b,a,b", 3, 1),
            (2, "no_ids", None, None, 0),
            (3, "null_id", None, None, 0),
            (4, "bad_currency", None, None, 0),
        ],
    ),
    "watchlist_market_page": (
        {
            "watchlists": [
                make_watchlist(1, ["a", "b", "a", "unknown"]),
                make_watchlist(2, ["a"], "eur"),
            ],
            "market_records": [
                make_record(1, "a", 1.0, market_cap=9.0),
                make_record(2, "a", 2.0),
                make_record(3, "b", 3.0, market_cap=1.0),
            ],
        },
        [(1, "a", 2, None, 2.0, None), (1, "b", 1, None, 3.0, 1.0)],
    ),
    "price_trend_forecast": (
        {
            "daily_market": [make_row("a", 2 * n, 4.0**n) for n in range(10)]
            + make_price_rows("young", [1.0] * 9)
        },
        [("a", 10, day(18), 2.0, 2.0**25)],
    ),
    "calendar_filled_metrics": (
        {
            "daily_market": [
                make_row("a", 0, 2.0),
                make_row("a", 1, 0.0),
                make_row("a", 3, 6.0),
                make_row("a", 4),
            ]
        },
        [
            ("a", day(0), 2.0, 0, None, 2.0, 2.0),
            ("a", day(1), 2.0, 1, 0.0, 2.0, 2.0),
            ("a", day(2), 2.0, 2, 0.0, 2.0, 2.0),
            ("a", day(3), 6.0, 0, 200.0, 3.0, 3.0),
        ],
    ),
    "moving_average_crossovers": (
        {"daily_market": make_price_rows("a", [10.0] * 29 + [9.0, 32.0])},
        [("a", day(30), "above", 32.0, 13.0, 10.7)],
    ),
    "trailing_returns": (
        {
            "daily_market": [
                make_row("a", 0, 1.0),
                make_row("a", 6, 2.0),
                make_row("a", 30, 5.0),
            ]
        },
        [
            ("a", day(0), 1.0, None, None, None),
            ("a", day(6), 2.0, None, None, None),
            ("a", day(30), 5.0, 150.0, 400.0, None),
        ],
    ),
    "rolling_volatility": (
        {
            "daily_market": make_price_rows("a", [1.0, math.e, 1.0])
            + make_price_rows("a", [1.0, 1.0], 31)
        },
        [
            ("a", day(1), 1, None),
            ("a", day(2), 2, math.sqrt(2 * 365)),
            ("a", day(32), 1, None),
        ],
    ),
    "max_drawdown": (
        {
            "daily_market": make_price_rows("a", [8.0, 8.0, 2.0, 0.0, 2.0, 8.0, 4.0])
            + make_price_rows("rising", [1.0, 2.0])
        },
        [("a", 75.0, day(0), day(2), day(5)), ("rising", 0.0, None, None, None)],
    ),
    "period_price_bars": (
        {
            "daily_market": [
                make_row("a", -1, 2.0),
                make_row("a", 0, 1.0, volume_24h_usd=7.0),
                make_row("a", 1, 3.0, volume_24h_usd=-1.0),
            ]
        },
        [
            ("a", "month", day(-29), 2.0, 2.0, 2.0, 2.0, 1, None),
            ("a", "month", day(0), 1.0, 3.0, 1.0, 3.0, 2, 7.0),
            ("a", "week", day(-4), 2.0, 3.0, 1.0, 3.0, 3, 7.0),
        ],
    ),
    "top_movers": (
        {"daily_market": MARKET},
        [(day(1), "gainer", 1, "b", 8.0, 100.0), (day(1), "loser", 1, "a", 1.0, -50.0)],
    ),
    "market_daily_summary": (
        {"daily_market": MARKET},
        [
            (day(0), 3, 40.0, 1.0, 0, 0, "a", 75.0),
            (day(1), 3, 50.0, 0.0, 1, 1, "a", 40.0),
        ],
    ),
    "market_cap_ranks": (
        {"daily_market": MARKET},
        [
            ("a", day(0), 1, 75.0, None),
            ("a", day(1), 1, 40.0, 0),
            ("b", day(0), 2, 25.0, None),
            ("b", day(1), 1, 40.0, 1),
            ("c", day(1), 3, 20.0, None),
        ],
    ),
    "market_cap_index": (
        {"daily_market": MARKET},
        [(day(0), 0, 1.0, 100.0), (day(1), 2, 0.875, 87.5)],
    ),
    "watchlist_returns": (
        {
            "watchlists": [make_watchlist(1, ["a", "b", "b", "c"])],
            "daily_market": [*MARKET, make_row("a", 2, 2.0), make_row("b", 2, 99.0)],
        },
        [(1, day(1), 2, 1.25, 125.0), (1, day(2), 1, 2.0, 250.0)],
    ),
    "watchlist_correlations": (
        {
            "watchlists": [
                make_watchlist(1, ["b", "a"]),
                make_watchlist(2, ["a", "b", "a", "young"]),
            ],
            "daily_market": make_price_rows("a", [1, 2] * 11)
            + make_price_rows("b", [3, 1] * 11)
            + make_price_rows("young", [1] * 20),
        },
        [("a", "b", 2, 21, -1.0)],
    ),
    "coin_label_history": (
        {
            "daily_market": [
                make_labelled_row("a", n, label)
                for n, label in ((0, "x"), (1, None), (2, "x"), (5, "X"), (6, "x"))
            ]
        },
        [
            ("a", 1, "x", "x", day(0), day(4), 2),
            ("a", 2, "X", "X", day(5), day(5), 1),
            ("a", 3, "x", "x", day(6), None, 1),
        ],
    ),
    "symbol_collisions": (
        {
            "daily_market": [
                make_labelled_row("a", 0, "X"),
                make_row("b", 0, symbol="x", market_cap_usd=1.0),
                make_labelled_row("c", 0, "x "),
            ]
        },
        [("a", "x", 2, None, False), ("b", "x", 2, 1.0, True)],
    ),
    "coin_lineage_groups": (
        {"daily_market": [*LINEAGE, make_labelled_row("d", 0, "X")]},
        [
            ("a", "a", 3, "c"),
            ("b", "a", 3, "c"),
            ("c", "a", 3, "c"),
            ("d", "d", 1, "d"),
        ],
    ),
    "stitched_metrics": (
        {"daily_market": LINEAGE},
        [
            ("c", day(0), "a", 1.0, None, 1.0, 1.0),
            ("c", day(1), "b", 2.0, 100.0, 1.5, 1.5),
            ("c", day(3), "c", 6.0, 200.0, 3.0, 3.0),
        ],
    ),
}


def roughly(row):
    return tuple(
        pytest.approx(value) if isinstance(value, float) else value for value in row
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    input_tables, expected = EXAMPLES[name]
    for table_name, rows in input_tables.items():
        write_table(tmp_path / f"{table_name}.parquet", table_name, rows)
    assert values(QUERIES[name](spark, str(tmp_path))) == list(map(roughly, expected))
