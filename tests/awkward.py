"""Small edge-case input tables with frequent ties, gaps, duplicates, nulls and malformed values.

All data is synthetic, including the access keys and the corrupted responses.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from itertools import product
from random import Random

from tests.support import day, hour

# Includes IDs that differ only in case or whitespace, and two that sort differently by code point than in UTF-16.
COINS = [
    "zorvanth",
    "Zorvanth",
    "zorvanth ",
    "",
    " ",
    "17",
    "a'b",
    "é",
    "～",
    "\U0001f600",
    "flat",
    "pegged",
]
SYMBOLS = ["abc", "ABC", "abc ", "xyz", "É", "é", "", None]
NAMES = ["One", "one", "Two\nlines", 'Quote "q"', "", None]
EDGE_CASE_NUMBERS = [None, 0.0, -3.0, math.nan, math.inf, -math.inf, 1e-9, 1e7]
EDGE_CASE_IDS = [
    None,
    "",
    0,
    0.0,
    False,
    True,
    17,
    -4,
    2.5,
    [],
    {},
    ["x"],
    [None],
    {"slug": "x"},
    "0",
    "false",
    "[]",
]
VALID_AMOUNTS = [
    None,
    False,
    True,
    "",
    [],
    {},
    0,
    -7,
    1e21,
    2.5e-9,
    "12.5",
    " 3.5 ",
    "-1e3",
    ".5",
    "7.",
]
INVALID_AMOUNTS = [
    "n/a",
    "1,204.5",
    " ",
    "true",
    "[]",
    "1d",
    "0x1p3",
    [1],
    [None],
    {"usd": 1},
]
NON_OBJECT_VALUES = [None, 7, "text", '{"id": "quoted"}', True, [], [{"id": "inner"}]]
NON_ARRAY_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[]"',
    '{"id": "x"}',
    "<html>",
    '[{"id": "x"',
    "[] []",
    "[]]",
    "[],1",
]
VALID_TIMESTAMPS = [
    "2024-03-01T23:59:59.999Z",
    "2024-03-03T01:00:00+02:00",
    "2024-03-05T00:00:00Z",
    "2024-02-29T22:00:00-03:00",
]
INVALID_TIMESTAMPS = [
    None,
    "unknown",
    "2024-03-01",
    "2024-02-30T00:00:00Z",
    "now",
    1709251200,
]

# Placeholder values that feeds send for a missing timestamp.
SENTINEL_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [(1, 1, 2), (1969, 12, 31, 23), (9999, 12, 31, 23, 59, 59)]
]


class RowGenerator(Random):
    """Seeded random row generator for the input tables."""

    def sometimes(
        self, probability: float, alternatives: list, default: object
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def number(self, default: float, edge_case_rate: float = 0.15) -> float | None:
        return self.sometimes(edge_case_rate, EDGE_CASE_NUMBERS, float(default))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def daily_row(
        self,
        coin: str | None,
        day_offset: int,
        price: float,
        symbol: str | None,
        name: str | None,
    ) -> dict:
        return {
            "coin_id": coin,
            "symbol": symbol,
            "name": name,
            "date": day(day_offset),
            "price_usd": self.number(price, 0.06),
            "market_cap_usd": self.number(100 * self.randint(1, 4)),
            "volume_24h_usd": self.number(self.randint(1, 1000)),
            "price_change_24h_pct": self.number(self.gauss(0, 2)),
            "source": self.choice(["market_api", "manual", None]),
        }

    def daily_market(self) -> list[dict]:
        rows = []
        for coin in COINS + [f"chain{n}" for n in range(8)]:
            price = 10.0
            labels = (self.choice(SYMBOLS), self.choice(NAMES))
            first_day, last_day = (
                (-80, 25)
                if coin in COINS[::2]
                else sorted(self.sample(range(-80, 25), 2))
            )
            for day_offset in range(first_day, last_day + 1):
                stable_prices = {"flat": 0.1, "pegged": self.choice([0.99, 1, 1.01])}
                price = stable_prices.get(coin, price * self.choice([0.8, 1, 1.25]))
                labels = self.sometimes(
                    0.03, [(self.choice(SYMBOLS), self.choice(NAMES))], labels
                )
                if day_offset != -40 and self.random() > 0.06:
                    row = self.daily_row(coin, day_offset, round(price, 6), *labels)
                    rows.append(row | {"ingested_at": self.choice([hour(0), None])})
        return rows + [{"coin_id": "never priced", "date": day(40)}]

    def daily_metrics(self, silver_rows: list[dict]) -> list[dict]:
        existing_rows = self.sample(silver_rows, len(silver_rows) // 3) + [
            {"coin_id": c, "date": day(-40)} for c in ("flat", "gone")
        ]
        return [
            row
            | {
                "ma_7": self.number(0.1),
                "ma_30": self.number(0.1),
                "updated_at": hour(0),
            }
            for row in existing_rows
        ]

    def market_loads(self) -> list[dict]:
        rows = []
        for load_id in self.sample(range(100), 60):
            loaded_at = hour(self.randint(0, 4))
            for _ in range(self.randint(1, 5)):
                coin = self.sometimes(0.04, [None], self.choice([*COINS[:4], "new"]))
                day_offset = self.choice(range(-80, 41, 20))
                row = self.daily_row(
                    coin,
                    day_offset,
                    self.randint(8, 12),
                    self.choice(SYMBOLS),
                    self.choice(NAMES),
                )
                row["date"] = self.sometimes(0.04, [None], row["date"])
                rows.append(
                    row
                    | {"row_id": len(rows), "load_id": load_id, "loaded_at": loaded_at}
                )
        for load_id, sentinel_date in enumerate([date.min, date.max], 100):
            row = {
                "coin_id": "new",
                "date": sentinel_date,
                "price_usd": 2.0,
                "loaded_at": SENTINEL_TIMESTAMPS[0],
            }
            rows.append(row | {"row_id": len(rows), "load_id": load_id})
        return self.with_copies(rows)

    def market_records(self) -> list[dict]:
        rows = []
        for record_id in self.sample(range(-50, 2000), 700):
            received_at = hour(
                self.choice([self.randint(0, 150) / 2, self.randint(200, 260)])
            )
            delay = timedelta(
                hours=self.choice([0, 0, 0.5, 2, 24, -1, 2000]),
                microseconds=self.choice([0, 0, 1]),
            )
            row = {
                "record_id": record_id,
                "dt": self.sometimes(0.4, [day(0)], received_at.date()),
                "received_at": received_at,
                "id": self.sometimes(0.7, [*COINS, None], "zorvanth"),
                "symbol": self.choice(SYMBOLS),
                "name": self.choice(NAMES),
                "current_price": self.number(self.choice([90, 95, 100, 105, 110, 121])),
                "market_cap": self.number(self.choice([1000, 1100]), 0.4),
                "total_volume": self.number(self.randint(1, 9)),
                "high_24h": self.number(110),
                "low_24h": self.number(95),
                "circulating_supply": self.number(10),
                "roi": self.choice(
                    [None, {}, {"times": self.number(2, 0.5), "currency": "usd"}]
                ),
                "last_updated": self.sometimes(0.05, [None], received_at - delay),
            }
            rows.append(row)
        rare_coin_rows = [
            {
                "record_id": 3000 + n,
                "id": f"rare{n}",
                "market_cap": self.number(n % 3, 0.4),
            }
            for n in range(25)
        ]
        missing_id_row = {"record_id": 4000, "dt": day(20)}
        sentinel_timestamp_rows = [
            {
                "record_id": 2**63 - n,
                "id": "17",
                "current_price": n,
                "received_at": received_ts,
                "last_updated": updated_ts,
            }
            for n, (received_ts, updated_ts) in enumerate(
                product(SENTINEL_TIMESTAMPS, repeat=2), 1
            )
        ]
        tied_timestamp_rows = [
            {
                "record_id": 5000 + n,
                "id": self.choice(COINS),
                "current_price": 100 + n,
                "last_updated": hour(7),
            }
            for n in range(80)
        ]
        edge_case_rows = [
            *rare_coin_rows,
            missing_id_row,
            *sentinel_timestamp_rows,
            *tied_timestamp_rows,
        ]
        return self.with_copies(
            rows
            + [{"dt": day(1), "received_at": hour(0)} | row for row in edge_case_rows]
        )

    def element(self, coin: str) -> object:
        fields = {
            "id": self.sometimes(0.2, EDGE_CASE_IDS, coin),
            "symbol": self.choice([*SYMBOLS, 404, True]),
            "name": self.choice(NAMES),
            "market_cap_rank": self.choice([1, 2.0, 2.5, "3", True, None, 1e30]),
            "roi": self.choice(
                [
                    None,
                    [],
                    "x",
                    {"times": 1.5, "currency": 5},
                    {"times": "1", "currency": "usd"},
                ]
            ),
            "last_updated": self.sometimes(
                0.3, INVALID_TIMESTAMPS, self.choice(VALID_TIMESTAMPS)
            ),
            "Odd field.name": {"id": "inner"},
            "ID": "shouting",
        }
        for amount_field in (
            "current_price",
            "market_cap",
            "total_volume",
            "price_change_percentage_24h",
        ):
            valid_amount = self.sometimes(0.4, VALID_AMOUNTS, self.uniform(1, 20))
            fields[amount_field] = self.sometimes(0.02, INVALID_AMOUNTS, valid_amount)
        return self.sometimes(
            0.15,
            NON_OBJECT_VALUES,
            {name: value for name, value in fields.items() if self.random() > 0.1},
        )

    def payload(self) -> str | None:
        elements = [
            self.element(coin) for coin in self.choices(COINS, k=self.randint(0, 5))
        ]
        text = json.dumps(
            elements, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.sometimes(
            0.25,
            NON_ARRAY_PAYLOADS,
            self.choice(["", " \r\n"]) + text + self.choice(["", "\n"]),
        )

    def fetches(self) -> tuple[list[dict], list[dict]]:
        fetch_log, responses = [], []
        for fetch_id in [*range(-3, 220), 2**40, 2**62]:
            watchlist_id = self.randint(0, 14)
            dt = day(self.choice([-1, 0, 1, 3, 4]))
            fetch = {"fetch_id": fetch_id, "watchlist_id": watchlist_id, "dt": dt}
            requested_at = hour(self.randint(0, 5))
            timestamp_strings = [
                requested_at.isoformat(),
                requested_at.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
                "yesterday",
                "",
            ]
            entry = {
                "mode": self.choice(["api", "api", "mock", "MOCK"]),
                "requested_at_utc": self.sometimes(
                    0.5, timestamp_strings, timestamp_strings[0]
                ),
                "loaded_from": self.choice([None, "/saved/one.json"]),
                "coins": self.choice([None, [], [None, "17"], COINS[:6]]),
                "status_code": self.choice([200, 200, 399, 400, 429, 500, None]),
                "url": self.choice(
                    [
                        None,
                        "",
                        "https://host.example/v1",
                        "https://host.example/v1?key=MADE-UP?x",
                    ]
                ),
            }
            latency = timedelta(
                hours=self.choice([-1, 0, 0.5, 1]), microseconds=self.choice([0, 0, 1])
            )
            if self.random() > 0.1:
                fetch_log.append(fetch | entry)
            if self.random() > 0.2:
                responses.append(
                    fetch
                    | {"landed_at": requested_at + latency, "payload": self.payload()}
                )
        return self.with_copies(fetch_log), responses

    def watchlists(self) -> list[dict]:
        shared_coin_lists = [None, [], [None], COINS, COINS[::-1] * 2]
        return [
            {
                "watchlist_id": watchlist_id,
                "vs_currency": self.sometimes(0.3, ["USD", "eur", None], "usd"),
                "coin_ids": self.sometimes(
                    0.4, shared_coin_lists, self.choices([*COINS, "unknown", None], k=8)
                ),
            }
            for watchlist_id in range(2, 40)
        ]

    def events(self) -> list[dict]:
        rows = [
            {
                "event_id": self.randint(0, 3),
                "ts": self.sometimes(
                    0.05, [None], hour(self.randint(0, 40) * 23.5).replace(tzinfo=None)
                ),
                "user_id": self.choice([1, 2, None]),
                "value": self.number(self.randint(1, 9), 0.05),
            }
            for _ in range(400)
        ]
        return self.with_copies(rows)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = RowGenerator(seed)
    silver_rows, (fetch_log, responses) = generator.daily_market(), generator.fetches()
    return {
        "daily_market": silver_rows,
        "daily_metrics": generator.daily_metrics(silver_rows),
        "market_loads": generator.market_loads(),
        "market_records": generator.market_records(),
        "market_snapshots": responses,
        "fetch_log": fetch_log,
        "watchlists": generator.watchlists(),
        "events": generator.events(),
    }
