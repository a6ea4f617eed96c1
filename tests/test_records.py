"""Tests for serializing polled records to JSON documents and serving requests from those records."""

import json
import math
from datetime import datetime
from itertools import batched
from random import Random

import pytest

from quotelake.errors import InvalidRequestError
from quotelake.plans import queries
from quotelake.plans.lake import RECORD_PAGES
from quotelake.plans.records import compact, export_records, paginate_records
from quotelake.plans.requests import handle_request, get_listing_page
from quotelake.plans.silver import load_documents
from quotelake.schemas import DAILY_ROW, SOURCE_FIELDS
from quotelake.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    hour,
    make_record,
    settings,
    measure_shuffle_bytes,
    values,
)

MARKET_CAPS = {
    "nan": math.nan,
    "b": 5.0,
    "none": None,
    "top": math.inf,
    "a": 5.0,
    "negative": -1.0,
    "c": 4.0,
}


@pytest.fixture(scope="module")
def market(spark):
    latest_rows = [
        make_record(n, coin, 1.0, 1, market_cap=cap)
        for n, (coin, cap) in enumerate(MARKET_CAPS.items())
    ]
    return make_df(
        spark,
        "market_records",
        [*latest_rows, make_record(99, "c", 1.0, 0, market_cap=1e9)],
    )


def nullify_non_finite(value):
    if isinstance(value, dict):
        return {
            key: nullify_non_finite(nested_value) for key, nested_value in value.items()
        }
    return None if isinstance(value, float) and not math.isfinite(value) else value


def with_instants(element):
    timestamp_fields = (
        name
        for name, data_type in SOURCE_FIELDS.items()
        if data_type == "timestamp" and element[name]
    )
    return element | {
        name: datetime.fromisoformat(element[name]) for name in timestamp_fields
    }


def test_records_round_trip_through_serialized_pages(spark, data_dir):
    records_by_id = {
        row["record_id"]: row
        for row in read_input(spark, data_dir, "market_records").toArrow().to_pylist()
    }
    expected = []
    for dt in sorted({row["dt"] for row in records_by_id.values()}):
        record_ids = sorted(
            record_id for record_id, row in records_by_id.items() if row["dt"] == dt
        )
        for start in range(0, len(record_ids), 200):
            page = record_ids[start : start + 200]
            elements = [
                nullify_non_finite(
                    {name: records_by_id[n][name] for name in SOURCE_FIELDS}
                )
                for n in page
            ]
            expected.append(
                (dt, start // 200 + 1, len(page), page[0], page[-1], elements)
            )

    pages = values(queries.serialize_snapshots(spark, data_dir))
    assert [
        (*metadata, list(map(with_instants, json.loads(payload))))
        for *metadata, payload in pages
    ] == expected


def test_pagination_shuffles_records_once(spark):
    rng = Random(0)
    rows = [
        make_record(n, "a", 1.0, name=rng.randbytes(500).hex()) for n in range(1000)
    ]
    records_df = make_df(spark, "market_records", rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        single_shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: records_df.repartition("dt")
        )
        assert (
            measure_shuffle_bytes(spark, lambda: paginate_records(records_df))
            < 1.5 * single_shuffle_bytes
        )


def test_page_numbers_per_date_are_consecutive_across_runs_despite_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("quotelake.plans.records.PAGES_PER_RUN", 2)
    ids_by_day = {0: [n**3 for n in range(-20, 30)], 1: list(range(100, 112)), 2: [7]}
    rows = [
        make_record(n, "a", 1.0, 24 * day_offset)
        for day_offset, ids in ids_by_day.items()
        for n in ids
        for _ in range(1 + n % 3)
    ]
    pages_df = paginate_records(
        make_df(spark, "market_records", rows[::-1]), page_size=3
    )
    assert values(pages_df.drop("payload")) == [
        (day(day_offset), page_number, len(page), page[0], page[-1])
        for day_offset, ids in ids_by_day.items()
        for page_number, page in enumerate(batched(ids, 3), 1)
    ]


def test_loading_pages_into_silver_matches_compacted_records(spark, lake):
    records_df = make_df(
        spark,
        "market_records",
        [make_record(n, f"coin{n % 3}", n or None, n, name='"\n') for n in range(40)],
    )
    documents_df = paginate_records(records_df, page_size=3).selectExpr(
        "last_record_id AS fetch_id",
        "1L AS watchlist_id",
        "dt",
        "timestamp(dt) AS landed_at",
        "payload",
    )
    load_documents(lake, documents_df, hour(0))
    assert_same_rows(
        lake.silver.read().select(*DAILY_ROW), compact(records_df).drop("versions")
    )


def test_reexporting_a_date_overwrites_all_of_its_pages(spark, lake):
    export_records(
        lake,
        make_df(
            spark,
            "market_records",
            [make_record(n, "a", 1.0, 10 * n) for n in range(4)],
        ),
        page_size=1,
    )
    export_records(
        lake, make_df(spark, "market_records", [make_record(7, "a", 1.0)]), page_size=1
    )
    assert values(lake.table(RECORD_PAGES).read(), "dt", "page", "first_record_id") == [
        (day(0), 1, 7),
        (day(1), 1, 3),
    ]


def test_consecutive_pages_have_no_overlaps_or_gaps(market):
    rows = [
        row
        for page in (1, 2, 3, 4)
        for row in values(get_listing_page(market, page, 3), "position", "coin_id")
    ]
    assert rows == list(enumerate(["top", "a", "b", "c", "negative", "nan", "none"], 1))


def test_request_returns_known_coins_on_one_page(market):
    assert values(
        handle_request(market, ["c", "unknown", "A", "b"]), "position", "coin_id"
    ) == [(1, "b"), (2, "c")]


@pytest.mark.parametrize(
    "arguments",
    [([],), (["a"], "eur"), (["a"], "usd", 0)],
    ids=["ids", "currency", "page"],
)
def test_invalid_request_is_rejected(market, arguments):
    with pytest.raises(InvalidRequestError):
        handle_request(market, *arguments)
