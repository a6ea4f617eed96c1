"""Test bronze ingestion of responses and their metadata. The access key and malformed payloads are fake."""

import hashlib
from unittest import mock

import pytest

from quotelake.plans.bronze import (
    archive_responses,
    land_responses,
    read_document_lineage,
    write_manifest,
)
from quotelake.plans.daily import rebuild
from quotelake.plans.lake import MANIFEST, REJECTED_RESPONSES, Lake
from quotelake.sources.inputs import read_input
from quotelake.sources.table import Table
from tests.support import (
    day,
    get_executed_plan,
    read_all_files,
    make_df,
    hour,
    make_log_entry,
    quotes,
    make_response,
    settings,
    values,
)


def land_raw_responses(lake, *responses):
    return land_responses(lake, make_df(lake.spark, "market_snapshots", responses))


@pytest.mark.parametrize(("large", "suffix"), [(False, ".json"), (True, ".json.gz")])
def test_payload_is_stored_verbatim(spark, tmp_path, large, suffix):
    lake = Lake(spark, str(tmp_path), large)
    payload = ' \r\n[ {"id": "café \\u00e9 \U0001f600  ",\n\t"price": 1.50E+1} ]\n'
    land_raw_responses(lake, make_response(1, payload))
    assert values(lake.bronze.read(), "dt", "landed_at", "payload") == [
        (day(0), hour(1), payload)
    ]
    [file] = lake.bronze.read().inputFiles()
    assert "/dt=2024-03-01/" in file
    assert file.endswith(suffix)


def test_rerun_replaces_only_document_with_same_date_and_watchlist(lake):
    land_raw_responses(
        lake,
        make_response(1, quotes(a=1)),
        make_response(2, quotes(a=2), watchlist_id=2),
        make_response(3, quotes(a=3), day(1)),
    )
    other_partition_files = lake.bronze.read([day(1)]).inputFiles()
    land_raw_responses(lake, make_response(4, []))
    assert values(lake.bronze.read(), "fetch_id") == [(2,), (3,), (4,)]
    assert lake.bronze.read([day(1)]).inputFiles() == other_partition_files


def test_invalid_or_stale_response_does_not_overwrite_document(lake):
    land_raw_responses(lake, make_response(2, quotes(a=2)))
    result = land_raw_responses(
        lake,
        make_response(1, quotes(a=1)),
        make_response(3, None),
        make_response(4, "<html>"),
        make_response(5, {"error": 1}),
    )
    assert values(lake.bronze.read(), "fetch_id") == [(2,)]
    assert result.refused == {"missing": 1, "bad_json": 1, "not_array": 1}
    rejected_rows = values(lake.table(REJECTED_RESPONSES).read(), "fetch_id", "verdict")
    assert rejected_rows == [(3, "missing"), (4, "bad_json"), (5, "not_array")]


def test_very_large_payload_round_trips_and_loads(lake):
    payloads = [
        '[{"id": "small"}]',
        "["
        + ", ".join(f'{{"id": {n + 1}, "x": "{"y" * 10**6}"}}' for n in range(25))
        + "]",
    ]
    land_raw_responses(
        lake,
        *(
            make_response(i, payload, watchlist_id=i)
            for i, payload in enumerate(payloads)
        ),
    )
    digests = values(lake.bronze.read().selectExpr("fetch_id", "sha2(payload, 256)"))
    assert digests == [
        (i, hashlib.sha256(payload.encode()).hexdigest())
        for i, payload in enumerate(payloads)
    ]
    assert rebuild(lake).rows_upserted == 26


def test_distinguishes_exceeded_parser_limits_from_malformed_json(lake):
    over_limit = [f'[{{"id": "a", "x": {"7" * 1100}}}]', "[" * 1100 + "]" * 1100]
    malformed = [f'["{"7" * 1100}{"[" * 1100}"', "[" + "[]," * 2000]
    result = land_raw_responses(
        lake,
        *(
            make_response(i, payload)
            for i, payload in enumerate(over_limit + malformed)
        ),
    )
    assert result.refused == {"beyond_limits": 2, "bad_json": 2}


def test_payloads_are_written_with_one_shuffle_and_no_reparsing(
    spark, lake, sample_dir
):
    calls = []

    def capture_plan(_table, df, _dates, **options):
        calls.append((get_executed_plan(df), options))

    with mock.patch.object(Table, "replace_dates", capture_plan):
        land_responses(lake, read_input(spark, sample_dir, "market_snapshots"))
    [(plan, options)] = calls
    plan_outside_cache = (
        plan[: plan.index("InMemoryRelation")] + plan[plan.rindex("Project") :]
    )
    assert (
        options == {"grouped": True}
        and "parseJson" in plan
        and "parseJson" not in plan_outside_cache
    )
    assert plan[: plan.index("Union")].count("Exchange") == 1


@pytest.mark.parametrize(
    ("query", "ids"),
    [
        ("?key=MADE-UP-KEY&grids=x&ids=b%2CA+a,,b&ids=c", ["b", "A a", "", "b"]),
        ("?ids=%C3%A9#ids=x", ["é"]),
        ("?ids=&ids=a", None),
        ("?ids=%zz", None),
        ("", None),
    ],
)
def test_lineage_links_document_to_its_fetch_request(spark, lake, query, ids):
    entries = [
        make_log_entry(1),
        make_log_entry(2, status_code=500, url=f"https://host.example{query}"),
        make_log_entry(3),
    ]
    entries += [entries[1], make_log_entry(4, watchlist_id=2)]
    batches = [
        [make_response(1, []), make_response(4, [], watchlist_id=2)],
        [make_response(2, []), make_response(5, [], watchlist_id=2)],
    ]
    with settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        for responses in batches:
            responses = make_df(
                spark, "market_snapshots", [*responses, make_response(3, "<html>")]
            )
            land_responses(lake, responses, make_df(spark, "fetch_log", entries))
    lineage = values(
        read_document_lineage(lake),
        "fetch_id",
        "logged",
        "status_code",
        "url",
        "requested_ids",
    )
    assert lineage == [
        (2, True, 500, "https://host.example", ids),
        (5, False, None, None, None),
    ]
    assert b"MADE-UP-KEY" not in b"".join(read_all_files(lake.root).values())


def test_rewriting_manifest_date_overwrites_its_entries(spark, lake):
    initial_entries = [
        make_log_entry(1),
        make_log_entry(2, watchlist_id=2),
        make_log_entry(3, day(1)),
        make_log_entry(4, day(2)),
    ]
    write_manifest(lake, make_df(spark, "fetch_log", initial_entries))
    write_manifest(
        lake,
        make_df(
            spark,
            "fetch_log",
            [make_log_entry(0), make_log_entry(5, day(2), status_code=500)],
        ),
    )
    assert values(lake.table(MANIFEST).read(), "fetch_id") == [(0,), (3,)]


def test_archive_stores_each_response_exactly_once(spark, lake):
    responses_df = make_df(
        spark,
        "market_snapshots",
        [make_response(1, None), make_response(2, ""), make_response(3, quotes(a=1))],
    )
    archive_responses(lake, responses_df)
    assert values(archive_responses(lake, responses_df)) == values(responses_df)


def test_manifest_files_exclude_url_query_strings(spark, lake):
    # The access key is fake.
    entry = make_log_entry(1, url="https://host.example/markets?ids=a&key=MADE-UP-KEY")
    with settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        write_manifest(lake, make_df(spark, "fetch_log", [entry, entry]))
    stored_bytes = b"".join(read_all_files(lake.root).values())
    assert b"https://host.example/markets" in stored_bytes
    assert b"MADE-UP-KEY" not in stored_bytes


def test_manifest_keeps_latest_successful_fetch_across_modes(spark, lake):
    write_manifest(
        lake,
        make_df(spark, "fetch_log", [make_log_entry(1), make_log_entry(2, day(1))]),
    )
    replay = make_log_entry(
        3,
        mode="mock",
        status_code=None,
        loaded_from="/saved.json",
        coins=["b", None, "a"],
    )
    failures = [make_log_entry(4, status_code=429), make_log_entry(5, status_code=None)]
    write_manifest(lake, make_df(spark, "fetch_log", [replay, *failures]))
    assert values(
        lake.table(MANIFEST).read(),
        "fetch_id",
        "mode",
        "requested_at",
        "loaded_from",
        "coins",
    ) == [
        (2, "api", hour(2), None, None),
        (3, "mock", hour(3), "/saved.json", ["b", None, "a"]),
    ]
