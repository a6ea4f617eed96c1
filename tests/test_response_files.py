"""Tests for loading responses from saved files and date-partitioned stores. All test data is synthetic."""

import gzip
import json

import pytest

from quotelake.errors import (
    InvalidRequestError,
    InvalidSavedResponseError,
    MissingPayloadError,
)
from quotelake.plans.imports import import_folders, read_imported_rows
from quotelake.plans.lake import (
    BROKEN_METADATA,
    DOCUMENT_REQUESTS,
    MANIFEST,
    REJECTED_RESPONSES,
    REPLAYED,
)
from quotelake.plans.saved_responses import replay_saved_responses, run_daily_from_file
from quotelake.sources import file_trees
from quotelake.sources.response_files import read_dated_files
from tests.support import (
    day,
    read_all_files,
    make_df,
    hour,
    make_log_entry,
    quotes,
    values,
)


@pytest.fixture
def saved(tmp_path):
    responses_dir = tmp_path / "saved responses"
    responses_dir.mkdir()
    (responses_dir / "a+b.json").write_text(json.dumps(quotes(a=1, b="2.5"), indent=2))
    (responses_dir / "object.json").write_text('{"error": "made up"}')
    return responses_dir


def make_replay_log_entry(fetch_id, path, coins=None):
    return make_log_entry(
        fetch_id,
        day(fetch_id),
        mode="mock",
        status_code=None,
        loaded_from=str(path),
        coins=coins,
    )


def test_replay_loads_all_records_regardless_of_requested_coins(spark, lake, saved):
    path = saved / "a+b.json"
    entries = [
        make_replay_log_entry(1, path, ["a", None, "c"]),
        make_replay_log_entry(2, f"file://{path}"),
        make_log_entry(3),
    ]
    replay_saved_responses(
        lake, make_df(spark, "fetch_log", entries + entries), str(saved)
    )
    assert values(
        lake.table(REPLAYED).read(), "date", "coin_id", "price_usd", "requested"
    ) == [
        (day(1), "a", 1.0, True),
        (day(1), "b", 2.5, False),
        (day(2), "a", 1.0, False),
        (day(2), "b", 2.5, False),
    ]
    manifest = values(
        lake.table(MANIFEST).read([day(1)]), "mode", "loaded_from", "coins"
    )
    assert manifest == [("mock", str(saved / "a+b.json"), ["a", None, "c"])]


def test_replay_reports_error_for_missing_or_non_array_file(spark, lake, saved, caplog):
    fetch_log_df = make_df(
        spark,
        "fetch_log",
        [
            make_replay_log_entry(1, saved / "absent.json"),
            make_replay_log_entry(2, saved / "object.json"),
        ],
    )
    with pytest.raises(InvalidSavedResponseError):
        replay_saved_responses(lake, fetch_log_df, str(saved), strict=True)
    replay_saved_responses(lake, fetch_log_df, str(saved))
    assert values(lake.table(REJECTED_RESPONSES).read(), "fetch_id", "verdict") == [
        (1, "missing"),
        (2, "not_array"),
    ]
    assert "ERROR" in [record.levelname for record in caplog.records]


def test_daily_job_runs_from_saved_file(lake, saved):
    assert (
        run_daily_from_file(lake, str(saved / "a+b.json"), day(5), ["c"]).rows_upserted
        == 2
    )
    assert values(lake.gold.read(), "coin_id", "date", "ma_7") == [
        ("a", day(5), 1.0),
        ("b", day(5), 2.5),
    ]
    assert values(lake.table(DOCUMENT_REQUESTS).read(), "mode", "requested_ids") == [
        ("mock", ["c"])
    ]


@pytest.mark.parametrize(
    ("name", "coins", "error"),
    [
        ("absent.json", ["a"], InvalidSavedResponseError),
        ("object.json", ["a"], InvalidSavedResponseError),
        ("a+b.json", [], InvalidRequestError),
    ],
)
def test_invalid_replay_writes_nothing(lake, saved, name, coins, error):
    with pytest.raises(error):
        run_daily_from_file(lake, str(saved / name), day(0), coins)
    assert not lake.silver.exists()


def import_response_files(lake, root):
    return import_folders(
        lake,
        read_dated_files(lake.spark, str(root), "market.json", "meta.json"),
        hour(0),
    )


def test_import_tolerates_corrupt_and_missing_files(lake, tmp_path):
    def make_metadata(hour_offset):
        entry = {
            "mode": "api",
            "requested_at_utc": hour(hour_offset).isoformat(),
            "url": "/a?key=MADE-UP",
        }
        return json.dumps(entry, indent=1)

    partitions = {
        (1, 0): (quotes(a=1), make_metadata(5)),
        (2, 0): (quotes(a=2, b=2), make_metadata(4)),
        (1, 1): (quotes(a=3, b=3), make_metadata(6)[:-9]),
        (2, 1): (quotes(a=4), None),
        (1, 2): (None, make_metadata(7)),
        (2, 2): ({"error": "made up"}, "[1]"),
    }
    for (watchlist_id, day_offset), (payload, metadata) in partitions.items():
        partition_dir = (
            tmp_path
            / "stores"
            / f"watchlist_id={watchlist_id}"
            / f"dt={day(day_offset)}"
        )
        partition_dir.mkdir(parents=True)
        for filename, text in (
            ("market.json", payload and json.dumps(payload, indent=1)),
            ("meta.json", metadata),
        ):
            if text:
                (partition_dir / filename).write_text(text)
    original_files = read_all_files(tmp_path / "stores")

    assert import_response_files(lake, tmp_path / "stores") == import_response_files(
        lake, tmp_path / "stores"
    )
    assert values(
        read_imported_rows(lake),
        "date",
        "coin_id",
        "price_usd",
        "watchlist_id",
        "requested_at",
        "url",
    ) == [
        (day(0), "a", 1.0, 1, hour(5), "/a"),
        (day(0), "b", 2.0, 2, hour(4), "/a"),
        (day(1), "a", 4.0, 2, None, None),
        (day(1), "b", 3.0, 1, None, None),
    ]
    expected_metadata_errors = [
        (1, day(1), "unreadable"),
        (2, day(1), "absent"),
        (2, day(2), "unreadable"),
    ]
    assert values(lake.table(BROKEN_METADATA).read()) == expected_metadata_errors
    assert values(lake.table(REJECTED_RESPONSES).read(), "watchlist_id", "verdict") == [
        (1, "missing"),
        (2, "not_array"),
    ]
    assert read_all_files(tmp_path / "stores") == original_files


def test_import_fails_without_any_responses(lake, saved):
    with pytest.raises(MissingPayloadError):
        import_response_files(lake, saved)


@pytest.fixture
def stores(tmp_path):
    for watchlist_id in range(5):
        partition_dir = (
            tmp_path / "stores" / f"watchlist_id={watchlist_id}" / f"dt={day(0)}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "market.json").write_text(f"[{watchlist_id}]")
    return tmp_path / "stores"


def test_mounted_stores_are_listed_in_tasks_not_during_planning(spark, stores):
    responses_df = read_dated_files(spark, str(stores), "market.json", "meta.json")
    assert responses_df.inputFiles() == []
    assert values(responses_df, "watchlist_id", "payload") == [
        (n, f"[{n}]") for n in range(5)
    ]


def test_remote_stores_are_listed_in_batches(spark, stores, tmp_path, monkeypatch):
    (stores / "old [copy]" / f"dt={day(1)}").mkdir(parents=True)
    (stores / "old [copy]" / f"dt={day(1)}" / "market.json").write_text("[5]")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./stores", stores.as_uri()
    )
    original_scan, file_counts = file_trees._scan, []

    def counting_scan(*args):
        files_df = original_scan(*args)
        file_counts.append(len(files_df.inputFiles()))
        return files_df

    monkeypatch.setattr(file_trees, "FOLDERS_PER_READ", 2)
    monkeypatch.setattr(file_trees, "_scan", counting_scan)
    responses_df = read_dated_files(
        spark,
        "viewfs://remote/stores",
        "market.json",
        "meta.json",
        5,
        str(tmp_path / "parts"),
    )
    assert values(responses_df, "watchlist_id", "payload") == [
        (n, f"[{n}]") for n in range(6)
    ]
    assert max(file_counts) == 2


@pytest.mark.parametrize(
    ("name", "found"), [("a.json", 4), ("*.json", 5), ("a.json.gz", 1)]
)
def test_mounted_directory_read_matches_spark_text_reader(spark, tmp_path, name, found):
    contents = {
        "a.json": b"top",
        "x/y/z/deep + 50%/a.json": "two\r\nlines \u20ac\n".encode(),
        "_key=1/a.json": b"\xef\xbb\xbf[]",
        # Deliberately invalid UTF-8.
        "broken/a.json": b"\xff\xfe",
        "empty/a.json": b"",
        "_temporary/a.json": b"hidden",
        "x/.trash/a.json": b"hidden",
        "x/b.json": b"other",
        "x/a.json.gz": gzip.compress(b"packed"),
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    reference_df = spark.read.text(
        str(tmp_path), wholetext=True, recursiveFileLookup=True, pathGlobFilter=name
    )
    expected = values(reference_df.selectExpr(file_trees.FILE_PATH, "hex(value)"))
    assert (
        values(
            file_trees.read_files_by_name(spark, str(tmp_path), name).selectExpr(
                "file", "hex(text)"
            )
        )
        == expected
    )
    assert len(expected) == found
