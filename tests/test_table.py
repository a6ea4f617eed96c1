"""Tests for keyed tables: upserts, key constraints and atomic writes."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quotelake.errors import ConcurrentWriteError, KeyViolationError, LakeError
from quotelake.operators.merge import latest_per_key, upsert
from quotelake.plans import queries
from quotelake.plans.lake import SILVER, Lake
from quotelake.schemas import DAILY_ROW, INPUTS
from quotelake.sources import versions
from quotelake.sources.folders import Folder
from quotelake.sources.inputs import read_input
from quotelake.sources.table import Table, TableSpec
from tests.support import (
    Stopped,
    assert_same_rows,
    day,
    read_all_files,
    make_df,
    hour,
    make_price_rows,
    stop_before_publishing,
    values,
    write_table,
)

PRICES_SCHEMA = "coin_id string, date date, price_usd double"
NULLABLE_SMALL_INTS = st.none() | st.integers(0, 2)
KEYED_ROWS = st.dictionaries(
    st.integers(0, 7),
    st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS),
)


@pytest.fixture(params=["by month", "by day"])
def silver(request, spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "silver"),
        replace(SILVER, by_month=request.param == "by month"),
    )


def read_prices(table):
    return values(table.read(), "coin_id", "date", "price_usd")


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(stored=KEYED_ROWS, incoming=KEYED_ROWS, only_newer=st.booleans())
def test_upsert_matches_row_by_row_merge(spark, stored, incoming, only_newer):
    def get_ordering_value(row):
        return -1 if row[2] is None else row[2]

    expected = dict(stored)
    for key, row in incoming.items():
        if key not in stored:
            expected[key] = row
        elif not only_newer or get_ordering_value(row) >= get_ordering_value(
            stored[key]
        ):
            expected[key] = (row[0], stored[key][1], row[2])

    def to_df(rows):
        return make_df(
            spark,
            "key int, value int, source int, age int",
            [(key, *row) for key, row in rows.items()],
        )

    merged_df = upsert(
        to_df(stored),
        to_df(incoming),
        ["key"],
        ["source"],
        ["age"] if only_newer else [],
    )
    assert_same_rows(merged_df, to_df(expected))


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    df = make_df(
        spark,
        "key int, at int, a int, b int",
        [(1, 1, 10, 20), (1, 2, None, 21), (1, None, 12, 22)],
    )
    assert values(latest_per_key(df, ["key"], ["at"], n="count(1)")) == [
        (1, 2, None, 21, 3)
    ]


def test_upsert_overwrites_with_nulls_but_preserves_source(spark, silver):
    stored = [
        row | {"source": "first", "ingested_at": hour(9)}
        for row in make_price_rows("a", [1.0, 2.0])
    ]
    incoming = [
        row | {"source": "second", "ingested_at": hour(1)}
        for row in make_price_rows("a", [None, 3.0], 1)
    ]
    assert silver.upsert(make_df(spark, "daily_market", stored)) == 2
    for _ in range(2):
        assert silver.upsert(make_df(spark, "daily_market", incoming)) == 2
        assert values(silver.read(), "date", "price_usd", "source", "ingested_at") == [
            (day(0), 1.0, "first", hour(9)),
            (day(1), None, "first", hour(1)),
            (day(2), 3.0, "second", hour(1)),
        ]


def test_reads_and_writes_prune_partitions(spark, silver):
    silver.upsert(
        make_df(
            spark,
            PRICES_SCHEMA,
            [("a", day(-1), 1.0), ("a", day(0), 2.0), ("a", day(1), 3.0)],
        )
    )
    february_files = silver.read([day(-1)]).inputFiles()
    silver.upsert(make_df(spark, PRICES_SCHEMA, [("a", day(0), 5.0)]))
    assert silver.read([day(-1)]).inputFiles() == february_files
    assert not set(february_files) & set(silver.read([day(0)]).inputFiles())
    assert values(silver.read([day(0)]), "price_usd") == [(5.0,)]
    assert (day(-1),) not in values(silver.written_since(1), "date")


@pytest.mark.parametrize("write", [Table.upsert, Table.insert_new])
@pytest.mark.parametrize(
    "row", [(None, day(0), 1.0), ("c", None, 1.0), ("b", day(0), 2.0)]
)
def test_null_or_duplicate_key_rejects_entire_batch(spark, lake, write, row):
    invalid_df = make_df(spark, PRICES_SCHEMA, [("b", day(0), 2.0), row])
    with pytest.raises(KeyViolationError):
        write(lake.silver, invalid_df)
    write(lake.silver, make_df(spark, PRICES_SCHEMA, [("a", day(0), 1.0)]))
    with pytest.raises(KeyViolationError):
        write(lake.silver, invalid_df)
    assert read_prices(lake.silver) == [("a", day(0), 1.0)]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, silver):
    stored = [("a", day(-1), 1.0), ("a", day(0), 2.0)]
    silver.upsert(make_df(spark, PRICES_SCHEMA, stored))
    with pytest.raises(PySparkException, match="task lost"):
        silver.upsert(
            silver.read().selectExpr(
                "coin_id", "date", "double(raise_error('task lost')) AS price_usd"
            )
        )
    doubled_df = silver.read().selectExpr(
        "coin_id", "date", "2 * price_usd AS price_usd"
    )
    with stop_before_publishing("silver"), pytest.raises(Stopped):
        silver.upsert(doubled_df)
    assert read_prices(silver) == stored
    silver.upsert(doubled_df)
    assert read_prices(silver) == [("a", day(-1), 2.0), ("a", day(0), 4.0)]


def test_second_concurrent_commit_fails(spark, lake):
    def merge_with_concurrent_write(_stored_df, incoming_df):
        lake.silver.upsert(make_df(spark, PRICES_SCHEMA, [("quick", day(0), 1.0)]))
        return incoming_df

    with pytest.raises(ConcurrentWriteError):
        lake.silver.merge(
            make_df(spark, PRICES_SCHEMA, [("slow", day(0), 2.0)]),
            merge_with_concurrent_write,
        )
    assert read_prices(lake.silver) == [("quick", day(0), 1.0)]


def test_upsert_rejects_rows_outside_declared_dates(spark, silver):
    with pytest.raises(LakeError, match="outside"):
        silver.upsert(make_df(spark, PRICES_SCHEMA, [("a", day(-1), 1.0)]), [day(0)])
    assert read_prices(silver) == []


def test_empty_upsert_is_noop(spark, silver):
    silver.upsert(make_df(spark, PRICES_SCHEMA, [("a", day(0), 1.0)]))
    empty_df = silver.read().filter("price_usd < 0")
    assert [silver.upsert(empty_df), silver.upsert(empty_df, [day(0)])] == [0, 0]
    assert read_prices(silver) == [("a", day(0), 1.0)]


def test_existing_data_is_read_in_place_and_never_modified(spark, silver, tmp_path):
    existing_dir = tmp_path / "existing"
    write_table(
        existing_dir / "part.parquet",
        "daily_market",
        make_price_rows("a", [1.0, 2.0, 3.0], -1),
    )
    original_files = read_all_files(existing_dir)
    silver.create(str(existing_dir)).upsert(
        make_df(spark, PRICES_SCHEMA, [("a", day(0), 5.0)])
    )
    silver.insert_new(
        make_df(spark, PRICES_SCHEMA, [("a", day(-1), 9.0), ("b", day(-1), 6.0)])
    )
    assert read_prices(silver) == [
        ("a", day(-1), 1.0),
        ("a", day(0), 5.0),
        ("a", day(1), 3.0),
        ("b", day(-1), 6.0),
    ]
    assert read_all_files(existing_dir) == original_files


def test_create_fails_when_source_path_is_missing(lake, tmp_path):
    with pytest.raises(LakeError, match="does not exist"):
        lake.silver.create(str(tmp_path / "nowhere"))
    assert not lake.silver.exists()


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(LakeError, match="path"):
        Lake(spark, str(tmp_path / "lake[1]")).create_tables()


def test_compaction_merges_appends_and_supersedes_old_folders(spark, silver):
    for price, coins in enumerate(["a", "ab", "bc"]):
        silver.insert_new(
            make_df(
                spark, PRICES_SCHEMA, [(coin, day(0), float(price)) for coin in coins]
            )
        )
    uncompacted_df = silver.read()
    expected = [("a", day(0), 0.0), ("b", day(0), 1.0), ("c", day(0), 2.0)]
    assert [Path(path).name for path in silver.superseded()] == [
        "00000001.json",
        "00000002.json",
    ]
    assert [silver.compact(), silver.compact()] == [1, 0]
    assert (
        read_prices(silver)
        == values(uncompacted_df, "coin_id", "date", "price_usd")
        == expected
    )
    [compacted_file] = silver.read().inputFiles()
    superseded_folders = [path for path in silver.superseded() if Path(path).is_dir()]
    assert len(superseded_folders) == 3
    assert not any(folder in compacted_file for folder in superseded_folders)


def test_latest_version_lookup_avoids_directory_listing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version_number in range(20):
        versions.publish(folder, versions.Version(True, number=version_number))
    with mock.patch.object(Folder, "last_matching", side_effect=AssertionError):
        assert versions.read_latest_version(folder).number == 19
    assert len(versions.list_stale_version_files(folder)) == versions.VERSIONS_PER_HINT
    folder.write_text(versions.VERSION_HINT_PATH, "")
    assert versions.read_latest_version(folder).number == 19


def test_unpartitioned_table_supports_upsert_and_insert(spark, lake):
    table = lake.table(
        TableSpec("plain", {"key": "int", "value": "int"}, keys=("key",))
    )
    table.upsert(make_df(spark, "key int, value int", [(1, 1), (2, 2)]))
    table.upsert(make_df(spark, "key int, value int", [(2, 5)]))
    table.insert_new(make_df(spark, "key int, value int", [(1, 9), (3, 3)]))
    assert values(table.read()) == [(1, 1), (2, 5), (3, 3)]


def test_reopened_lake_preserves_partitioning(spark, tmp_path):
    root = str(tmp_path / "a lake, with spaces")
    Lake(spark, root, large=True).create_tables()
    Lake(spark, root).silver.upsert(make_df(spark, PRICES_SCHEMA, [("a", day(1), 1.0)]))
    reopened = Lake.open(spark, root)
    assert reopened.large
    assert "/date=2024-03-02/" in reopened.silver.read().inputFiles()[0]


def test_gold_upsert_populates_default_updated_at(spark, lake):
    lake.create_tables().gold.upsert(
        make_df(spark, PRICES_SCHEMA, [("a", day(0), 1.0)])
    )
    gold_df = lake.create_tables().gold.read()
    assert dict(gold_df.dtypes) == INPUTS["daily_metrics"]
    assert gold_df.first().updated_at is not None


def test_create_tables_applies_defaults_and_is_idempotent(spark, data_dir):
    created_df = queries.create_tables_with_defaults(spark, data_dir)
    assert created_df.dtypes == list(INPUTS["daily_market"].items())
    assert_same_rows(
        created_df.select(*DAILY_ROW),
        read_input(spark, data_dir, "daily_market").select(*DAILY_ROW),
    )
    [(source, ingested_at)] = values(
        created_df.select("source", "ingested_at").distinct()
    )
    assert source == "market_api"
    assert ingested_at is not None
