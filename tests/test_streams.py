"""Test that streams match their reference SQL regardless of file order, batch boundaries and restarts."""

from dataclasses import dataclass
from random import Random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from quotelake import catalog
from quotelake.plans.lake import GOLD, REJECTED_RESPONSES, SILVER, Lake
from quotelake.sources.inputs import input_path
from quotelake.sources.table import TableSpec
from quotelake.streaming import runner, sql, tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    quotes,
    make_record,
    run_sql,
    stop_before_publishing,
    values,
    write_table,
)


@dataclass(frozen=True)
class StreamCase:
    """A stream's output table, its reference SQL, and the tables each micro-batch writes, in write order."""

    result: TableSpec
    statement: str
    writes: tuple[TableSpec, ...]


STREAM_CASES = {
    "responses": StreamCase(
        SILVER, sql.SILVER_FROM_RESPONSES, (REJECTED_RESPONSES, SILVER)
    ),
    "corrections": StreamCase(GOLD, sql.CORRECTED_GOLD, (SILVER, GOLD)),
    "board": StreamCase(tables.QUOTE_BOARD, sql.LATEST_QUOTES, (tables.QUOTE_BOARD,)),
    "quotes": StreamCase(
        tables.DISTINCT_QUOTES, sql.DISTINCT_QUOTES, (tables.DISTINCT_QUOTES,)
    ),
    "candles": StreamCase(
        tables.CANDLES, sql.HOURLY_CANDLES, (tables.QUOTED_TICKS, tables.CANDLES)
    ),
    "averages": StreamCase(
        tables.SLIDING_AVERAGES,
        sql.SLIDING_AVERAGES,
        (tables.RECEIVED_TICKS, tables.SLIDING_AVERAGES),
    ),
    "alerts": StreamCase(
        tables.ALERTS,
        sql.PRICE_ALERTS,
        (tables.ALERTS, tables.ALERT_ANCHORS, tables.WATCHED_TICKS),
    ),
    "fetches": StreamCase(
        tables.FETCH_OUTCOMES, sql.FETCH_OUTCOMES, (tables.FETCH_OUTCOMES,)
    ),
}
NUM_FILES = 3


def write_input_file(input_dir, table_name, rows):
    table_dir = input_dir / f"{table_name}.parquet"
    write_table(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


def run_stream_to_completion(lake, stream, input_dir):
    catalog.start(lake, stream, str(input_dir), batch_bytes=1).awaitTermination()


def split_rows_into_files(table_name):
    """Shuffle a table's edge-case rows deterministically and split them into NUM_FILES chunks."""
    rows = generate_edge_case_tables()[table_name]
    Random(table_name).shuffle(rows)
    return [
        rows[len(rows) * n // NUM_FILES : len(rows) * (n + 1) // NUM_FILES]
        for n in range(NUM_FILES)
    ]


def assert_table_matches(lake, spec, expected):
    actual_df = lake.table(spec).read().withColumnRenamed("origin_id", "fetch_id")
    assert_same_rows(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_result_is_unchanged_by_failures_restarts_and_redelivery(
    lake, tmp_path, awkward_dir, stream
):
    case = STREAM_CASES[stream]
    input_dir = tmp_path / "inbox"
    chunks_by_table = {
        table_name: split_rows_into_files(table_name)
        for table_name in catalog.STREAMS[stream][1]
    }
    if stream == "corrections":
        lake.create_tables(input_path(awkward_dir, "daily_market"))

    def write_chunks(*indices):
        for table_name, chunks in chunks_by_table.items():
            for index in indices:
                write_input_file(input_dir, table_name, chunks[index])

    write_chunks(0)
    run_stream_to_completion(lake, stream, input_dir)
    write_chunks(1)
    for spec in case.writes:
        with stop_before_publishing(spec.name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream_to_completion(lake, stream, input_dir)
    # Fail after all table writes succeed but before Spark commits the micro-batch to the checkpoint.
    with mock.patch.object(
        runner, "_compact_if_due", side_effect=Stopped
    ), pytest.raises(StreamingQueryException):
        run_stream_to_completion(lake, stream, input_dir)
    write_chunks(2, 0)
    run_stream_to_completion(lake, stream, input_dir)

    expected = run_sql(awkward_dir, case.statement)
    if stream == "quotes":
        # Deduplication may keep any of a quote's records, so record_id is nondeterministic.
        expected = expected.drop_columns("record_id")
    assert_table_matches(lake, case.result, expected)
    if stream == "candles":
        assert_table_matches(
            lake, tables.LATE_TICKS, run_sql(awkward_dir, sql.LATE_RECORDS)
        )


@pytest.mark.parametrize("stream", ["candles", "averages"])
def test_window_aggregates_are_complete_across_days_batches_and_compactions(
    spark, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    lake = Lake(spark, str(tmp_path / "lake"), large=True)
    input_dir = tmp_path / "inbox"
    batches = [[0, 5.5, 23.75, 47, 72], [24], [23.5], [6, 71.5]]
    for batch_id, hour_offsets in enumerate(batches):
        write_input_file(
            input_dir,
            "market_records",
            [
                make_record(10 * batch_id + n, "a", 1.0 + offset, offset)
                for n, offset in enumerate(hour_offsets)
            ],
        )
    run_stream_to_completion(lake, stream, input_dir)
    assert lake.table(STREAM_CASES[stream].result).current().number == len(batches)
    assert_table_matches(
        lake,
        STREAM_CASES[stream].result,
        run_sql(str(input_dir), STREAM_CASES[stream].statement),
    )


def test_in_order_records_append_alerts_and_late_records_trigger_replay(lake, tmp_path):
    def ingest_and_read_alerts(*ticks):
        write_input_file(
            tmp_path,
            "market_records",
            [
                make_record(record_id, "a", price, record_id)
                for record_id, price in ticks
            ],
        )
        run_stream_to_completion(lake, "alerts", tmp_path)
        return values(lake.table(tables.ALERTS).read(), "record_id", "anchor_price")

    assert ingest_and_read_alerts((1, 100.0), (2, 200.0)) == [(2, 100.0)]
    [first_file] = lake.table(tables.ALERTS).read().inputFiles()
    assert ingest_and_read_alerts((2, 200.0), (4, 205.0), (6, 230.0)) == [
        (2, 100.0),
        (6, 200.0),
    ]
    assert first_file in lake.table(tables.ALERTS).read().inputFiles()
    assert ingest_and_read_alerts((3, 222.0)) == [(2, 100.0), (3, 200.0)]
    assert ingest_and_read_alerts((7, 199.0)) == [(2, 100.0), (3, 200.0), (7, 222.0)]


def test_single_quote_update_rewrites_only_part_of_quote_board(lake, tmp_path):
    for records in (
        [make_record(n, f"coin{n}", 1.0) for n in range(200)],
        [make_record(200, "coin7", 2.0, 1)],
    ):
        write_input_file(tmp_path, "market_records", records)
        run_stream_to_completion(lake, "board", tmp_path)
    board = lake.table(tables.QUOTE_BOARD)
    assert board.written_since(1).count() < 30
    assert values(board.read().selectExpr("count(1)", "sum(current_price)")) == [
        (200, 201.0)
    ]


def test_running_stream_ingests_new_files_and_compacts_output(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    write_input_file(tmp_path, "market_records", [make_record(1, "a", 1.0)])
    query = catalog.start(lake, "quotes", str(tmp_path), every="1 second")
    try:
        query.processAllAvailable()
        # Write to a staging path and rename atomically so the running stream never reads a partial file.
        write_table(
            tmp_path / "draft",
            "market_records",
            [make_record(2, "a", 1.0), make_record(3, "a", 2.0)],
        )
        (tmp_path / "draft").rename(
            tmp_path / "market_records.parquet" / "later.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    actual_df = lake.table(tables.DISTINCT_QUOTES).read()
    assert values(actual_df, "record_id") == [(1,), (3,)]
    assert len(actual_df.inputFiles()) == 1
