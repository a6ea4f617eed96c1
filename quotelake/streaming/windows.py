"""Windowed price aggregations per coin: hourly OHLC candles and a sliding 24-hour average.

Each record is stored once as a tick to deduplicate redeliveries. Only new ticks are aggregated and merged into
the stored windows, so results are correct regardless of arrival order and never need a full recomputation.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.instants import MICROS_PER_HOUR, utc_date
from quotelake.plans.lake import Lake
from quotelake.plans.records import filter_priced_records, filter_timestamped_quotes
from quotelake.session import run_concurrently
from quotelake.sources.table import TableSpec
from quotelake.streaming.runner import start_stream
from quotelake.streaming.tables import (
    CANDLES,
    LATE_TICKS,
    QUOTED_TICKS,
    RECEIVED_TICKS,
    SLIDING_AVERAGES,
)

# Records received more than this many hours after their quote time go to LATE_TICKS and are excluded from candles.
MAX_DELAY_HOURS = 2


@dataclass(frozen=True)
class Rollup:
    """An incremental aggregation over windows of ``length`` that slide by ``step``, aligned to midnight UTC."""

    ticks: TableSpec
    windows: TableSpec
    start_column: str
    length: str
    step: str
    measures: Mapping[str, tuple[str, str]]
    """Maps each column to two SQL expressions: its value for one tick, and the aggregate merging partial results."""

    def absorb(self, lake: Lake, ticks: DataFrame) -> None:
        """Insert new ``ticks`` and aggregate each into its windows exactly once.

        Each tick is tagged with the table version that wrote it, and the window table stores the last aggregated
        version as a high-water mark. A retried batch therefore reads only the ticks not yet aggregated.
        """
        tick_table = lake.table(self.ticks)
        window_table = lake.table(self.windows)
        next_version = tick_table.current().number + 1
        tick_table.insert_new(ticks.dropDuplicates(["record_id"]))

        last_aggregated_version = window_table.current().notes.get("ticks_version", 0)
        pending_ticks = tick_table.written_since(last_aggregated_version)
        window_table.merge(
            self._merged(self._one_tick_windows(pending_ticks)),
            lambda existing_df, new_df: self._merged(existing_df.unionByName(new_df)),
            notes={"ticks_version": next_version},
        )

    def _one_tick_windows(self, ticks: DataFrame) -> DataFrame:
        start = window("at", self.length, self.step)["start"].alias(self.start_column)
        return ticks.select(
            "coin_id",
            start,
            *(expr(sql).alias(name) for name, (sql, _) in self.measures.items()),
        )

    def _merged(self, partial_aggregates: DataFrame) -> DataFrame:
        agg_exprs = (expr(sql).alias(name) for name, (_, sql) in self.measures.items())
        merged_df = partial_aggregates.groupBy(*self.windows.keys).agg(*agg_exprs)
        return merged_df.withColumn("date", expr(utc_date(self.start_column)))


HOURLY_CANDLES = Rollup(
    QUOTED_TICKS,
    CANDLES,
    "hour_start",
    length="1 hour",
    step="1 hour",
    measures={
        "open_price": ("price", "min_by(open_price, first_tick)"),
        "high_price": ("price", "max(high_price)"),
        "low_price": ("price", "min(low_price)"),
        "close_price": ("price", "max_by(close_price, last_tick)"),
        "records": ("1L", "sum(records)"),
        "first_tick": ("struct(at, record_id)", "min(first_tick)"),
        "last_tick": ("struct(at, record_id)", "max(last_tick)"),
    },
)
DAILY_AVERAGES = Rollup(
    RECEIVED_TICKS,
    SLIDING_AVERAGES,
    "window_start",
    length="24 hours",
    step="6 hours",
    measures={
        "records": ("1L", "sum(records)"),
        "avg_price": ("price", "sum(records * avg_price) / sum(records)"),
    },
)


def _to_ticks(records: DataFrame, time_col: str, *extra_cols: str) -> DataFrame:
    return records.selectExpr(
        "record_id",
        "coin_id",
        f"{time_col} AS at",
        "current_price AS price",
        f"{utc_date(time_col)} AS date",
        *extra_cols,
    )


def _update_candles(lake: Lake, ticks: DataFrame) -> None:
    is_late = (
        unix_micros("received_at") - unix_micros("at")
        > MAX_DELAY_HOURS * MICROS_PER_HOUR
    )
    # Late quotes may be months old, so partition by arrival date to limit the partitions affected by each write.
    late_ticks = (
        ticks.filter(is_late)
        .dropDuplicates(["record_id"])
        .withColumn("date", expr(utc_date("received_at")))
    )
    run_concurrently(
        lake.spark,
        lambda: HOURLY_CANDLES.absorb(lake, ticks.filter(~is_late)),
        lambda: lake.table(LATE_TICKS).insert_new(late_ticks),
    )


def keep_candles(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain OHLC candles per coin and UTC hour of quote time, routing late records to a separate table."""
    ticks = _to_ticks(filter_timestamped_quotes(records), "last_updated", "received_at")
    return start_stream(
        lake,
        "candles",
        ticks,
        _update_candles,
        every,
        appends_to=[QUOTED_TICKS, LATE_TICKS],
    )


def keep_averages(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each coin's average price over 24-hour arrival-time windows that slide every 6 hours."""
    ticks = _to_ticks(filter_priced_records(records), "received_at")
    return start_stream(
        lake,
        "averages",
        ticks,
        DAILY_AVERAGES.absorb,
        every,
        appends_to=[RECEIVED_TICKS],
    )
