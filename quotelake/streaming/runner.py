"""Start streaming queries that merge their micro-batches into the lake."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans.lake import Lake
from quotelake.sources.table import TableSpec

BATCHES_PER_COMPACTION = 32


def _compact_if_due(lake: Lake, tables: Sequence[TableSpec], batch_id: int) -> None:
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        for spec in tables:
            lake.table(spec).compact()


def start_stream(
    lake: Lake,
    name: str,
    rows: DataFrame,
    merge_batch: Callable[[Lake, DataFrame], None],
    every: str | None = None,
    appends_to: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Call ``merge_batch`` for each micro-batch of ``rows``, resuming from the checkpoint for ``name``.

    If ``every`` is a trigger interval such as "5 minutes", the query runs until stopped. Otherwise it processes
    all available data and terminates. The tables in ``appends_to`` are compacted periodically.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in its own SparkSession, which every DataFrame in the batch must use.
        batch_lake = Lake(batch_df.sparkSession, lake.root, lake.large)
        merge_batch(batch_lake, batch_df)
        _compact_if_due(batch_lake, appends_to, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{lake.root}/_streams/{name}").start()
