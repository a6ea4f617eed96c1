"""Incrementally update the silver and gold layers from the response and correction streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.instants import now
from quotelake.plans.corrections import apply_rows, not_withdrawn
from quotelake.plans.gold import update_gold
from quotelake.plans.lake import Lake
from quotelake.plans.silver import load_documents
from quotelake.streaming.runner import start_stream
from quotelake.streaming.tables import STREAMED_SILVER


def _load_responses(lake: Lake, responses: DataFrame) -> None:
    load_documents(lake, responses, now(), lake.table(STREAMED_SILVER))


def follow_responses(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load raw responses into silver as they land. Rejected responses are recorded and do not fail the stream."""
    return start_stream(lake, "responses", responses, _load_responses, every)


def _apply_corrections(lake: Lake, rows: DataFrame) -> None:
    apply_rows(lake.table(STREAMED_SILVER), not_withdrawn(lake, rows))
    update_gold(lake, now())


def follow_corrections(
    lake: Lake, loads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert corrections into silver as they arrive and refresh the affected gold rows after each batch."""
    return start_stream(lake, "corrections", loads, _apply_corrections, every)
