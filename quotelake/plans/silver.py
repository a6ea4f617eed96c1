"""Load raw documents into the silver table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotelake.errors import MissingPayloadError, EmptyLoadError
from quotelake.operators.merge import latest_per_key
from quotelake.operators.payloads import validate_responses, extract_loadable_rows
from quotelake.plans.bronze import Verdicts, record_rejected_responses
from quotelake.plans.lake import Lake
from quotelake.schemas import DAILY_KEY, ORIGIN, RESPONSE_ORDER
from quotelake.session import cached, run_concurrently
from quotelake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a document load. ``rows_upserted`` is counted before deduplication and ``keys_written`` after."""

    verdicts: Verdicts
    rows_upserted: int
    keys_written: int

    def require_rows(self, description: str) -> "LoadResult":
        """Raise if no rows were loaded, so downstream steps never run on a silently empty load."""
        if not self.verdicts.counts:
            raise MissingPayloadError(f"there is no payload for {description}")
        if not self.rows_upserted:
            raise EmptyLoadError(
                f"no row was loaded for {description}; refused: {dict(self.verdicts.refused)}"
            )
        return self


def load_documents(
    lake: Lake, documents: DataFrame, run_time: datetime, silver: Table | None = None
) -> LoadResult:
    """Clean raw documents and upsert one row per coin and date, taken from the latest document with that key.

    Each document loads all of its rows or none, and documents that load none are recorded as rejected.
    Rows are written to ``silver``, which defaults to the lake's silver table.
    """
    target = silver or lake.silver
    with cached(validate_responses(documents)) as validated:
        verdicts = Verdicts.of(validated)
        rows = latest_per_key(
            extract_loadable_rows(validated, *RESPONSE_ORDER), DAILY_KEY, RESPONSE_ORDER
        )
        rows = rows.withColumnsRenamed(dict(zip(RESPONSE_ORDER, ORIGIN))).withColumn(
            "ingested_at", lit(run_time)
        )
        keys_written, rows_upserted, _ = run_concurrently(
            lake.spark,
            lambda: (
                target.upsert(rows, verdicts.taken_dates) if verdicts.taken_dates else 0
            ),
            lambda: validated.filter("verdict = 'ok'")
            .selectExpr("nvl(sum(kept), 0)")
            .first()[0],
            lambda: record_rejected_responses(lake, validated, verdicts),
        )
    log.info(
        "upserted %d rows for %d keys into %s", rows_upserted, keys_written, target.path
    )
    return LoadResult(verdicts, rows_upserted, keys_written)
