"""Mock mode: serve fetches from saved response files instead of the live source.

A mock entry in the fetch log references its file in ``loaded_from``. The file is loaded as is, regardless of
which coins were requested, and its rows are assigned the fetch's logical date.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unix_micros

from quotelake.errors import InvalidSavedResponseError
from quotelake.functions.instants import now
from quotelake.operators.payloads import (
    add_payload_shape,
    validate_responses,
    extract_loadable_rows,
)
from quotelake.operators.skew import join_lookup
from quotelake.plans.bronze import Verdicts, add_to_manifest, record_rejected_responses
from quotelake.plans.daily import RunReport, run_daily
from quotelake.plans.lake import REPLAYED, Lake
from quotelake.plans.requests import validate_request
from quotelake.schemas import FETCH
from quotelake.session import cached, run_concurrently
from quotelake.sources.response_files import read_response_files, strip_scheme

log = logging.getLogger(__name__)

# Verdicts that indicate a file-level error rather than a record-level one.
FILE_ERRORS = ("missing", "beyond_limits", "bad_json", "not_array")


def _mock_fetches(fetch_log: DataFrame) -> DataFrame:
    fetches = fetch_log.filter("mode = 'mock'").dropDuplicates(["fetch_id"])
    return fetches.withColumn("file", expr(strip_scheme("loaded_from")))


def run_daily_from_file(
    lake: Lake,
    path: str,
    logical_date: date,
    coin_ids: Sequence[str],
    watchlist_id: int = 0,
) -> RunReport:
    """Run the daily job for ``logical_date``, using the file at ``path`` as the response for ``coin_ids``.

    Raises ``InvalidSavedResponseError`` before any write if the file is missing or is not a JSON array.
    """
    validate_request(coin_ids)
    run_time = now()
    fetch = read_response_files(lake.spark, path).withColumns(
        {
            "fetch_id": unix_micros(lit(run_time)),
            "watchlist_id": lit(watchlist_id),
            "dt": lit(logical_date),
            "landed_at": lit(run_time),
            "mode": lit("mock"),
            "requested_at_utc": lit(run_time.isoformat()),
            "loaded_from": lit(path),
            "coins": lit(list(coin_ids)),
            "status_code": lit(None),
            "url": lit(None).cast("string"),
        }
    )
    if [row.shape for row in add_payload_shape(fetch).select("shape").take(2)] != [
        "array"
    ]:
        raise InvalidSavedResponseError(
            f"{path} is not one file that holds a JSON array"
        )
    return run_daily(lake, fetch, fetch, logical_date, run_time)


def replay_saved_responses(
    lake: Lake, fetch_log: DataFrame, folder: str, strict: bool = False
) -> Verdicts:
    """Load each mock fetch's file from ``folder`` and upsert its rows into the ``replayed`` table.

    ``requested`` flags whether the fetch requested the coin, and the manifest records the mode, file and ids.
    Each file is parsed once, even if several fetches use it. Files that are missing or are not JSON arrays are
    logged as errors and recorded as rejected. With ``strict``, they are logged and fail the job before any write.
    """
    fetches = _mock_fetches(fetch_log)
    files = validate_responses(read_response_files(lake.spark, folder))
    responses = join_lookup(
        fetches.select(*FETCH, "coins", "file"), files, ["file"], "left"
    )
    with cached(responses.fillna("missing", "verdict")) as validated:
        verdicts = Verdicts.of(validated)
        errors = {
            verdict: count
            for verdict, count in verdicts.refused.items()
            if verdict in FILE_ERRORS
        }
        if errors:
            log.error(
                "saved responses under %s are missing or no JSON array: %s",
                folder,
                errors,
            )
            if strict:
                raise InvalidSavedResponseError(
                    f"unusable saved responses under {folder}: {errors}"
                )
        is_requested = expr("nvl(array_contains(coins, coin_id), false)")
        rows = extract_loadable_rows(validated, "fetch_id", "coins").withColumn(
            "requested", is_requested
        )
        run_concurrently(
            lake.spark,
            lambda: lake.table(REPLAYED).upsert(rows, verdicts.taken_dates),
            lambda: record_rejected_responses(lake, validated, verdicts),
            lambda: add_to_manifest(lake, fetches, verdicts.dates),
        )
    return verdicts
