"""Bronze ingestion of raw responses and their request metadata."""

import logging
import math
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from quotelake.functions.instants import date_literal, parse_timestamp
from quotelake.operators.merge import latest_per_key
from quotelake.operators.payloads import add_payload_shape, find_skipped_elements
from quotelake.plans.lake import (
    ARCHIVE,
    BRONZE,
    DOCUMENT_REQUESTS,
    MANIFEST,
    QUARANTINE,
    REJECTED_RESPONSES,
    Lake,
)
from quotelake.session import cached, run_concurrently, shuffle_partitions
from quotelake.sources.table import collect_distinct_dates

log = logging.getLogger(__name__)

# Uniquely identifies a payload during landing, whether an incoming response or the stored document it may replace.
BODY_KEY = (*BRONZE.keys, *BRONZE.newer_by, "incoming")


@dataclass(frozen=True)
class Verdicts:
    """Response counts by logical date and validation verdict; 'ok' means accepted."""

    counts: dict[tuple[date, str], int]

    @classmethod
    def of(cls, df: DataFrame) -> "Verdicts":
        """Count rows by ``dt`` and ``verdict``. The date range bounds the result collected to the driver."""
        return cls(
            {
                (day, verdict): n
                for day, verdict, n in df.groupBy("dt", "verdict").count().collect()
            }
        )

    @property
    def dates(self) -> set[date]:
        """Dates with at least one response."""
        return {day for day, _ in self.counts}

    @property
    def taken_dates(self) -> set[date]:
        """Dates with at least one accepted response."""
        return {day for day, verdict in self.counts if verdict == "ok"}

    @property
    def refused(self) -> Counter[str]:
        """Rejected response counts by verdict."""
        rejected_counts = Counter()
        for (_, verdict), count in self.counts.items():
            if verdict != "ok":
                rejected_counts[verdict] += count
        return rejected_counts


def record_rejected_responses(
    lake: Lake, checked_df: DataFrame, verdicts: Verdicts
) -> None:
    """Upsert responses whose verdict is not 'ok' into the rejected responses table."""
    if verdicts.refused:
        table = lake.table(REJECTED_RESPONSES)
        table.upsert(
            checked_df.filter("verdict <> 'ok'"),
            {day for day, verdict in verdicts.counts if verdict != "ok"},
        )
        log.warning(
            "refused responses %s are listed in %s", dict(verdicts.refused), table.path
        )


def _select_latest_payloads(
    latest_keys_df: DataFrame, payloads_df: DataFrame, verdicts: Verdicts
) -> DataFrame:
    """Select the payloads matching ``latest_keys_df`` in one shuffle that also groups them by date for the write.

    A join would repartition the payloads by the join key. Instead, each date is split into buckets in proportion
    to its share of the responses, and each latest key is sorted as a marker row directly before its payload.
    """
    n_tasks = shuffle_partitions(payloads_df.sparkSession)
    total = sum(verdicts.counts.values())
    shares = {
        day: count / total
        for (day, verdict), count in verdicts.counts.items()
        if verdict == "ok"
    }
    cases = (
        f"WHEN dt = {date_literal(day)} THEN {math.ceil(n_tasks * s)}"
        for day, s in shares.items()
        if n_tasks * s > 1
    )
    buckets_expr = f"CASE WHEN dt IS NULL THEN 1 {' '.join(cases)} ELSE 1 END"
    union_df = latest_keys_df.withColumn("won", lit(True)).unionByName(
        payloads_df, allowMissingColumns=True
    )
    salted_df = union_df.withColumn(
        "slice", expr(f"pmod(xxhash64(fetch_id), {buckets_expr})")
    ).repartition("dt", "slice")
    is_latest_expr = f"lag(won) OVER (PARTITION BY {', '.join(BODY_KEY)}, slice ORDER BY won NULLS LAST) AS chosen"
    return salted_df.selectExpr("*", is_latest_expr).filter("chosen")


def land_responses(
    lake: Lake,
    responses_df: DataFrame,
    fetch_log_df: DataFrame | None = None,
    fetch_key: Sequence[str] = ("fetch_id",),
) -> Verdicts:
    """Write the latest JSON array payload for each watchlist and date to bronze, unmodified.

    Non-array responses are rejected; neither they nor older responses replace a stored document. Only date partitions
    with an accepted response are written. If ``fetch_log_df`` is given, each new document's log entry, matched on
    ``fetch_key``, is also stored. Deduplication runs on the verdicts, so each payload is parsed and shuffled only once.
    """
    verdicts_df = add_payload_shape(responses_df).selectExpr(
        *BODY_KEY[:-1], "IF(shape = 'array', 'ok', shape) AS verdict"
    )
    with cached(verdicts_df) as checked_df:
        verdicts = Verdicts.of(checked_df)
        dates = verdicts.taken_dates
        existing_df = lake.bronze.read(dates).withColumn("incoming", lit(False))
        incoming_df = checked_df.filter("verdict = 'ok'").withColumn(
            "incoming", lit(True)
        )
        candidates_df = incoming_df.select(*BODY_KEY).union(
            existing_df.select(*BODY_KEY)
        )
        latest_keys_df = latest_per_key(
            candidates_df, BRONZE.keys, (*BRONZE.newer_by, "incoming")
        )
        payloads_df = (
            responses_df.select(*BRONZE.columns)
            .withColumn("incoming", lit(True))
            .union(existing_df)
        )

        def upsert_request_metadata() -> None:
            if fetch_log_df is not None:
                metadata_df = _select_request_metadata(fetch_log_df, fetch_key)
                requests_df = latest_keys_df.filter("incoming").join(
                    metadata_df, list(fetch_key), "left"
                )
                lake.table(DOCUMENT_REQUESTS).upsert(
                    requests_df.fillna(False, "logged"), dates
                )

        run_concurrently(
            lake.spark,
            lambda: lake.bronze.replace_dates(
                _select_latest_payloads(latest_keys_df, payloads_df, verdicts),
                dates,
                grouped=True,
            ),
            upsert_request_metadata,
            lambda: record_rejected_responses(lake, checked_df, verdicts),
        )
    return verdicts


def read_document_lineage(lake: Lake) -> DataFrame:
    """Return each stored document's request metadata; if unknown, the fields are null and ``logged`` is false."""
    join_keys = ["watchlist_id", "dt", "fetch_id"]
    requests_df = lake.table(DOCUMENT_REQUESTS).read().drop("landed_at")
    return (
        lake.bronze.read()
        .select(*join_keys)
        .join(requests_df, join_keys, "left")
        .fillna(False, "logged")
    )


def archive_responses(lake: Lake, responses_df: DataFrame) -> DataFrame:
    """Archive all responses by date, including reruns and malformed payloads, and return the stored archive.

    Each response has a unique ``fetch_id``, so the initial write does not need to shuffle payloads by key.
    """
    archive = lake.table(ARCHIVE)
    if archive.exists():
        archive.insert_new(responses_df)
    else:
        archive.overwrite(responses_df)
    return archive.read()


def is_successful_fetch() -> Column:
    """Return a fetch log predicate that matches replays and non-error responses; it is false for timeouts."""
    return expr("nvl(mode = 'mock' OR status_code < 400, false)")


def _sanitize_fetch_log(fetch_log_df: DataFrame) -> DataFrame:
    """Parse ``requested_at`` as a timestamp, extract ``requested_ids`` and strip the query string from ``url``.

    The query string contains the access key, so it is removed before any write or shuffle.
    """
    ids_expr = "try_url_decode(regexp_extract(url, r'^[^?#]*\\?(?:[^#]*?&)??ids(?:=([^&#]*))?(?![^&#])', 1))"
    column_exprs = {
        "requested_at": parse_timestamp("requested_at_utc"),
        "requested_ids": f"IF(mode = 'mock', coins, split(nullif({ids_expr}, ''), ','))",
        "url": "substring_index(url, '?', 1)",
    }
    return fetch_log_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )


def _select_request_metadata(
    fetch_log_df: DataFrame, fetch_key: Sequence[str]
) -> DataFrame:
    columns = [name for name in DOCUMENT_REQUESTS.columns if name not in BODY_KEY]
    return (
        _sanitize_fetch_log(fetch_log_df)
        .withColumn("logged", lit(True))
        .select(*fetch_key, *columns)
        .distinct()
    )


def get_successful_requests(fetch_log_df: DataFrame) -> DataFrame:
    """Return successful fetches in the manifest schema."""
    return _sanitize_fetch_log(fetch_log_df.filter(is_successful_fetch())).select(
        *MANIFEST.columns
    )


def _build_manifest_entries(fetch_log_df: DataFrame) -> DataFrame:
    return latest_per_key(
        get_successful_requests(fetch_log_df), MANIFEST.keys, MANIFEST.newer_by
    )


def write_manifest(lake: Lake, fetch_log_df: DataFrame) -> None:
    """Overwrite the manifest for the log's dates with each watchlist's latest successful fetch, live or replayed."""
    lake.table(MANIFEST).replace_dates(
        _build_manifest_entries(fetch_log_df),
        collect_distinct_dates(fetch_log_df, "dt"),
    )


def add_to_manifest(
    lake: Lake, fetch_log_df: DataFrame, dates: Collection[date]
) -> None:
    """Upsert fetches for ``dates`` into the manifest, preserving the entries of other watchlists."""
    lake.table(MANIFEST).upsert(_build_manifest_entries(fetch_log_df), dates)


def quarantine_skipped_elements(lake: Lake, responses_df: DataFrame) -> int:
    """Quarantine the array elements skipped by cleaning so none is silently dropped, and return their count."""
    return lake.table(QUARANTINE).upsert(find_skipped_elements(responses_df))
