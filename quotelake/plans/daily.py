"""End-to-end jobs: the daily run, a date range backfill, and a full rebuild from bronze.

Every step is an atomic, idempotent upsert, so a job that fails at any point can be recovered
by rerunning it.
"""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelake.functions.instants import now
from quotelake.plans.bronze import land_responses
from quotelake.plans.gold import recompute_gold, update_gold
from quotelake.plans.lake import Lake
from quotelake.plans.silver import LoadResult, load_documents

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. Rejected responses are listed in the lake's ``refused_responses`` table."""

    rows_upserted: int
    keys_written: int
    gold_rows: int
    refused: Counter[str]
    empty_dates: tuple[date, ...] = ()
    """Dates in the run for which no rows were loaded."""

    @classmethod
    def of(
        cls,
        load: LoadResult,
        gold_rows: int,
        rejected: Counter[str],
        dates: Collection[date],
    ) -> "RunReport":
        """Build the report for a run over ``dates``; ``rejected`` counts the responses rejected during landing."""
        empty_dates = tuple(sorted(set(dates) - load.verdicts.taken_dates))
        return cls(
            load.rows_upserted,
            load.keys_written,
            gold_rows,
            rejected + load.verdicts.refused,
            empty_dates,
        )

    def __str__(self) -> str:
        rejected = (
            ", ".join(
                f"{count} {verdict}" for verdict, count in sorted(self.refused.items())
            )
            or "none"
        )
        empty_suffix = (
            f"; no row for {', '.join(map(str, self.empty_dates))}"
            if self.empty_dates
            else ""
        )
        summary = f"{self.rows_upserted} rows upserted for {self.keys_written} keys; {self.gold_rows} gold rows written"
        return f"{summary}; responses refused: {rejected}{empty_suffix}"


def date_range_predicate(first: date | None, last: date | None) -> str:
    """Build a SQL predicate for ``dt`` between ``first`` and ``last`` inclusive; None leaves that end unbounded."""
    return f"dt BETWEEN DATE '{first or date.min}' AND DATE '{last or date.max}'"


def _date_range(
    first: date | None, last: date | None, observed_dates: Collection[date]
) -> list[date]:
    """Return all dates from ``first`` through ``last``, inferring missing bounds from ``observed_dates``."""
    known_dates = [*observed_dates, *(day for day in (first, last) if day)]
    if not known_dates:
        return []
    first, last = first or min(known_dates), last or max(known_dates)
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def run_daily(
    lake: Lake,
    responses_df: DataFrame,
    fetch_log_df: DataFrame,
    day: date,
    run_time: datetime | None = None,
) -> RunReport:
    """Land the responses for the logical date ``day``, load them into silver and update gold.

    Raises ``MissingPayloadError`` or ``EmptyLoadError`` before updating gold if the date yields no rows.
    """
    run_time = run_time or now()
    date_filter = col("dt") == day
    landing = land_responses(
        lake.create_tables(),
        responses_df.filter(date_filter),
        fetch_log_df.filter(date_filter),
    )
    load = load_documents(lake, lake.bronze.read([day]), run_time).require_rows(
        str(day)
    )
    report = RunReport.of(load, update_gold(lake, run_time), landing.refused, [day])
    log.info("%s: %s", day, report)
    return report


def run_backfill(
    lake: Lake,
    responses_df: DataFrame,
    fetch_log_df: DataFrame,
    first: date | None = None,
    last: date | None = None,
    run_time: datetime | None = None,
) -> RunReport:
    """Backfill the daily job from ``first`` through ``last``, defaulting to all dates with responses.

    Each step processes all dates in a single pass rather than looping over them. Dates that load no rows are
    reported and do not block the others.
    """
    run_time = run_time or now()
    date_filter = date_range_predicate(first, last)
    landing = land_responses(
        lake.create_tables(),
        responses_df.filter(date_filter),
        fetch_log_df.filter(date_filter),
    )
    dates = _date_range(first, last, landing.dates)
    load = load_documents(lake, lake.bronze.read(dates), run_time)
    report = RunReport.of(load, update_gold(lake, run_time), landing.refused, dates)
    if report.empty_dates:
        log.warning("no row was loaded for %s", ", ".join(map(str, report.empty_dates)))
    return report


def rebuild(lake: Lake, run_time: datetime | None = None) -> RunReport:
    """Load all of bronze into silver and recompute gold, e.g. after losing both tables. Bronze is not modified."""
    run_time = run_time or now()
    load = load_documents(lake.create_tables(), lake.bronze.read(), run_time)
    return RunReport.of(
        load, recompute_gold(lake, run_time), Counter(), load.verdicts.dates
    )
