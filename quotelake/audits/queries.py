"""Audit entry points. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.audits import fetches, history, loads, records, responses
from quotelake.sources.inputs import read_input, read_responses


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw response would load and, if not, which check it fails."""
    return responses.verdicts(read_responses(spark, data_dir))


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning would zero-fill, convert or fail on, per date and numeric field."""
    return responses.count_amount_kinds(read_responses(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the response fields, with their JSON types and the date ranges in which they appear."""
    return responses.profile_fields(read_responses(spark, data_dir))


def misdated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose quotes do not match their logical date."""
    return responses.find_misdated_responses(read_responses(spark, data_dir))


def refetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (coin, date) pairs whose price was revised by more than 5% in a later response."""
    return responses.find_price_revisions(read_responses(spark, data_dir))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each requested coin was returned, to identify coins that the source omits."""
    return responses.compute_request_coverage(
        read_input(spark, data_dir, "watchlists"), read_responses(spark, data_dir)
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes per logical date."""
    return fetches.summarize_fetch_health(read_input(spark, data_dir, "fetch_log"))


def fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon a retry succeeded for each (watchlist, date) whose first fetch failed."""
    return fetches.summarize_retries(read_input(spark, data_dir, "fetch_log"))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per logical date, how many watchlists landed on time and when the data was complete."""
    return fetches.landing_delays(
        read_input(spark, data_dir, "fetch_log"), read_responses(spark, data_dir)
    )


def missing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (watchlist, date) pairs that have no raw response, with the reason for each."""
    fetch_log = read_input(spark, data_dir, "fetch_log")
    return fetches.find_missing_responses(
        fetch_log, read_input(spark, data_dir, "market_snapshots")
    )


def load_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending rows that would violate silver's primary key."""
    return loads.find_key_violations(read_input(spark, data_dir, "market_loads"))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending load is accepted and how many rows it would insert and update."""
    return loads.count_rows_per_load(
        read_input(spark, data_dir, "market_loads"),
        read_input(spark, data_dir, "daily_market"),
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and updates that the pending loads would apply to silver."""
    return loads.build_change_feed(
        read_input(spark, data_dir, "market_loads"),
        read_input(spark, data_dir, "daily_market"),
    )


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polled records that fail each data quality check, per logical date."""
    return records.build_quality_report(read_input(spark, data_dir, "market_records"))


def reconcile_silver_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (coin, date) pairs where silver and the polled records do not match."""
    return records.reconcile_prices(
        read_input(spark, data_dir, "market_records"),
        read_input(spark, data_dir, "daily_market"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each coin's history."""
    return history.find_date_gaps(read_input(spark, data_dir, "daily_market"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver prices that are outliers relative to neighbouring prices."""
    return history.find_price_spikes(read_input(spark, data_dir, "daily_market"))


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical silver prices."""
    return history.find_stale_price_runs(read_input(spark, data_dir, "daily_market"))


def reported_change_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per coin between the reported 24-hour change and the stored prices."""
    return history.count_reported_change_mismatches(
        read_input(spark, data_dir, "daily_market")
    )


def gold_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's stored gold metrics with metrics recomputed from silver."""
    return history.detect_gold_drift(
        read_input(spark, data_dir, "daily_market"),
        read_input(spark, data_dir, "daily_metrics"),
    )
