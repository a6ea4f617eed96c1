"""Data quality audits for raw responses. Each audit parses a payload once and never shuffles the raw text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, split, struct, when

from quotelake.functions import json_values as js
from quotelake.functions.instants import utc_date
from quotelake.functions.values import is_positive, percent_change
from quotelake.operators.columns import add_column_without_inlining
from quotelake.operators.payloads import (
    validate_responses,
    explode_elements,
    extract_loadable_rows,
    element_schema,
    parse_arrays,
)
from quotelake.operators.skew import join_lookup
from quotelake.schemas import (
    AMOUNT_COLUMNS,
    DAILY_KEY,
    FETCH,
    RESPONSE_ORDER,
    SOURCE_FIELDS,
)

AMOUNT_KINDS = ("number", "absent", "null", "empty", "converted", "unusable")


def verdicts(responses: DataFrame) -> DataFrame:
    """Return each response's validation result (ok or the failed check) and its total and retained element counts."""
    return validate_responses(responses).select(
        "fetch_id", "dt", "verdict", "elements", "kept"
    )


def count_amount_kinds(responses: DataFrame) -> DataFrame:
    """Count the values that cleaning passes through, zero-fills, converts or rejects, per date and amount field."""
    elements = explode_elements(responses, element_schema(("id", *AMOUNT_COLUMNS)))
    map_args = ", ".join(f"'{field}', item.{field}" for field in AMOUNT_COLUMNS)
    amounts = elements.filter(js.is_usable_id("item.id")).selectExpr(
        "dt", f"explode(map({map_args})) AS (field, value)"
    )
    kind_expr = (
        f"CASE WHEN value IS NULL THEN 'absent' WHEN {js.is_number('value')} THEN 'number'"
        f" WHEN is_variant_null(value) THEN 'null' WHEN {js.is_empty('value')} THEN 'empty'"
        f" WHEN {js.as_amount('value')} IS NULL THEN 'unusable' ELSE 'converted' END"
    )
    classified = amounts.selectExpr("dt", "field", f"{kind_expr} AS kind")
    counts = classified.groupBy("dt", "field").agg(
        *(expr(f"count_if(kind = '{k}') AS n_{k}") for k in AMOUNT_KINDS)
    )
    return counts.selectExpr("*", "n_absent + n_null + n_empty AS n_zero_filled")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last dates per top-level field and JSON type, to detect schema drift.

    Each payload emits its "type:field" entries twice: once in full and once deduplicated. Counting the
    deduplicated entries gives the number of payloads without shuffling their ids.
    """
    entries = f"transform(items, e -> transform(map_entries(e), f -> concat({js.type_name('f.value')}, ':', f.key)))"
    with_entries = add_column_without_inlining(
        parse_arrays(responses, "map<string, variant>"),
        "seen",
        f"flatten(array_compact({entries}))",
    )
    entry_arrays = with_entries.selectExpr(
        "dt", "explode(map(false, seen, true, array_distinct(seen))) AS (once, entries)"
    )
    aggregations = {
        "occurrences": count_if(~col("once")),
        "payloads": count_if("once"),
        "first_dt": F.min("dt"),
        "last_dt": F.max("dt"),
    }
    by_entry = entry_arrays.withColumn("entry", explode("entries")).groupBy("entry")
    profile = by_entry.agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    json_type, field = (split("entry", ":", 2)[index] for index in (0, 1))
    is_expected = field.isin(*SOURCE_FIELDS).alias("expected")
    return profile.select(
        field.alias("field"), json_type.alias("json_type"), *aggregations, is_expected
    )


def find_misdated_responses(responses: DataFrame) -> DataFrame:
    """Return responses with quotes dated before their logical date or more than one day after it.

    The source only serves current prices, so refetching a past date stores today's prices under that date.
    """
    timestamps_expr = f"array_compact(transform(items, e -> {js.strict_cast('e.last_updated', 'timestamp')}))"
    with_timestamps = add_column_without_inlining(
        parse_arrays(responses, element_schema(["last_updated"])),
        "instants",
        timestamps_expr,
    )
    return with_timestamps.selectExpr(
        *FETCH,
        "bigint(array_size(instants)) AS quotes",
        f"bigint(array_size(filter(instants, t -> {utc_date('t')} < dt))) AS n_stale",
        f"bigint(array_size(filter(instants, t -> datediff({utc_date('t')}, dt) > 1))) AS n_ahead",
        "array_min(instants) AS oldest",
        "array_max(instants) AS newest",
    ).filter("n_stale + n_ahead > 0")


def compute_request_coverage(watchlists: DataFrame, responses: DataFrame) -> DataFrame:
    """Return how many of a watchlist's responses included each requested coin, and the last date it was returned."""
    ids_expr = f"transform(items, e -> {js.strict_cast('e.id', 'string')}) AS ids"
    returned_ids = (
        parse_arrays(responses, element_schema(["id"]))
        .filter("shape = 'array'")
        .selectExpr("watchlist_id", "dt", ids_expr)
    )
    requested_ids = watchlists.selectExpr(
        "watchlist_id", "array_compact(coin_ids) AS asked"
    )
    coverage = join_lookup(
        returned_ids, requested_ids, ["watchlist_id"], "left"
    ).selectExpr(
        "watchlist_id",
        "dt",
        "explode(map(true, array_intersect(asked, ids), false, array_except(asked, ids))) AS (came_back, coins)",
    )
    per_coin = coverage.selectExpr(
        "watchlist_id", "dt", "came_back", "explode(coins) AS coin_id"
    )
    return per_coin.groupBy("watchlist_id", "coin_id").agg(
        expr("count(1) AS payloads"),
        expr("count_if(came_back) AS returned"),
        expr("max(dt) FILTER (WHERE came_back) AS last_returned_dt"),
    )


def find_price_revisions(responses: DataFrame, tolerance_pct: float = 5.0) -> DataFrame:
    """Return the (coin, date) keys whose latest price differs from the first valid one by more than ``tolerance_pct``.

    Silver keeps only the latest record, so the last price matches silver, even when it was zero-filled. ``days_late``
    is the number of days from the logical date until that response landed. The scheduled fetch runs the day after its
    logical date, so only later responses are flagged as ``refetched``; the others may be regular polls.
    """
    loadable_rows = extract_loadable_rows(
        validate_responses(responses), *RESPONSE_ORDER
    )
    price_version = struct(*RESPONSE_ORDER, "price_usd")
    first_and_last = loadable_rows.groupBy(*DAILY_KEY).agg(
        F.min(when(is_positive("price_usd"), price_version)).alias("oldest"),
        F.max(price_version).alias("newest"),
    )
    days_late = f"datediff({utc_date('newest.landed_at')}, date)"
    price_pairs = first_and_last.selectExpr(
        *DAILY_KEY,
        "oldest.fetch_id AS first_fetch_id",
        "newest.fetch_id AS last_fetch_id",
        f"{days_late} AS days_late",
        f"{days_late} > 1 AS refetched",
        "oldest.price_usd AS first_price_usd",
        "newest.price_usd AS last_price_usd",
    )
    price_changes = price_pairs.withColumn(
        "change_pct", percent_change("last_price_usd", "first_price_usd")
    )
    return price_changes.filter(F.abs("change_pct") > tolerance_pct)
