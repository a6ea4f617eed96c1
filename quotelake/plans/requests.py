"""Serve market requests from ingested data: filter by coin, sort by market cap descending and paginate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quotelake.errors import InvalidRequestError
from quotelake.functions.values import has_text
from quotelake.operators.merge import latest_per_key
from quotelake.operators.skew import join_lookup
from quotelake.schemas import QUOTE_CURRENCY, RECORD_ORDER

LISTING_COLUMNS = ("symbol", "current_price", "market_cap")

# Spark sorts NaN above every number, so convert it to null to put unknown market caps last.
MARKET_CAP_OR_NULL = "nanvl(market_cap, NULL)"
LISTING_ORDER = f"{MARKET_CAP_OR_NULL} DESC NULLS LAST, coin_id"


def validate_request(
    coin_ids: Sequence[str], vs_currency: str = QUOTE_CURRENCY
) -> None:
    """Raise ``InvalidRequestError`` if ``coin_ids`` is empty or the currency is not USD."""
    if not coin_ids:
        raise InvalidRequestError("a request needs at least one coin id")
    if vs_currency != QUOTE_CURRENCY:
        raise InvalidRequestError(
            f"prices are kept in {QUOTE_CURRENCY!r} only, not in {vs_currency!r}"
        )


def validate_watchlists(watchlists: DataFrame) -> DataFrame:
    """Validate each watchlist as a request, returning its ``verdict`` and, if 'ok', its ``ids`` and ``per_page``."""
    verdict_sql = (
        "CASE WHEN nvl(array_size(coin_ids), 0) = 0 THEN 'no_ids'"
        " WHEN size(array_compact(coin_ids)) < size(coin_ids) THEN 'null_id'"
        f" WHEN NOT vs_currency <=> '{QUOTE_CURRENCY}' THEN 'bad_currency' ELSE 'ok' END"
    )
    return watchlists.selectExpr(
        "*", f"{verdict_sql} AS verdict", "array_compact(coin_ids) AS named"
    ).selectExpr(
        "watchlist_id",
        "verdict",
        "IF(verdict = 'ok', array_join(coin_ids, ','), NULL) AS ids",
        "IF(verdict = 'ok', size(coin_ids), NULL) AS per_page",
        "nvl(array_size(named) - array_size(array_distinct(named)), 0) AS repeated_ids",
    )


def explode_watchlists(watchlists: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per watchlist and distinct non-null coin id, preserving ``extra_columns``."""
    watchlist_coins = watchlists.selectExpr(
        "watchlist_id", *extra_columns, "explode(array_distinct(coin_ids)) AS coin_id"
    )
    return watchlist_coins.filter("coin_id IS NOT NULL")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the listing columns of the most recently received record for each coin."""
    keyed_records = records.filter("id IS NOT NULL").selectExpr(
        "id AS coin_id", *LISTING_COLUMNS, *RECORD_ORDER
    )
    return latest_per_key(keyed_records, ["coin_id"], RECORD_ORDER).drop(*RECORD_ORDER)


def build_watchlist_pages(watchlists: DataFrame, records: DataFrame) -> DataFrame:
    """Build one page per USD watchlist, with coins ranked by market cap. Unmatched coin ids are dropped."""
    watchlist_coins = explode_watchlists(
        watchlists.filter(col("vs_currency") == QUOTE_CURRENCY)
    )
    joined = join_lookup(watchlist_coins, get_latest_records(records), ["coin_id"])
    position_sql = f"row_number() OVER (PARTITION BY watchlist_id ORDER BY {LISTING_ORDER}) AS position"
    return joined.selectExpr("watchlist_id", "coin_id", position_sql, *LISTING_COLUMNS)


def get_listing_page(records: DataFrame, page: int, page_size: int) -> DataFrame:
    """Return one page of coins ranked by market cap. ``page`` is 1-based.

    Each task keeps only its top ``page * page_size`` coins, which avoids a global sort.
    """
    if page < 1 or page_size < 1:
        raise InvalidRequestError("page and page_size count from 1")
    offset = (page - 1) * page_size
    coins = get_latest_records(records.filter(has_text("id")))
    sorted_coins = coins.orderBy(expr(MARKET_CAP_OR_NULL).desc_nulls_last(), "coin_id")
    page_rows = sorted_coins.offset(offset).limit(page_size)
    return page_rows.selectExpr(
        f"{offset} + row_number() OVER (ORDER BY {LISTING_ORDER}) AS position",
        "coin_id",
        *LISTING_COLUMNS,
    )


def handle_request(
    records: DataFrame,
    coin_ids: Sequence[str],
    vs_currency: str = QUOTE_CURRENCY,
    page: int = 1,
    per_page: int | None = None,
) -> DataFrame:
    """Validate a request and return one page of ``coin_ids``. By default, all coins fit on a single page."""
    validate_request(coin_ids, vs_currency)
    return get_listing_page(
        records.filter(col("id").isin(*coin_ids)), page, per_page or len(coin_ids)
    )
