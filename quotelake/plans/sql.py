"""What the lake's jobs return, stated in DuckDB's SQL over the input tables. The tests compare the two."""

from quotelake.operators.sql import (
    CORRECTED,
    ELEMENTS,
    LOADABLE,
    LOGGED,
    REQUESTS,
    metrics_sql,
)

_RUN_TIME = "TIMESTAMPTZ '2024-04-10 00:00:00+00'"
_AMOUNTS = "price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct"
_LATEST_RESPONSE = "ORDER BY landed_at DESC, fetch_id DESC"

_DOCUMENTS = f"""
documents AS (SELECT * FROM arrays QUALIFY row_number() OVER (PARTITION BY watchlist_id, dt {_LATEST_RESPONSE}) = 1)"""

_LOADED_FROM_DOCUMENTS = f"""{LOADABLE}, {_DOCUMENTS},
loaded AS (
    SELECT coin_id, date, price_usd FROM loadable WHERE fetch_id IN (SELECT fetch_id FROM documents)
    QUALIFY row_number() OVER (PARTITION BY coin_id, date {_LATEST_RESPONSE}) = 1
)"""


def _gold_after_loading_sql(dates: str) -> str:
    return f"""
WITH {_LOADED_FROM_DOCUMENTS},
written AS (SELECT * FROM loaded WHERE {dates}),
silver AS (
    SELECT * FROM written
    UNION ALL SELECT coin_id, date, price_usd FROM daily_market ANTI JOIN written USING (coin_id, date)
)
({metrics_sql("silver")})
UNION ALL SELECT * EXCLUDE (updated_at) FROM daily_metrics ANTI JOIN silver USING (coin_id, date)"""


GOLD_AFTER_NEWEST_DATE = _gold_after_loading_sql(
    "date = (SELECT max(dt) FROM market_snapshots)"
)
GOLD_AFTER_ALL_DATES = _gold_after_loading_sql("true")
GOLD_FROM_BRONZE = f"WITH {_LOADED_FROM_DOCUMENTS} {metrics_sql('loaded')}"
GOLD_METRICS = metrics_sql("daily_market")

RECOMPUTED_GOLD = f"""
SELECT *, {_RUN_TIME} AS updated_at FROM ({GOLD_METRICS})
UNION ALL SELECT * FROM daily_metrics ANTI JOIN daily_market USING (coin_id, date)"""

AFFECTED_GOLD = f"""
WITH {CORRECTED},
numbered AS (SELECT coin_id, date, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS nth FROM corrected),
written AS (SELECT * FROM numbered SEMI JOIN corrections USING (coin_id, date)),
affected AS (
    SELECT * FROM numbered n SEMI JOIN written w ON n.coin_id = w.coin_id AND n.nth BETWEEN w.nth AND w.nth + 29
)
SELECT * FROM ({metrics_sql("corrected")}) SEMI JOIN affected USING (coin_id, date)"""

GOLD_AFTER_NEXT_DAY = f"""
WITH {_LOADED_FROM_DOCUMENTS},
written AS (SELECT *, true AS fresh FROM loaded WHERE date = (SELECT max(dt) FROM market_snapshots)),
silver AS (
    SELECT * FROM written
    UNION ALL SELECT coin_id, date, price_usd, false FROM daily_market ANTI JOIN written USING (coin_id, date)
),
stamps AS (
    SELECT coin_id, date, CASE WHEN bool_or(fresh) OVER (PARTITION BY coin_id ORDER BY date ROWS 29 PRECEDING)
                               THEN {_RUN_TIME} ELSE {_RUN_TIME} - INTERVAL 24 HOURS END AS updated_at
    FROM silver
)
SELECT * FROM ({metrics_sql("silver")}) JOIN stamps USING (coin_id, date)"""

GOLD_WITHOUT_MANUAL_LOADS = f"""
WITH {CORRECTED},
manual AS (SELECT load_id FROM market_loads WHERE source = 'manual'),
remaining AS (
    SELECT coin_id, date, price_usd FROM market_loads ANTI JOIN manual USING (load_id)
    WHERE coin_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY loaded_at DESC, row_id DESC) = 1
),
repaired AS (
    SELECT * FROM remaining
    UNION ALL SELECT coin_id, date, price_usd FROM daily_market ANTI JOIN remaining USING (coin_id, date)
),
won AS (SELECT coin_id, date, true AS had_won FROM corrections SEMI JOIN manual USING (load_id))
SELECT coin_id, date, CASE WHEN stays IS NULL THEN 'deleted' WHEN had_won THEN 'restored' ELSE 'kept' END AS action,
       price_usd, return_1d_pct, ma_7, ma_30
FROM (SELECT coin_id, date FROM corrected) LEFT JOIN won USING (coin_id, date)
LEFT JOIN (SELECT *, true AS stays FROM ({metrics_sql("repaired")})) USING (coin_id, date)"""

BACKFILLED_SILVER = f"""
WITH lives AS (SELECT coin_id, min(date) AS first_date, max(date) AS last_date FROM daily_market GROUP BY coin_id),
donors AS (
    SELECT coin_id, symbol, name, dt AS date, current_price AS price_usd, coalesce(market_cap, 0) AS market_cap_usd,
           coalesce(total_volume, 0) AS volume_24h_usd, coalesce(price_change_percentage_24h, 0) AS price_change_24h_pct
    FROM market_records JOIN lives ON id = coin_id AND dt BETWEEN first_date AND last_date
    WHERE current_price > 0 AND isfinite(current_price)
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY received_at DESC, record_id DESC) = 1
),
stored AS (
    SELECT coin_id, date, source, coalesce(price_usd > 0 AND isfinite(price_usd), false) AS sound FROM daily_market
),
mended AS (
    SELECT donors.*, CASE WHEN sound IS NULL THEN 'backfill' ELSE source END AS source, {_RUN_TIME} AS ingested_at,
           CASE WHEN sound IS NULL THEN 'inserted' ELSE 'replaced' END AS repair
    FROM donors LEFT JOIN stored USING (coin_id, date) WHERE sound IS NOT true
)
SELECT * FROM mended UNION ALL SELECT *, NULL FROM daily_market ANTI JOIN mended USING (coin_id, date)"""

DOCUMENT_LINEAGE = f"""
WITH {ELEMENTS}, {_DOCUMENTS}, {LOGGED},
entries AS (
    SELECT *, [p FOR p IN string_split(regexp_extract(url, '[?]([^#]*)', 1), '&') IF p = 'ids' OR p ^@ 'ids='][1] AS ids
    FROM logged
)
SELECT d.watchlist_id, d.dt, fetch_id, mode IS NOT NULL AS logged, mode, requested_at, loaded_from, status_code,
       string_split(url, '?')[1] AS url,
       CASE WHEN mode = 'mock' THEN coins
            WHEN regexp_full_match(ids, 'ids=([^%]|%[0-9a-fA-F]{{2}})+')
            THEN string_split(try(url_decode(replace(ids[5:], '+', ' '))), ',') END AS requested_ids
FROM documents d LEFT JOIN entries USING (fetch_id)"""

LANDED_DOCUMENTS = f"""
WITH {ELEMENTS}, {_DOCUMENTS}
SELECT watchlist_id, dt, fetch_id, json_array_length(document)::BIGINT AS elements, sha256(payload) AS payload_sha256
FROM documents"""

MANIFEST_ENTRIES = f"""
WITH {REQUESTS}
SELECT watchlist_id, dt, fetch_id, mode, requested_at, loaded_from, coins, status_code, string_split(url, '?')[1] AS url
FROM requests
QUALIFY row_number() OVER (PARTITION BY watchlist_id, dt ORDER BY requested_at DESC NULLS LAST, fetch_id DESC) = 1"""


def _typed_fields_sql(kind: str, *paths: str) -> str:
    def strictly(path: str) -> str:
        text = f"(e ->> '$.{path}')"
        json_type = f"json_type(e, '$.{path}')"
        fits = {
            "VARCHAR": f"{json_type} = 'VARCHAR'",
            "DOUBLE": f"{json_type} <> 'VARCHAR'",
            "BIGINT": f"{json_type} <> 'VARCHAR' AND try_cast({text} AS DOUBLE) % 1 = 0",
            "TIMESTAMPTZ": rf"regexp_matches({text}, 'T.*(Z|[+-]\d\d(:?\d\d)?)$')",
        }[kind]
        return f"CASE WHEN {fits} THEN try_cast({text} AS {kind}) END AS {path.replace('.', '_')}"

    return ", ".join(map(strictly, paths))


TYPED_RECORDS = f"""
WITH {ELEMENTS}
SELECT fetch_id, pos, dt,
       {_typed_fields_sql("VARCHAR", "id", "symbol", "name", "image")},
       {_typed_fields_sql("DOUBLE", "current_price", "market_cap")}, {_typed_fields_sql("BIGINT", "market_cap_rank")},
       {_typed_fields_sql("DOUBLE", "fully_diluted_valuation", "total_volume", "high_24h", "low_24h")},
       {_typed_fields_sql("DOUBLE", "price_change_24h", "price_change_percentage_24h")},
       {_typed_fields_sql("DOUBLE", "market_cap_change_24h", "market_cap_change_percentage_24h")},
       {_typed_fields_sql("DOUBLE", "circulating_supply", "total_supply", "max_supply")},
       {_typed_fields_sql("DOUBLE", "ath", "ath_change_percentage")}, {_typed_fields_sql("TIMESTAMPTZ", "ath_date")},
       {_typed_fields_sql("DOUBLE", "atl", "atl_change_percentage")}, {_typed_fields_sql("TIMESTAMPTZ", "atl_date")},
       {_typed_fields_sql("DOUBLE", "roi.times")}, {_typed_fields_sql("VARCHAR", "roi.currency")}, {_typed_fields_sql("DOUBLE", "roi.percentage")},
       {_typed_fields_sql("TIMESTAMPTZ", "last_updated")}
FROM elements WHERE json_type(e) = 'OBJECT'"""

SKIPPED_ELEMENTS = f"""
WITH {ELEMENTS}
SELECT fetch_id, pos, dt,
       CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(e, '$.id') IN ('ARRAY', 'OBJECT') AND length(e ->> '$.id') > 2 THEN 'nested_id'
            ELSE 'empty_id' END AS reason,
       coalesce(e::VARCHAR, 'null') AS element
FROM elements ANTI JOIN kept USING (fetch_id, pos)"""

SILVER_AFTER_RESPONSES = f"""
WITH {LOADABLE},
written AS (SELECT * FROM loadable QUALIFY row_number() OVER (PARTITION BY coin_id, date {_LATEST_RESPONSE}) = 1)
SELECT coin_id, symbol, name, date, {_AMOUNTS},
       CASE WHEN known THEN source ELSE 'market_api' END AS source, {_RUN_TIME} AS ingested_at
FROM written LEFT JOIN (SELECT coin_id, date, source, true AS known FROM daily_market) USING (coin_id, date)
UNION ALL SELECT * FROM daily_market ANTI JOIN written USING (coin_id, date)"""


def _silver_after_loads_sql(broken_key: str) -> str:
    return f"""
WITH submitted AS (SELECT DISTINCT * FROM market_loads),
refused AS (SELECT load_id FROM submitted GROUP BY load_id, coin_id, date HAVING {broken_key}),
written AS (
    SELECT * EXCLUDE (source),
           first_value(source) OVER (PARTITION BY coin_id, date ORDER BY loaded_at, row_id) AS first_source
    FROM submitted ANTI JOIN refused USING (load_id)
    QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT coin_id, symbol, name, date, {_AMOUNTS},
       CASE WHEN known THEN source ELSE coalesce(first_source, 'market_api') END AS source, loaded_at AS ingested_at
FROM written LEFT JOIN (SELECT coin_id, date, source, true AS known FROM daily_market) USING (coin_id, date)
UNION ALL SELECT * FROM daily_market ANTI JOIN written USING (coin_id, date)"""


SILVER_AFTER_STRICT_LOADS = _silver_after_loads_sql(
    "coin_id IS NULL OR date IS NULL OR count(*) > 1"
)
SILVER_AFTER_LENIENT_LOADS = _silver_after_loads_sql("coin_id IS NULL OR date IS NULL")

COMPACTED_RECORDS = """
SELECT id AS coin_id, symbol, name, dt AS date, coalesce(current_price, 0) AS price_usd,
       coalesce(market_cap, 0) AS market_cap_usd, coalesce(total_volume, 0) AS volume_24h_usd,
       coalesce(price_change_percentage_24h, 0) AS price_change_24h_pct,
       count(DISTINCT record_id) OVER (PARTITION BY id, dt) AS versions
FROM market_records WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY received_at DESC, record_id DESC) = 1"""

RECORD_METRICS = metrics_sql(f"({COMPACTED_RECORDS})")

EVENT_METRICS = f"""
WITH days AS (
    SELECT user_id, ts::DATE AS date, value FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST) = 1
) {metrics_sql("days", "user_id", "value")}"""

REQUEST_VALIDATION_RESULTS = """
SELECT watchlist_id,
       CASE WHEN coalesce(len(coin_ids), 0) = 0 THEN 'no_ids'
            WHEN list_count(coin_ids) < len(coin_ids) THEN 'null_id'
            WHEN vs_currency IS DISTINCT FROM 'usd' THEN 'bad_currency' ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN array_to_string(coin_ids, ',') END AS ids,
       CASE WHEN verdict = 'ok' THEN len(coin_ids)::INT END AS per_page,
       coalesce(list_count(coin_ids) - list_unique(coin_ids), 0)::INT AS repeated_ids
FROM watchlists"""

_LATEST_RECORDS = """
latest AS (
    SELECT id AS coin_id, symbol, current_price, market_cap FROM market_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) = 1
)"""
_ORDER_BY_MARKET_CAP = (
    "ORDER BY nullif(market_cap, 'nan'::DOUBLE) DESC NULLS LAST, coin_id"
)

WATCHLIST_PAGES = f"""
WITH {_LATEST_RECORDS},
asked AS (SELECT DISTINCT watchlist_id, unnest(coin_ids) AS coin_id FROM watchlists WHERE vs_currency = 'usd')
SELECT watchlist_id, coin_id, (row_number() OVER (PARTITION BY watchlist_id {_ORDER_BY_MARKET_CAP}))::INT AS position,
       symbol, current_price, market_cap
FROM asked JOIN latest USING (coin_id)"""

SECOND_LISTING_PAGE = f"""
WITH {_LATEST_RECORDS}
SELECT (row_number() OVER ({_ORDER_BY_MARKET_CAP}))::INT AS position, * FROM latest WHERE coin_id <> ''
QUALIFY position BETWEEN 18 AND 34"""
