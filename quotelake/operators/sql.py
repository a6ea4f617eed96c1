"""DuckDB SQL equivalents of the operators, used to build the reference queries that jobs are tested against."""

# CTEs over market_snapshots: array payloads, their elements, and the objects with a valid id.
ELEMENTS = """
arrays AS (
    SELECT * FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM market_snapshots
    ) WHERE json_type(document) = 'ARRAY'
),
elements AS (
    SELECT fetch_id, watchlist_id, dt, landed_at, unnest(json_extract(document, '$[*]')) AS e,
           unnest(range(json_array_length(document)::BIGINT))::INT AS pos
    FROM arrays
),
kept AS (
    SELECT *, e ->> '$.id' AS coin_id FROM elements
    WHERE CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN (e ->> '$.id') <> ''
               WHEN json_type(e, '$.id') = 'BOOLEAN' THEN (e ->> '$.id') = 'true'
               ELSE try_cast(e ->> '$.id' AS DOUBLE) <> 0 END
)"""


def _amount(field: str) -> str:
    type_expr = f"json_type(e, '$.{field}')"
    text_expr = f"(e ->> '$.{field}')"
    return f"""
        CASE WHEN {text_expr} IS NULL OR {text_expr} = '' THEN 0
             WHEN {type_expr} <> 'VARCHAR' AND {text_expr} IN ('false', '[]', '{{}}') THEN 0
             WHEN {type_expr} = 'BOOLEAN' THEN 1
             ELSE try_cast({text_expr} AS DOUBLE) END"""


# CTEs for the cleaned rows, per-payload validation checks, and the rows of payloads that pass validation.
LOADABLE = f"""{ELEMENTS},
cleaned AS (
    SELECT fetch_id, landed_at, coin_id, e ->> '$.symbol' AS symbol, e ->> '$.name' AS name, dt AS date,
           {_amount("current_price")} AS price_usd,
           {_amount("market_cap")} AS market_cap_usd,
           {_amount("total_volume")} AS volume_24h_usd,
           {_amount("price_change_percentage_24h")} AS price_change_24h_pct
    FROM kept
),
checks AS (
    SELECT fetch_id, count(*) AS kept, count(DISTINCT coin_id) < count(*) AS repeated_id,
           bool_or(price_usd + market_cap_usd + volume_24h_usd + price_change_24h_pct IS NULL) AS bad_amount
    FROM cleaned GROUP BY fetch_id
),
loadable AS (
    SELECT * FROM cleaned WHERE fetch_id IN (SELECT fetch_id FROM checks WHERE NOT repeated_id AND NOT bad_amount)
)"""

# CTEs over daily_market: rows with a valid price, and returns where the previous day also has one.
PRICED = (
    "priced AS (SELECT * FROM daily_market WHERE price_usd > 0 AND isfinite(price_usd))"
)
RETURNS = f"""{PRICED},
returns AS (
    SELECT today.*, today.price_usd / before.price_usd - 1 AS daily_return,
           ln(today.price_usd / before.price_usd) AS log_return
    FROM priced today JOIN priced before ON today.coin_id = before.coin_id AND today.date = before.date + 1
)"""

# CTE over market_records: distinct records with a coin id and a valid price.
PRICED_RECORDS = """
priced_records AS (
    SELECT DISTINCT record_id, id AS coin_id, dt, received_at, last_updated, current_price, market_cap, total_volume
    FROM market_records WHERE id <> '' AND current_price > 0 AND isfinite(current_price)
)"""

# CTEs over market_loads: the latest row per key, and daily_market prices with those rows upserted.
CORRECTED = """
corrections AS (
    SELECT * FROM market_loads WHERE coin_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY loaded_at DESC, row_id DESC) = 1
),
corrected AS (
    SELECT coin_id, date, price_usd FROM corrections
    UNION ALL SELECT coin_id, date, price_usd FROM daily_market ANTI JOIN corrections USING (coin_id, date)
)"""

# CTEs over fetch_log: distinct fetches with a parsed request timestamp, and the successful subset.
LOGGED = r"""
logged AS (
    SELECT DISTINCT *, CASE WHEN regexp_matches(requested_at_utc, 'T.*(Z|[+-]\d\d(:?\d\d)?)$')
                            THEN try_cast(requested_at_utc AS TIMESTAMPTZ) END AS requested_at
    FROM fetch_log
)"""
REQUESTS = f"{LOGGED}, requests AS (SELECT * FROM logged WHERE mode = 'mock' OR status_code < 400)"


def metrics_sql(relation: str, key: str = "coin_id", value: str = "price_usd") -> str:
    """Build a query that computes the return and moving averages over ``relation``."""
    return f"""
    SELECT {key}, date, {value},
           ({value} - lag({value}) OVER w) / nullif(lag({value}) OVER w, 0) * 100 AS return_1d_pct,
           avg({value}) OVER (w ROWS 6 PRECEDING) AS ma_7,
           avg({value}) OVER (w ROWS 29 PRECEDING) AS ma_30
    FROM {relation} WINDOW w AS (PARTITION BY {key} ORDER BY date)"""
