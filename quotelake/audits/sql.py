"""What the audits return, stated in DuckDB's SQL over the input tables. The tests compare the two."""

from quotelake.operators.sql import (
    CORRECTED,
    ELEMENTS,
    LOADABLE,
    PRICED,
    PRICED_RECORDS,
    RETURNS,
    metrics_sql,
)
from quotelake.schemas import AMOUNT_COLUMNS, DAILY_VALUES, SOURCE_FIELDS

RESPONSE_VALIDATION_RESULTS = f"""
WITH {LOADABLE}
SELECT fetch_id, s.dt,
       CASE WHEN s.payload IS NULL THEN 'missing' WHEN NOT json_valid(s.payload) THEN 'bad_json'
            WHEN document IS NULL THEN 'not_array' WHEN bad_amount THEN 'bad_amount'
            WHEN checks.kept IS NULL THEN 'no_rows' WHEN repeated_id THEN 'repeated_id' ELSE 'ok' END AS verdict,
       json_array_length(document)::BIGINT AS elements,
       CASE WHEN document IS NOT NULL THEN coalesce(checks.kept, 0) END AS kept
FROM market_snapshots s LEFT JOIN arrays USING (fetch_id) LEFT JOIN checks USING (fetch_id)"""

AMOUNT_KINDS = f"""
WITH {ELEMENTS},
fields AS (SELECT dt, e, unnest({list(AMOUNT_COLUMNS)}) AS field FROM kept),
kinds AS (
    SELECT dt, field, json_type(e, '$.' || field) AS type, e ->> ('$.' || field) AS text,
           CASE WHEN type IS NULL THEN 'absent' WHEN type = 'NULL' THEN 'null'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN text = '' OR (type <> 'VARCHAR' AND text IN ('false', '[]', '{{}}')) THEN 'empty'
                WHEN type = 'BOOLEAN' OR try_cast(text AS DOUBLE) IS NOT NULL THEN 'converted'
                ELSE 'unusable' END AS kind
    FROM fields
)
SELECT dt, field, count(*) FILTER (kind = 'number') AS n_number, count(*) FILTER (kind = 'absent') AS n_absent,
       count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'empty') AS n_empty,
       count(*) FILTER (kind = 'converted') AS n_converted, count(*) FILTER (kind = 'unusable') AS n_unusable,
       count(*) FILTER (kind IN ('absent', 'null', 'empty')) AS n_zero_filled
FROM kinds GROUP BY dt, field"""

FIELD_PROFILE = f"""
WITH {ELEMENTS},
fields AS (
    SELECT fetch_id, dt, unnest(json_keys(e)) AS field, unnest(json_type(e, '$.*')) AS type
    FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT field,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT fetch_id) AS payloads, min(dt) AS first_dt, max(dt) AS last_dt,
       field IN {tuple(SOURCE_FIELDS)} AS expected
FROM fields GROUP BY 1, 2"""

MISDATED_RESPONSES = rf"""
WITH {ELEMENTS},
quotes AS (
    SELECT *, try_cast(e ->> '$.last_updated' AS TIMESTAMPTZ) AS instant, (instant AT TIME ZONE 'UTC')::DATE AS day
    FROM elements WHERE regexp_matches(e ->> '$.last_updated', 'T.*(Z|[+-]\d\d(:?\d\d)?)$')
)
SELECT fetch_id, watchlist_id, dt, count(instant) AS quotes, count(*) FILTER (day < dt) AS n_stale,
       count(*) FILTER (day > dt + 1) AS n_ahead, min(instant) AS oldest, max(instant) AS newest
FROM quotes GROUP BY ALL HAVING n_stale + n_ahead > 0"""

PRICE_REVISIONS = f"""
WITH {LOADABLE}, rows AS (SELECT *, price_usd > 0 AND isfinite(price_usd) AS is_real FROM loadable)
SELECT coin_id, date, first(fetch_id ORDER BY landed_at, fetch_id) FILTER (is_real) AS first_fetch_id,
       last(fetch_id ORDER BY landed_at, fetch_id) AS last_fetch_id,
       ((max(landed_at) AT TIME ZONE 'UTC')::DATE - date)::INT AS days_late, days_late > 1 AS refetched,
       first(price_usd ORDER BY landed_at, fetch_id) FILTER (is_real) AS first_price_usd,
       last(price_usd ORDER BY landed_at, fetch_id) AS last_price_usd,
       (last_price_usd - first_price_usd) / first_price_usd * 100 AS change_pct
FROM rows GROUP BY coin_id, date HAVING abs(change_pct) > 5"""

REQUEST_COVERAGE = f"""
WITH {ELEMENTS},
asked AS (SELECT DISTINCT watchlist_id, unnest(coin_ids) AS coin_id FROM watchlists),
returned AS (
    SELECT DISTINCT fetch_id, e ->> '$.id' AS coin_id, dt AS returned_dt
    FROM elements WHERE json_type(e, '$.id') = 'VARCHAR'
)
SELECT watchlist_id, coin_id, count(*) AS payloads, count(returned_dt) AS returned, max(returned_dt) AS last_returned_dt
FROM asked JOIN arrays USING (watchlist_id) LEFT JOIN returned USING (fetch_id, coin_id)
WHERE coin_id IS NOT NULL GROUP BY ALL"""

FETCH_HEALTH = """
WITH fetches AS (
    SELECT fetch_id, dt, watchlist_id,
           CASE WHEN mode = 'mock' THEN 'mock' WHEN status_code < 400 THEN 'ok'
                WHEN status_code = 429 THEN 'limited' ELSE 'failed' END AS class,
           count(*) OVER (PARTITION BY dt, watchlist_id) AS tries
    FROM (SELECT DISTINCT * FROM fetch_log)
)
SELECT dt, count(*) AS fetches, count(*) FILTER (class = 'mock') AS n_mock, count(*) FILTER (class = 'ok') AS n_ok,
       count(*) FILTER (class = 'limited') AS n_rate_limited, count(*) FILTER (class = 'failed') AS n_failed,
       count(DISTINCT watchlist_id) AS watchlists,
       count(DISTINCT watchlist_id) - count(DISTINCT watchlist_id) FILTER (class IN ('mock', 'ok')) AS unserved,
       count(DISTINCT watchlist_id) FILTER (tries > 1) AS refetched
FROM fetches GROUP BY dt"""

RETRIES = r"""
WITH attempts AS (
    SELECT DISTINCT *, (mode = 'mock' OR status_code < 400) IS TRUE AS ok,
           CASE WHEN regexp_matches(requested_at_utc, 'T.*(Z|[+-]\d\d(:?\d\d)?)$')
                THEN epoch_us(try_cast(requested_at_utc AS TIMESTAMPTZ)) END AS micros
    FROM fetch_log
),
until_success AS (
    SELECT * FROM attempts QUALIFY count(*) FILTER (ok) OVER (
        PARTITION BY watchlist_id, dt ORDER BY micros NULLS FIRST, fetch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
)
SELECT watchlist_id, dt, count(*) FILTER (NOT ok) AS failures,
       count(*) FILTER (NOT ok AND status_code = 429) AS rate_limited, max(fetch_id) FILTER (ok) AS recovered_by,
       (max(micros) FILTER (ok) - min(micros) FILTER (NOT ok)) / 1e6 AS recovery_seconds
FROM until_success GROUP BY watchlist_id, dt HAVING failures > 0"""

LANDING_DELAYS = f"""
WITH {ELEMENTS},
fetched AS (SELECT dt, watchlist_id FROM fetch_log UNION SELECT dt, watchlist_id FROM market_snapshots),
served AS (
    SELECT dt, watchlist_id, min(landed_at) AS served_at, (epoch_us(served_at) - epoch_us(dt + 1)) / 3600e6 AS delay
    FROM arrays GROUP BY dt, watchlist_id
)
SELECT dt, count(served_at) AS watchlists, count(*) FILTER (delay <= 6) AS on_time,
       count(*) - count(served_at) AS unserved, max(delay) AS worst_delay_hours, max(served_at) AS complete_at
FROM fetched LEFT JOIN served USING (dt, watchlist_id) GROUP BY dt"""

MISSING_RESPONSES = """
WITH seen AS (SELECT watchlist_id, dt FROM fetch_log UNION SELECT watchlist_id, dt FROM market_snapshots),
starts AS (SELECT watchlist_id, min(dt) AS first_dt, (SELECT max(dt) FROM seen) AS last_dt FROM seen GROUP BY 1),
expected AS (SELECT watchlist_id, first_dt + unnest(range(last_dt - first_dt + 1))::INT AS dt FROM starts),
missing AS (
    SELECT * FROM expected EXCEPT SELECT watchlist_id, dt FROM market_snapshots WHERE payload IS NOT NULL
)
SELECT watchlist_id, dt, count(DISTINCT fetch_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'not_requested' WHEN bool_or(mode = 'mock' OR status_code < 400) THEN 'not_landed'
            ELSE 'fetch_failed' END AS reason
FROM missing LEFT JOIN fetch_log USING (watchlist_id, dt) GROUP BY watchlist_id, dt"""

KEY_VIOLATIONS = """
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, load_id, coin_id, date,
       CASE WHEN coin_id IS NULL OR date IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
       count(DISTINCT row_id) AS n_rows
FROM market_loads GROUP BY load_id, coin_id, date HAVING violation = 'null_key' OR n_rows > 1"""

LOAD_ROW_COUNTS = f"""
WITH submitted AS (
    SELECT DISTINCT *, load_id NOT IN (SELECT load_id FROM ({KEY_VIOLATIONS})) AS accepted FROM market_loads
),
applied AS (
    SELECT load_id, accepted,
           known IS NULL AND row_number() OVER (PARTITION BY accepted, coin_id, date ORDER BY loaded_at, row_id) = 1
               AS inserts
    FROM submitted LEFT JOIN (SELECT coin_id, date, true AS known FROM daily_market) USING (coin_id, date)
)
SELECT load_id, count(*) AS rows_in, accepted, count(*) FILTER (accepted AND inserts) AS inserted,
       count(*) FILTER (accepted AND NOT inserts) AS updated, count(*) FILTER (accepted) AS rows_upserted
FROM applied GROUP BY load_id, accepted"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN c.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in DAILY_VALUES
)
CHANGE_FEED = f"""
WITH {CORRECTED}
SELECT c.coin_id, c.date, CASE WHEN s.coin_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN s.coin_id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
       s.price_usd AS old_price_usd, c.price_usd AS new_price_usd, row_id
FROM corrections c LEFT JOIN daily_market s ON c.coin_id = s.coin_id AND c.date = s.date
WHERE changed_columns IS DISTINCT FROM ''"""

RECORD_QUALITY = """
WITH records AS (
    SELECT record_id, dt, id, current_price AS price, low_24h, high_24h, market_cap, circulating_supply AS supply,
           epoch_us(received_at) - epoch_us(last_updated) AS age, count(*) AS copies
    FROM market_records GROUP BY ALL
)
SELECT dt, count(*) AS records, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (id IS NULL OR id = '') AS no_id,
       count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_price,
       count(*) FILTER (
           isfinite(price) AND (isfinite(low_24h) AND price < low_24h OR isfinite(high_24h) AND price > high_24h)
       ) AS outside_range,
       count(*) FILTER (
           isfinite(price) AND isfinite(market_cap) AND isfinite(supply)
           AND abs(market_cap - price * supply) > 0.01 * abs(market_cap)
       ) AS cap_mismatch,
       count(*) FILTER (age > 86400000000) AS stale, count(*) FILTER (age < 0) AS future
FROM records GROUP BY dt"""

PRICE_DISAGREEMENTS = f"""
WITH {PRICED_RECORDS},
polled AS (
    SELECT coin_id, dt AS date, current_price AS raw_price FROM priced_records
    QUALIFY row_number() OVER (PARTITION BY coin_id, dt ORDER BY received_at DESC, record_id DESC) = 1
),
silver AS (
    SELECT coin_id, date, price_usd AS silver_price, true AS known FROM daily_market
    WHERE date BETWEEN (SELECT min(dt) FROM market_records) AND (SELECT max(dt) FROM market_records)
)
SELECT coin_id, date,
       CASE WHEN known IS NULL THEN 'only_raw' WHEN raw_price IS NULL THEN 'only_silver'
            WHEN (silver_price > 0 AND isfinite(silver_price)) IS NOT TRUE THEN 'no_silver_price'
            WHEN abs(raw_price - silver_price) > 0.05 * silver_price THEN 'differs' END AS status,
       raw_price, silver_price
FROM polled FULL JOIN silver USING (coin_id, date) WHERE status IS NOT NULL"""

SERIES_GAPS = """
SELECT coin_id, date + 1 AS gap_start, lead(date) OVER w - 1 AS gap_end,
       (lead(date) OVER w - date - 1)::INT AS days_missing,
       price_usd AS price_before, lead(price_usd) OVER w AS price_after
FROM daily_market WINDOW w AS (PARTITION BY coin_id ORDER BY date) QUALIFY days_missing > 0"""

PRICE_SPIKES = f"""
WITH {PRICED},
numbered AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS nth FROM priced)
SELECT p.coin_id, p.date, p.price_usd, median(n.price_usd) AS typical_price, p.price_usd / typical_price AS ratio
FROM numbered p JOIN numbered n ON p.coin_id = n.coin_id AND abs(p.nth - n.nth) BETWEEN 1 AND 3
GROUP BY p.coin_id, p.date, p.price_usd HAVING count(*) >= 3 AND (ratio > 5 OR ratio < 0.2)"""

STALE_PRICE_RUNS = f"""
WITH {PRICED},
runs AS (
    SELECT *, max(date) OVER (PARTITION BY coin_id) AS final_date,
           row_number() OVER (PARTITION BY coin_id ORDER BY date)
           - row_number() OVER (PARTITION BY coin_id, price_usd ORDER BY date) AS run
    FROM priced
)
SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, price_usd,
       bool_or(date = final_date) AS ongoing
FROM runs GROUP BY coin_id, price_usd, run HAVING n_rows >= 5"""

CHANGE_MISMATCHES = f"""
WITH {RETURNS},
compared AS (
    SELECT *, abs(100 * daily_return - price_change_24h_pct) AS deviation
    FROM returns WHERE isfinite(price_change_24h_pct) AND price_change_24h_pct <> 0
)
SELECT coin_id, count(*) AS compared, count(*) FILTER (deviation > 1) AS mismatches,
       max(deviation) FILTER (deviation > 1) AS max_deviation,
       first(date ORDER BY deviation DESC, date) FILTER (deviation > 1) AS worst_date
FROM compared GROUP BY coin_id"""

_DRIFT_CONDITION = " OR ".join(
    f"coalesce(isfinite(f.{name}), false) <> coalesce(isfinite(g.{name}), false)"
    f" OR isfinite(f.{name}) AND abs(f.{name} - g.{name}) > 0.01 * abs(f.{name})"
    for name in ("price_usd", "ma_7", "ma_30")
)
GOLD_DRIFT = f"""
WITH classes AS (
    SELECT coalesce(f.coin_id, g.coin_id) AS coin_id, f.date,
           CASE WHEN g.date IS NULL THEN 'missing' WHEN f.date IS NULL THEN 'orphan'
                WHEN {_DRIFT_CONDITION} THEN 'drifted' ELSE 'close' END AS class
    FROM ({metrics_sql("daily_market")}) f FULL JOIN daily_metrics g ON f.coin_id = g.coin_id AND f.date = g.date
)
SELECT coin_id, count(*) FILTER (class = 'missing') AS n_missing, count(*) FILTER (class = 'orphan') AS n_orphan,
       count(*) FILTER (class = 'drifted') AS n_drifted, count(*) FILTER (class = 'close') AS n_close,
       min(date) FILTER (class IN ('missing', 'drifted')) AS refresh_from
FROM classes GROUP BY coin_id"""
