"""DuckDB reference queries that the tests compare with each stream's output after all input is processed."""

from quotelake.operators.sql import (
    CORRECTED,
    LOADABLE,
    PRICED_RECORDS,
    REQUESTS,
    metrics_sql,
)

SILVER_FROM_RESPONSES = f"""
WITH {LOADABLE}
SELECT * EXCLUDE (fetch_id, landed_at), fetch_id FROM loadable
QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY landed_at DESC, fetch_id DESC) = 1"""

CORRECTED_GOLD = f"WITH {CORRECTED} {metrics_sql('corrected')}"

LATEST_QUOTES = f"""
WITH {PRICED_RECORDS}
SELECT coin_id, record_id, last_updated, current_price, market_cap, total_volume
FROM priced_records WHERE last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY last_updated DESC, record_id DESC) = 1"""

DISTINCT_QUOTES = """
SELECT id AS coin_id, last_updated, current_price, min(record_id) AS record_id
FROM market_records WHERE id <> '' AND last_updated IS NOT NULL AND current_price IS NOT NULL GROUP BY ALL"""

HOURLY_CANDLES = f"""
WITH {PRICED_RECORDS}
SELECT coin_id, to_timestamp(floor(epoch(last_updated) / 3600) * 3600) AS hour_start,
       first(current_price ORDER BY last_updated, record_id) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY last_updated, record_id) AS close_price, count(*) AS records
FROM priced_records WHERE received_at <= last_updated + INTERVAL 2 HOURS GROUP BY ALL"""

LATE_RECORDS = f"""
WITH {PRICED_RECORDS}
SELECT record_id, coin_id FROM priced_records WHERE received_at > last_updated + INTERVAL 2 HOURS"""

SLIDING_AVERAGES = f"""
WITH {PRICED_RECORDS},
placed AS (SELECT *, floor(epoch(received_at) / 21600) - unnest(range(4)) AS step FROM priced_records)
SELECT coin_id, to_timestamp(step * 21600) AS window_start, count(*) AS records, avg(current_price) AS avg_price
FROM placed GROUP BY ALL"""

PRICE_ALERTS = f"""
WITH RECURSIVE {PRICED_RECORDS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY received_at, record_id) AS nth FROM priced_records
),
anchors AS (
    SELECT coin_id, nth + 1 AS nth, current_price AS anchor FROM numbered WHERE nth = 1
    UNION ALL
    SELECT coin_id, nth + 1, CASE WHEN abs(current_price - anchor) >= 0.1 * anchor THEN current_price ELSE anchor END
    FROM anchors JOIN numbered USING (coin_id, nth)
)
SELECT record_id, coin_id, received_at, current_price, anchor AS anchor_price,
       (current_price - anchor) / anchor * 100 AS move_pct
FROM numbered JOIN anchors USING (coin_id, nth) WHERE abs(current_price - anchor) >= 0.1 * anchor"""

FETCH_OUTCOMES = f"""
WITH {REQUESTS},
matches AS (
    SELECT fetch_id, 'matched' AS status, requested_at, landed_at FROM requests JOIN market_snapshots USING (fetch_id)
    WHERE landed_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
)
SELECT * FROM matches
UNION ALL SELECT fetch_id, 'no_payload', requested_at, NULL FROM requests ANTI JOIN matches USING (fetch_id)
UNION ALL SELECT fetch_id, 'no_request', NULL, landed_at FROM market_snapshots ANTI JOIN matches USING (fetch_id)"""
