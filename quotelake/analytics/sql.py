"""What the analytics return, stated in DuckDB's SQL over the input tables. The tests compare the two."""

from quotelake.operators.sql import PRICED, PRICED_RECORDS, RETURNS, metrics_sql

_NUMBERED_CTE = f"""{PRICED},
numbered AS (
    SELECT coin_id, date, price_usd, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS nth FROM priced
)"""
_MEMBERS_CTE = "members AS (SELECT DISTINCT watchlist_id, unnest(coin_ids) AS coin_id FROM watchlists)"
_CORRELATION_EXPR = """
CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
     THEN corr(a.log_return, b.log_return) END AS correlation"""

FILLED_METRICS = f"""
WITH {PRICED},
spans AS (SELECT coin_id, min(date) AS first_date, max(date) AS last_date FROM priced GROUP BY coin_id),
calendar AS (SELECT coin_id, first_date + unnest(range(last_date - first_date + 1))::INT AS date FROM spans),
filled AS (
    SELECT c.coin_id, c.date, price_usd, (c.date - p.date)::INT AS days_stale
    FROM calendar c ASOF JOIN priced p ON c.coin_id = p.coin_id AND c.date >= p.date
)
SELECT filled.*, return_1d_pct, ma_7, ma_30 FROM filled JOIN ({metrics_sql("filled")}) USING (coin_id, date)"""

CROSSOVERS = f"""
WITH {_NUMBERED_CTE},
sided AS (
    SELECT m.*, CASE WHEN ma_7 > ma_30 * (1 + 1e-9) THEN 'above' WHEN ma_7 < ma_30 * (1 - 1e-9) THEN 'below' END AS side
    FROM ({metrics_sql("priced")}) m JOIN numbered USING (coin_id, date) WHERE nth >= 30
)
SELECT coin_id, date, side, price_usd, ma_7, ma_30 FROM sided WHERE side IS NOT NULL
QUALIFY side <> lag(side) OVER (PARTITION BY coin_id ORDER BY date)"""

TRAILING_RETURNS = f"""
WITH {PRICED}
SELECT p.coin_id, p.date, p.price_usd,
       (p.price_usd - a.price_usd) / a.price_usd * 100 AS return_7d_pct,
       (p.price_usd - b.price_usd) / b.price_usd * 100 AS return_30d_pct,
       (p.price_usd - c.price_usd) / c.price_usd * 100 AS return_90d_pct
FROM priced p
ASOF LEFT JOIN priced a ON p.coin_id = a.coin_id AND p.date - 7 >= a.date
ASOF LEFT JOIN priced b ON p.coin_id = b.coin_id AND p.date - 30 >= b.date
ASOF LEFT JOIN priced c ON p.coin_id = c.coin_id AND p.date - 90 >= c.date"""

ROLLING_VOLATILITY = f"""
WITH {RETURNS}
SELECT r.coin_id, r.date, count(*) AS n_returns, stddev_samp(w.log_return) * sqrt(365) AS volatility
FROM returns r JOIN returns w ON r.coin_id = w.coin_id AND r.date - w.date BETWEEN 0 AND 29 GROUP BY ALL"""

DRAWDOWNS = f"""
WITH {PRICED},
falls AS (
    SELECT coin_id, date, max(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS peak,
           (peak - price_usd) / peak * 100 AS fall
    FROM priced
),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall DESC, date) = 1)
SELECT coin_id, fall AS max_drawdown_pct,
       min(p.date) FILTER (fall > 0 AND price_usd = peak) AS peak_date,
       min(w.date) FILTER (fall > 0) AS trough_date,
       min(p.date) FILTER (fall > 0 AND p.date > w.date AND price_usd >= peak) AS recovery_date
FROM worst w JOIN priced p USING (coin_id) GROUP BY coin_id, fall"""

PRICE_BARS = f"""
WITH {PRICED},
placed AS (
    SELECT *, 'week' AS period, date_trunc('week', date)::DATE AS period_start FROM priced
    UNION ALL SELECT *, 'month', date_trunc('month', date)::DATE FROM priced
)
SELECT coin_id, period, period_start, first(price_usd ORDER BY date) AS open_price, max(price_usd) AS high_price,
       min(price_usd) AS low_price, last(price_usd ORDER BY date) AS close_price, count(*) AS days,
       sum(volume_24h_usd) FILTER (volume_24h_usd >= 0 AND isfinite(volume_24h_usd)) AS volume_usd
FROM placed GROUP BY ALL"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {_NUMBERED_CTE},
averaged AS (
    SELECT *, price_usd AS ema_7, price_usd AS ema_30 FROM numbered WHERE nth = 1
    UNION ALL
    SELECT n.*, 2 / 8 * n.price_usd + (1 - 2 / 8) * ema_7, 2 / 31 * n.price_usd + (1 - 2 / 31) * ema_30
    FROM averaged a JOIN numbered n ON n.coin_id = a.coin_id AND n.nth = a.nth + 1
)
SELECT * EXCLUDE (nth) FROM averaged"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {_NUMBERED_CTE},
moves AS (
    SELECT n.*, greatest(n.price_usd - p.price_usd, 0) AS gain, greatest(p.price_usd - n.price_usd, 0) AS loss
    FROM numbered n JOIN numbered p ON n.coin_id = p.coin_id AND n.nth = p.nth + 1
),
smoothed AS (
    SELECT coin_id, max(date) AS date, max(nth) AS step, avg(gain) AS gain, avg(loss) AS loss
    FROM moves WHERE nth <= 15 GROUP BY coin_id HAVING count(*) = 14
    UNION ALL
    SELECT m.coin_id, m.date, m.nth, (13 * s.gain + m.gain) / 14, (13 * s.loss + m.loss) / 14
    FROM smoothed s JOIN moves m ON m.coin_id = s.coin_id AND m.nth = s.step + 1
)
SELECT coin_id, date, 100 * gain / nullif(gain + loss, 0) AS rsi FROM smoothed"""

TOP_MOVERS = f"""
WITH {RETURNS},
ranked AS (
    SELECT *, 'gainer' AS direction, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, coin_id) AS place
    FROM returns WHERE daily_return > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY date ORDER BY daily_return, coin_id)
    FROM returns WHERE daily_return < 0
)
SELECT date, direction, place::INT AS position, coin_id, price_usd, 100 * daily_return AS return_pct
FROM ranked WHERE place <= 10"""

MARKET_SUMMARY = f"""
WITH {RETURNS},
coins AS (
    SELECT coin_id, date, daily_return,
           CASE WHEN m.market_cap_usd > 0 AND isfinite(m.market_cap_usd) THEN m.market_cap_usd END AS cap,
           CASE WHEN m.volume_24h_usd > 0 AND isfinite(m.volume_24h_usd) THEN m.volume_24h_usd END AS volume
    FROM daily_market m LEFT JOIN returns USING (coin_id, date)
)
SELECT date, count(*) AS coins, coalesce(sum(cap), 0) AS total_cap_usd, coalesce(sum(volume), 0) AS total_volume_usd,
       count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
       first(coin_id ORDER BY cap DESC, coin_id) FILTER (cap IS NOT NULL) AS leader,
       max(cap) / sum(cap) * 100 AS dominance_pct
FROM coins GROUP BY date"""

CAP_RANKS = """
WITH ranked AS (
    SELECT coin_id, date, rank() OVER (PARTITION BY date ORDER BY market_cap_usd DESC) AS cap_rank,
           market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY date) * 100 AS share_pct
    FROM daily_market WHERE market_cap_usd > 0 AND isfinite(market_cap_usd)
)
SELECT today.*, before.cap_rank - today.cap_rank AS places_gained
FROM ranked today LEFT JOIN ranked before ON today.coin_id = before.coin_id AND today.date = before.date + 1"""

CAP_INDEX = f"""
WITH {PRICED},
calendar AS (SELECT date, lag(date) OVER (ORDER BY date) AS prior_date FROM (SELECT DISTINCT date FROM daily_market)),
members AS (
    SELECT c.date, p.market_cap_usd AS weight, t.price_usd / p.price_usd AS factor
    FROM calendar c JOIN priced t ON t.date = c.date JOIN priced p ON p.date = c.prior_date AND p.coin_id = t.coin_id
    WHERE weight > 0 AND isfinite(weight) AND factor BETWEEN 0.2 AND 5
    QUALIFY row_number() OVER (PARTITION BY c.date ORDER BY weight DESC, t.coin_id) <= 100
),
links AS (
    SELECT date, count(weight) AS members, coalesce(sum(weight * factor) / sum(weight), 1) AS growth
    FROM calendar LEFT JOIN members USING (date) GROUP BY date
)
SELECT *, 100 * product(growth) OVER (ORDER BY date) AS index_level FROM links"""

BETAS = f"""
WITH {RETURNS}
SELECT a.coin_id, count(*) AS n_days,
       CASE WHEN min(b.log_return) < max(b.log_return) THEN regr_slope(a.log_return, b.log_return) END AS beta,
       {_CORRELATION_EXPR}
FROM returns a JOIN returns b ON a.date = b.date AND b.coin_id = 'zorvanth' GROUP BY a.coin_id HAVING n_days >= 20"""

CROSS_RATES = f"""
WITH {PRICED_RECORDS},
quotes AS (SELECT * FROM priced_records WHERE last_updated IS NOT NULL),
rates AS (
    SELECT * FROM quotes WHERE coin_id = 'zorvanth'
    QUALIFY row_number() OVER (PARTITION BY last_updated ORDER BY record_id DESC) = 1
),
paired AS (
    SELECT q.record_id, q.coin_id, r.record_id AS rate_id, q.current_price / r.current_price AS price,
           epoch_us(q.last_updated) - epoch_us(r.last_updated) <= 86400000000 AS fresh
    FROM quotes q ASOF LEFT JOIN rates r ON q.last_updated >= r.last_updated
)
SELECT record_id, coin_id, CASE WHEN fresh THEN rate_id END AS rate_record_id,
       CASE WHEN fresh THEN price END AS cross_price
FROM paired"""

PORTFOLIO_VALUES = f"""
WITH {RETURNS}, {_MEMBERS_CTE},
days AS (
    SELECT watchlist_id, date, count(*) AS coins, 1 + avg(daily_return) AS growth
    FROM members JOIN returns USING (coin_id) WHERE daily_return BETWEEN -0.8 AND 4 GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY watchlist_id ORDER BY date) AS portfolio_value FROM days"""

WATCHLIST_CORRELATIONS = f"""
WITH {RETURNS}, {_MEMBERS_CTE},
pairs AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS watchlists
    FROM members a JOIN members b USING (watchlist_id) WHERE a.coin_id < b.coin_id GROUP BY ALL
)
SELECT coin_a, coin_b, pairs.watchlists, count(*) AS n_days, {_CORRELATION_EXPR}
FROM pairs JOIN returns a ON a.coin_id = coin_a JOIN returns b ON b.coin_id = coin_b AND b.date = a.date
GROUP BY 1, 2, 3 HAVING n_days >= 20"""

LABEL_HISTORY = """
WITH runs AS (
    SELECT coin_id, symbol, name, date,
           row_number() OVER (PARTITION BY coin_id ORDER BY date)
           - row_number() OVER (PARTITION BY coin_id, symbol, name ORDER BY date) AS run
    FROM daily_market WHERE symbol IS NOT NULL AND name IS NOT NULL
),
versions AS (SELECT coin_id, symbol, name, min(date) AS valid_from, count(*) AS n_rows FROM runs GROUP BY 1, 2, 3, run)
SELECT coin_id, (row_number() OVER w)::INT AS version, symbol, name, valid_from,
       lead(valid_from) OVER w - 1 AS valid_to, n_rows
FROM versions WINDOW w AS (PARTITION BY coin_id ORDER BY valid_from)"""

SHARED_SYMBOLS = """
WITH tickers AS (
    SELECT coin_id, lower(symbol) AS ticker, market_cap_usd FROM daily_market WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) = 1
)
SELECT coin_id, ticker AS symbol, count(*) OVER w AS coins, market_cap_usd,
       row_number() OVER (w ORDER BY nullif(market_cap_usd, 'nan'::DOUBLE) DESC NULLS LAST, coin_id) = 1 AS is_primary
FROM tickers WINDOW w AS (PARTITION BY ticker) QUALIFY coins > 1"""

LINEAGE_GROUPS = """
WITH RECURSIVE labelled AS (SELECT DISTINCT coin_id, symbol, name FROM daily_market WHERE symbol <> '' AND name <> ''),
links AS (SELECT a.coin_id AS one, b.coin_id AS other FROM labelled a JOIN labelled b USING (symbol, name)),
coins AS (SELECT coin_id, max(date) AS last_date FROM daily_market GROUP BY coin_id),
reach AS (
    SELECT coin_id, coin_id AS reached FROM coins
    UNION SELECT coin_id, other FROM reach JOIN links ON one = reached
),
grouped AS (SELECT coin_id, min(reached) AS group_id FROM reach GROUP BY coin_id)
SELECT coin_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       first_value(coin_id) OVER (PARTITION BY group_id ORDER BY last_date DESC, coin_id) AS current_id
FROM grouped JOIN coins USING (coin_id)"""

STITCHED_METRICS = f"""
WITH {PRICED},
stitched AS (
    SELECT current_id, date, coin_id AS quoted_as, price_usd FROM priced JOIN ({LINEAGE_GROUPS}) USING (coin_id)
    QUALIFY row_number() OVER (PARTITION BY current_id, date ORDER BY coin_id <> current_id, coin_id) = 1
)
SELECT current_id AS coin_id, date, quoted_as, m.price_usd, return_1d_pct, ma_7, ma_30
FROM stitched JOIN ({metrics_sql("stitched", "current_id")}) m USING (current_id, date)"""

# The exact answers that the estimates are measured against.

EXACT_DISTINCT_COINS = """
WITH seen AS (SELECT DISTINCT dt, nullif(id, '') AS id FROM market_records)
SELECT d.dt, count(DISTINCT id) FILTER (s.dt = d.dt) AS coins_1d,
       count(DISTINCT id) FILTER (s.dt >= d.dt - 6) AS coins_7d, count(DISTINCT id) AS coins_to_date
FROM (SELECT DISTINCT dt FROM seen) d JOIN seen s ON s.dt <= d.dt GROUP BY d.dt"""

SORTED_RETURNS = f"""
WITH {RETURNS} SELECT date, list(daily_return ORDER BY daily_return) AS returns FROM returns GROUP BY date"""

MOST_QUOTED_COINS = """
SELECT id AS coin_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM market_records WHERE id <> '' GROUP BY id QUALIFY est_rows > 0.005 * total_rows"""

ALL_CORRELATED_PAIRS = f"""
WITH {RETURNS}
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS n_days, {_CORRELATION_EXPR}
FROM returns a JOIN returns b ON a.date = b.date AND a.coin_id < b.coin_id
GROUP BY 1, 2 HAVING n_days >= 60 AND correlation >= 0.95"""

DAILY_RETURNS = (
    f"WITH {RETURNS} SELECT coin_id, date, daily_return, log_return FROM returns"
)

BACKTEST_OUTCOMES = f"""
WITH RECURSIVE {PRICED},
rows AS (
    SELECT coin_id, price_usd, row_number() OVER w AS nth, lag(ma_7 > ma_30 * (1 + 1e-9)) OVER w AS signalled
    FROM ({metrics_sql("priced")}) WINDOW w AS (PARTITION BY coin_id ORDER BY date)
),
walk AS (
    SELECT coin_id, 30::BIGINT AS nth, false AS invested, 1::DOUBLE AS holding, 1::DOUBLE AS staked,
           0::BIGINT AS trades, 0::BIGINT AS wins, price_usd AS first_price, price_usd AS price
    FROM rows WHERE nth = 31
    UNION ALL
    SELECT r.coin_id, r.nth, signalled,
           CASE WHEN signalled = invested THEN holding WHEN signalled THEN holding * 0.999 / price_usd
                ELSE holding * price_usd * 0.999 END,
           CASE WHEN invested THEN staked ELSE holding END, trades + (signalled > invested)::INT,
           wins + (signalled < invested AND holding * price_usd * 0.999 > staked)::INT, first_price, price_usd
    FROM walk JOIN rows r ON r.coin_id = walk.coin_id AND r.nth = walk.nth + 1
)
SELECT coin_id, trades, wins AS winning_trades, invested,
       CASE WHEN invested THEN holding * price ELSE holding END AS final_value,
       0.999 * price / first_price AS hold_value
FROM walk QUALIFY nth = max(nth) OVER (PARTITION BY coin_id)"""
