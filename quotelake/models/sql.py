"""DuckDB reference queries for the model outputs that SQL can express. Tests compare the models against them."""

from quotelake.operators.sql import PRICED, RETURNS

PRICE_TRENDS = f"""
WITH {PRICED},
recent AS (
    SELECT coin_id, date, ln(price_usd) AS y, date - max(date) OVER (PARTITION BY coin_id) AS x FROM priced
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) <= 30
)
SELECT coin_id, count(*) AS n_rows, max(date) AS last_date, exp(regr_slope(y, x)) AS daily_growth,
       exp(regr_intercept(y, x) + 7 * regr_slope(y, x)) AS forecast_price
FROM recent GROUP BY coin_id HAVING n_rows >= 10"""

# Expected rows for each trained model, with the ground truth and naive baselines used to evaluate it.

TESTED_MOVES = f"""
WITH {RETURNS}, moves AS (SELECT *, least(abs(log_return), 0.5) AS actual_move FROM returns)
SELECT coin_id, date, actual_move, daily_return > 0 AS went_up,
       (SELECT median(actual_move) FROM moves WHERE date < DATE '2024-03-01') AS baseline
FROM moves WHERE date >= DATE '2024-03-01'"""

ACTIVE_COINS = """
SELECT coin_id, max(date) < DATE '2024-03-15' AS vanished FROM daily_market
GROUP BY coin_id HAVING bool_or(date BETWEEN DATE '2024-02-23' AND DATE '2024-02-29')"""

MISSING_PRICES = f"""
WITH {PRICED}, known AS (SELECT * FROM priced WHERE day(date) NOT IN (10, 20, 30)),
wanted AS (SELECT * FROM daily_market ANTI JOIN known USING (coin_id, date))
SELECT w.coin_id, w.date, (w.price_usd > 0 AND isfinite(w.price_usd)) IS TRUE AS held_out,
       w.price_usd AS true_price, k.price_usd AS baseline
FROM wanted w ASOF LEFT JOIN known k ON w.coin_id = k.coin_id AND w.date > k.date
WHERE w.coin_id IN (SELECT coin_id FROM known)"""

TRADING_PROFILES = f"""
WITH {RETURNS}
SELECT coin_id, avg(abs(log_return)) AS mean_move, avg((log_return > 0)::INT) AS up_share,
       avg(CASE WHEN volume_24h_usd > 0 AND isfinite(volume_24h_usd) THEN ln(1 + volume_24h_usd) ELSE 0 END)
           AS log_volume
FROM returns GROUP BY coin_id HAVING count(*) >= 20"""
