"""Per-coin technical indicators. Each needs a single shuffle by coin and uses only valid prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from quotelake.functions.values import percent_change
from quotelake.operators.series import (
    AVERAGE_ROWS,
    BY_DATE,
    add_decayed_sums,
    add_metrics,
    daily_returns,
    filter_valid_prices,
)
from quotelake.schemas import DAILY_KEY

# Coins trade every day of the year.
TRADING_DAYS_PER_YEAR = 365


def _select_valid_prices(silver: DataFrame) -> DataFrame:
    return filter_valid_prices(silver).select(*DAILY_KEY, "price_usd")


def compute_forward_filled_metrics(silver: DataFrame) -> DataFrame:
    """Compute the gold metrics after forward-filling the missing dates between each coin's prices."""
    with_days_valid = _select_valid_prices(silver).selectExpr(
        "*", f"datediff(lead(date) OVER ({BY_DATE}), date) AS days_valid"
    )
    exploded = with_days_valid.selectExpr(
        "*", "explode(sequence(0, nvl(days_valid, 1) - 1)) AS days_stale"
    )
    return add_metrics(
        exploded.selectExpr(
            "coin_id", "date_add(date, days_stale) AS date", "price_usd", "days_stale"
        )
    )


def find_crossovers(silver: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Find rows where the 7-row moving average crosses the 30-row one, once the 30-row window is full.

    Rows whose averages are within the relative ``tolerance`` are skipped, so rounding errors cannot trigger a signal.
    """
    with_averages = add_metrics(
        _select_valid_prices(silver).selectExpr(
            "*", f"row_number() OVER ({BY_DATE}) AS nth"
        )
    )
    side_expr = f"CASE WHEN ma_7 > ma_30 * {1 + tolerance} THEN 'above' WHEN ma_7 < ma_30 * {1 - tolerance} THEN 'below' END"
    with_side = with_averages.selectExpr("*", f"{side_expr} AS side").filter(
        f"nth >= {max(AVERAGE_ROWS)} AND side IS NOT NULL"
    )
    crossovers = with_side.selectExpr(
        "*", f"side <> lag(side) OVER ({BY_DATE}) AS crossed"
    ).filter("crossed")
    return crossovers.select(*DAILY_KEY, "side", "price_usd", "ma_7", "ma_30")


def trailing_returns(
    silver: DataFrame, horizons: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the percent return per horizon, from the coin's latest price at least that many calendar days earlier."""
    base_price_exprs = [
        f"last(price_usd) OVER ({BY_DATE} RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING) AS base_{days}"
        for days in horizons
    ]
    return_cols = [
        percent_change("price_usd", f"base_{days}").alias(f"return_{days}d_pct")
        for days in horizons
    ]
    return (
        _select_valid_prices(silver)
        .selectExpr("*", *base_price_exprs)
        .select(*DAILY_KEY, "price_usd", *return_cols)
    )


def compute_rolling_volatility(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the annualised standard deviation of log returns over the last ``window_days`` calendar days."""
    window_spec = f"{BY_DATE} RANGE {window_days - 1} PRECEDING"
    return daily_returns(silver).selectExpr(
        *DAILY_KEY,
        f"count(1) OVER ({window_spec}) AS n_returns",
        f"stddev_samp(log_return) OVER ({window_spec}) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility",
    )


def compute_max_drawdowns(silver: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates.

    The negated day numbers break ties between equal peaks or drawdowns in favour of the earliest date.
    """
    peak_expr = f"max(struct(price_usd AS price, -unix_date(date), date)) OVER ({BY_DATE} ROWS UNBOUNDED PRECEDING) AS peak"
    drawdown_expr = "struct((peak.price - price_usd) / peak.price * 100 AS pct, -unix_date(date), date, peak)"
    unbounded_window = (
        f"{BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    max_drawdown_expr = f"max(IF(price_usd < peak.price, {drawdown_expr}, NULL)) OVER ({unbounded_window}) AS worst"
    with_max_drawdown = (
        _select_valid_prices(silver)
        .selectExpr("*", peak_expr)
        .selectExpr("*", max_drawdown_expr)
    )
    drawdowns = with_max_drawdown.selectExpr(
        "coin_id",
        "nvl(worst.pct, 0D) AS max_drawdown_pct",
        "worst.peak.date AS peak_date",
        "worst.date AS trough_date",
        "IF(date > worst.date AND price_usd >= worst.peak.price, date, NULL) AS recovery_date",
    )
    return drawdowns.groupBy("coin_id").agg(
        *(F.min(name).alias(name) for name in drawdowns.columns[1:])
    )


def build_ohlcv_bars(
    silver: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Build OHLCV bars per coin and period: 'week' (starting Monday), 'month', 'quarter' or 'year'."""
    exploded = filter_valid_prices(silver).withColumn(
        "period", explode(lit(list(periods)))
    )
    return exploded.groupBy(
        "coin_id", "period", F.expr("trunc(date, period)").alias("period_start")
    ).agg(
        F.expr("min_by(price_usd, date) AS open_price"),
        F.expr("max(price_usd) AS high_price"),
        F.expr("min(price_usd) AS low_price"),
        F.expr("max_by(price_usd, date) AS close_price"),
        F.expr("count(1) AS days"),
        F.expr(
            "sum(IF(volume_24h_usd >= 0 AND volume_24h_usd < double('inf'), volume_24h_usd, NULL)) AS volume_usd"
        ),
    )


def compute_emas(silver: DataFrame, spans: Sequence[int] = AVERAGE_ROWS) -> DataFrame:
    """Compute one ``ema_<n>`` column per span, seeded with the first price and using smoothing factor 2 / (n + 1)."""
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    numbered = _select_valid_prices(silver).selectExpr(
        "*", f"row_number() OVER ({BY_DATE}) AS nth"
    )
    term_exprs = [
        f"IF(nth = 1, 1D, {alpha}) * price_usd AS {name}"
        for name, alpha in alphas.items()
    ]
    decays = {name: 1 - alpha for name, alpha in alphas.items()}
    return add_decayed_sums(
        numbered.selectExpr(*DAILY_KEY, "price_usd", *term_exprs), decays
    )


def compute_rsi(silver: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), starting once a coin has ``period`` price changes.

    Average gains and losses are seeded with simple means, then updated with smoothing factor 1 / ``period``.
    """
    changes = _select_valid_prices(silver).selectExpr(
        *DAILY_KEY,
        f"price_usd - lag(price_usd) OVER ({BY_DATE}) AS change",
        f"row_number() OVER ({BY_DATE}) - 1 AS nth",
    )
    gain_loss_exprs = {
        "gain": f"greatest(change, 0D) / {period}",
        "loss": f"greatest(-change, 0D) / {period}",
    }
    term_exprs = [
        f"IF(nth = {period}, sum({expr}) OVER ({BY_DATE} ROWS UNBOUNDED PRECEDING), {expr}) AS {name}"
        for name, expr in gain_loss_exprs.items()
    ]
    seeded = changes.selectExpr(*DAILY_KEY, "nth", *term_exprs).filter(
        f"nth >= {period}"
    )
    smoothed = add_decayed_sums(
        seeded, dict.fromkeys(gain_loss_exprs, (period - 1) / period)
    )
    return smoothed.selectExpr(*DAILY_KEY, "try_divide(gain, gain + loss) * 100 AS rsi")
