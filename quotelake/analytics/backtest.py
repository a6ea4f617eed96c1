"""Backtest a crossover strategy that holds a coin only while its 7-row moving average is above the 30-row one.

Each row trades on the previous row's signal to avoid look-ahead bias. The position is therefore just the lagged
signal, so the backtest runs as window functions over a single shuffle by coin, without iterating over dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product

from quotelake.operators.series import (
    AVERAGE_ROWS,
    BY_DATE,
    add_metrics,
    filter_valid_prices,
)
from quotelake.plans.lake import TRADES, Lake
from quotelake.schemas import DAILY_KEY

DEFAULT_FEE_RATE = 0.001

# Moving averages within this relative tolerance give no signal, so rounding errors cannot trigger a trade.
CROSSOVER_TOLERANCE = 1e-9


def positions(silver: DataFrame) -> DataFrame:
    """Return the ``invested`` flag and trade ``side`` for each valid price after a coin's 30-row warm-up."""
    warmup_rows = max(AVERAGE_ROWS)
    numbered = filter_valid_prices(silver).selectExpr(
        *DAILY_KEY, "price_usd", f"row_number() OVER ({BY_DATE}) AS nth"
    )
    invested_expr = (
        f"lag(ma_7 > ma_30 * {1 + CROSSOVER_TOLERANCE}D) OVER ({BY_DATE}) AS invested"
    )
    tradable = (
        add_metrics(numbered)
        .selectExpr(*DAILY_KEY, "price_usd", "nth", invested_expr)
        .filter(f"nth > {warmup_rows}")
    )
    side_expr = f"IF(invested = lag(invested, 1, false) OVER ({BY_DATE}), NULL, IF(invested, 'buy', 'sell')) AS side"
    return tradable.selectExpr(*DAILY_KEY, "price_usd", "invested", side_expr)


def compute_strategy_performance(
    daily_positions: DataFrame, fee: float = DEFAULT_FEE_RATE
) -> DataFrame:
    """Aggregate ``positions`` output per coin into trade counts and final strategy and buy-and-hold values.

    Initial capital is 1. The ``fee`` rate applies to every buy and sell. Open positions are valued without an exit fee.
    """
    if not 0 <= fee < 1:
        raise ValueError("a fee must be at least 0 and below 1")
    fee_multiplier = f"{1 - fee}D"
    position_values = daily_positions.selectExpr(
        "*",
        f"price_usd / last(IF(side = 'buy', price_usd, NULL), true) OVER ({BY_DATE}) * {fee_multiplier} AS since_purchase",
        f"lead(date) OVER ({BY_DATE}) IS NULL AS is_last",
    )
    growth_expr = f"CASE WHEN side = 'sell' THEN since_purchase * {fee_multiplier} WHEN invested AND is_last THEN since_purchase END"
    return (
        position_values.withColumn("growth", expr(f"nvl({growth_expr}, 1D)"))
        .groupBy("coin_id")
        .agg(
            expr("count_if(side = 'buy') AS trades"),
            expr("count_if(side = 'sell' AND growth > 1) AS winning_trades"),
            expr("max_by(invested, date) AS invested"),
            product("growth").alias("final_value"),
            expr(
                f"max_by(price_usd, date) / min_by(price_usd, date) * {fee_multiplier} AS hold_value"
            ),
        )
    )


def run_backtest(
    lake: Lake, silver: DataFrame, fee: float = DEFAULT_FEE_RATE
) -> DataFrame:
    """Overwrite the ``trades`` table with the strategy's buys and sells, and return its performance per coin."""
    daily_positions = positions(silver)
    results = compute_strategy_performance(daily_positions, fee)
    lake.table(TRADES).overwrite(daily_positions.filter("side IS NOT NULL"))
    return results
