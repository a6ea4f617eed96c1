"""Analytics query entry points. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import (
    backtest,
    benchmarks,
    factors,
    identity,
    indicators,
    market,
    portfolios,
    sketches,
    twins,
)
from quotelake.plans.lake import create_scratch_lake
from quotelake.sources.inputs import read_input

DEFAULT_BENCHMARK = "zorvanth"


def calendar_filled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and moving averages over forward-filled daily prices, with each price's staleness."""
    return indicators.compute_forward_filled_metrics(
        read_input(spark, data_dir, "daily_market")
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a coin's 7-row moving average crosses its 30-row one."""
    return indicators.find_crossovers(read_input(spark, data_dir, "daily_market"))


def backtest_average_strategy(
    spark: SparkSession, data_dir: str, fee: float = backtest.DEFAULT_FEE_RATE
) -> DataFrame:
    """Backtest holding each coin only while its 7-row moving average is above its 30-row one."""
    return backtest.run_backtest(
        create_scratch_lake(spark), read_input(spark, data_dir, "daily_market"), fee
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over 7, 30 and 90 calendar days for each coin and date."""
    return indicators.trailing_returns(read_input(spark, data_dir, "daily_market"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over the last 30 calendar days for each coin and date."""
    return indicators.compute_rolling_volatility(
        read_input(spark, data_dir, "daily_market")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdowns(read_input(spark, data_dir, "daily_market"))


def period_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly OHLCV bars."""
    return indicators.build_ohlcv_bars(read_input(spark, data_dir, "daily_market"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's 7- and 30-row exponential moving averages."""
    return indicators.compute_emas(read_input(spark, data_dir, "daily_market"))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's 14-row relative strength index."""
    return indicators.compute_rsi(read_input(spark, data_dir, "daily_market"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return market.top_movers(read_input(spark, data_dir, "daily_market"))


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total market cap, volume, breadth and largest coin for each date."""
    return market.compute_daily_summary(read_input(spark, data_dir, "daily_market"))


def market_cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market cap rank, market share and rank change for each coin and date."""
    return market.rank_by_market_cap(read_input(spark, data_dir, "daily_market"))


def market_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cap-weighted price index of the 100 largest coins, reconstituted daily."""
    return market.compute_cap_weighted_index(
        read_input(spark, data_dir, "daily_market")
    )


def coin_beta(
    spark: SparkSession, data_dir: str, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Compute each coin's beta and correlation against the benchmark coin."""
    return benchmarks.compute_betas(
        read_input(spark, data_dir, "daily_market"), benchmark
    )


def cross_rates(
    spark: SparkSession, data_dir: str, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Convert each polled price to the benchmark coin, using the rate as of its timestamp."""
    return benchmarks.compute_cross_rates(
        read_input(spark, data_dir, "market_records"), benchmark
    )


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of each watchlist as an equally weighted portfolio."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return portfolios.compute_portfolio_values(
        watchlists, read_input(spark, data_dir, "daily_market")
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation for each pair of coins that share a watchlist."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return portfolios.compute_watchlist_correlations(
        watchlists, read_input(spark, data_dir, "daily_market")
    )


def coin_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's symbol and name history with validity date ranges."""
    return identity.build_label_history(read_input(spark, data_dir, "daily_market"))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that share a ticker, marking the largest by market cap as primary."""
    return identity.find_shared_symbols(read_input(spark, data_dir, "daily_market"))


def coin_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same coin across renames and id migrations."""
    return identity.build_lineage_groups(read_input(spark, data_dir, "daily_market"))


def stitched_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and moving averages that continue across a coin's id changes."""
    return identity.stitched_metrics(read_input(spark, data_dir, "daily_market"))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the market factor, the first principal direction of all returns."""
    return factors.compute_factor_loadings(read_input(spark, data_dir, "daily_market"))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated coin pairs. The search is approximate and may miss a few."""
    return twins.find_correlated_pairs(read_input(spark, data_dir, "daily_market"))


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct coin count per date, per trailing week and cumulatively."""
    return sketches.estimate_distinct_coins(
        read_input(spark, data_dir, "market_records")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each date's returns."""
    return sketches.estimate_return_quantiles(
        read_input(spark, data_dir, "daily_market")
    )


def approx_most_quoted_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that account for more than 0.5% of the feed's rows."""
    return sketches.find_most_quoted_coins(
        read_input(spark, data_dir, "market_records")
    )
