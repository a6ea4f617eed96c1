"""Market-wide daily aggregates and rankings.

Each date contains every coin, so its rows are never sorted in a single task. They are instead aggregated,
reduced to the top N within each task, or ranked using range partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from quotelake.functions.values import is_positive
from quotelake.operators.ranges import add_rank, compute_range_bounds
from quotelake.operators.series import (
    BY_DATE,
    add_daily_returns,
    daily_returns,
    filter_valid_prices,
)
from quotelake.schemas import DAILY_KEY


def top_movers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top gainers and losers. Each task shuffles only its local ``top_n`` rows per group."""
    nonzero_returns = daily_returns(silver).filter("daily_return <> 0")
    with_direction = nonzero_returns.selectExpr(
        "*", "IF(daily_return > 0, 'gainer', 'loser') AS direction"
    )
    rank_expr = "row_number() OVER (PARTITION BY date, direction ORDER BY abs(daily_return) DESC, coin_id) AS position"
    top_movers = with_direction.selectExpr(
        "*", rank_expr, "100 * daily_return AS return_pct"
    ).filter(f"position <= {top_n}")
    return top_movers.select(
        "date", "direction", "position", "coin_id", "price_usd", "return_pct"
    )


def compute_daily_summary(silver: DataFrame) -> DataFrame:
    """Compute each date's total market cap, volume and breadth, plus the largest coin and its dominance."""
    amount_cols = {"cap": "market_cap_usd", "volume": "volume_24h_usd"}
    with_amounts = add_daily_returns(silver).withColumns(
        {
            name: when(is_positive(column), col(column))
            for name, column in amount_cols.items()
        }
    )
    return with_amounts.groupBy("date").agg(
        expr("count(1) AS coins"),
        expr("nvl(sum(cap), 0D) AS total_cap_usd"),
        expr("nvl(sum(volume), 0D) AS total_volume_usd"),
        expr("count_if(daily_return > 0) AS advancers"),
        expr("count_if(daily_return < 0) AS decliners"),
        expr(
            "min_by(coin_id, struct(-cap, coin_id)) FILTER (WHERE cap IS NOT NULL) AS leader"
        ),
        expr("max(cap) / sum(cap) * 100 AS dominance_pct"),
    )


def rank_by_market_cap(silver: DataFrame) -> DataFrame:
    """Rank coins by market cap on each date, with their market share and day-over-day rank change."""
    market_caps = silver.filter(is_positive("market_cap_usd")).selectExpr(
        *DAILY_KEY, "market_cap_usd AS cap"
    )
    bounds = compute_range_bounds(market_caps, "cap")
    ranked = add_rank(
        market_caps,
        "cap_rank",
        "date",
        "cap",
        "coin_id",
        bounds,
        descending=True,
        total="total",
    )
    is_consecutive_day = f"datediff(date, lag(date) OVER ({BY_DATE})) = 1"
    rank_change_expr = f"IF({is_consecutive_day}, lag(cap_rank) OVER ({BY_DATE}) - cap_rank, NULL) AS places_gained"
    return ranked.selectExpr(
        *DAILY_KEY, "cap_rank", "cap / total * 100 AS share_pct", rank_change_expr
    )


def compute_cap_weighted_index(
    silver: DataFrame, top_n: int = 100, max_factor: float = 5.0
) -> DataFrame:
    """Compute a chain-linked index (base 100) of the ``top_n`` largest coins, weighted by prior market cap.

    The prior date is the previous date in the table, so dates missing for all coins are skipped. A price move
    of more than ``max_factor`` in either direction is treated as a bad tick and excludes the coin for that date.
    """
    price_changes = filter_valid_prices(silver).selectExpr(
        *DAILY_KEY,
        f"lag(date) OVER ({BY_DATE}) AS prior_date",
        f"lag(market_cap_usd) OVER ({BY_DATE}) AS weight",
        f"price_usd / lag(price_usd) OVER ({BY_DATE}) AS factor",
    )
    eligible = price_changes.filter(
        is_positive("weight") & col("factor").between(1 / max_factor, max_factor)
    )
    rank_expr = "row_number() OVER (PARTITION BY date, prior_date ORDER BY weight DESC, coin_id) AS place"
    constituents = eligible.selectExpr("*", rank_expr).filter(f"place <= {top_n}")
    growth_factors = constituents.groupBy("date", "prior_date").agg(
        expr("count(1) AS members"),
        expr("sum(weight * factor) / sum(weight) AS growth"),
    )
    # The unpartitioned windows below process only one row per date.
    calendar = (
        silver.select("date")
        .distinct()
        .selectExpr("date", "lag(date) OVER (ORDER BY date) AS prior_date")
    )
    daily_growth = calendar.join(
        growth_factors, ["date", "prior_date"], "left"
    ).selectExpr("date", "nvl(members, 0) AS members", "nvl(growth, 1D) AS growth")
    return daily_growth.selectExpr(
        "*", "100 * exp(sum(ln(growth)) OVER (ORDER BY date)) AS index_level"
    )
