"""Portfolio analytics for watchlists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, sort_array

from quotelake.operators.pairs import correlate, pair_coins_in_groups
from quotelake.operators.series import daily_returns, build_return_vectors
from quotelake.operators.skew import join_lookup, join_salted
from quotelake.plans.requests import explode_watchlists
from quotelake.schemas import DAILY_KEY
from quotelake.session import materialize

# Salting threshold: the join for a coin on more watchlists than this is split across several tasks.
WATCHLISTS_PER_SLICE = 2_000


def compute_portfolio_values(
    watchlists: DataFrame,
    silver: DataFrame,
    min_return: float = -0.8,
    max_return: float = 4.0,
) -> DataFrame:
    """Value each watchlist as an equally weighted portfolio that starts at 100 and is rebalanced daily.

    A coin is excluded on days when its return is missing or outside ``min_return`` to ``max_return`` (a bad tick).
    """
    returns = (
        daily_returns(silver)
        .select(*DAILY_KEY, "daily_return")
        .filter(col("daily_return").between(min_return, max_return))
    )
    holding_returns = join_salted(
        explode_watchlists(watchlists),
        returns,
        ["coin_id"],
        "watchlist_id",
        WATCHLISTS_PER_SLICE,
    )
    daily_growth = holding_returns.groupBy("watchlist_id", "date").agg(
        expr("count(1) AS coins"), expr("1 + avg(daily_return) AS growth")
    )
    value_expr = "100 * exp(sum(ln(growth)) OVER (PARTITION BY watchlist_id ORDER BY date ROWS UNBOUNDED PRECEDING))"
    return daily_growth.selectExpr("*", f"{value_expr} AS portfolio_value")


def compute_watchlist_correlations(
    watchlists: DataFrame, silver: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the return correlation and co-occurrence count for each pair of coins that share a watchlist.

    The output requires generating every pair. To limit the cost, watchlists with the same coins are deduplicated
    first, coins with insufficient history are dropped, and each pair's correlation is computed only once.
    """
    vectors = materialize(build_return_vectors(silver, min_days), "return-vectors")
    unique_watchlists = watchlists.groupBy(
        sort_array(array_distinct("coin_ids")).alias("coin_ids")
    ).agg(expr("min(watchlist_id) AS watchlist_id"), expr("count(1) AS copies"))
    members = join_lookup(
        explode_watchlists(unique_watchlists, "copies"),
        vectors,
        ["coin_id"],
        "left_semi",
    )
    cooccurrences = pair_coins_in_groups(
        materialize(members, "members"), "watchlist_id"
    )
    pairs = cooccurrences.groupBy("coin_a", "coin_b").agg(
        expr("sum(copies_a) AS watchlists"), expr("min(tile) AS tile")
    )
    return correlate(pairs, vectors, "tile").filter(f"n_days >= {min_days}")
