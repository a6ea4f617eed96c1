"""Coin entity resolution: label history, ticker collisions and id lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from quotelake.functions.values import has_text
from quotelake.operators.components import connected_components
from quotelake.operators.merge import latest_per_key
from quotelake.operators.series import (
    add_metrics,
    filter_valid_prices,
    find_consecutive_runs,
)
from quotelake.operators.skew import add_group_aggregates, join_lookup
from quotelake.schemas import DAILY_KEY
from quotelake.session import checkpoint


def build_label_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 coin dimension with one version per run of rows with the same symbol and name.

    A version is valid until the day before the next one starts, so a coin's validity ranges have no gaps.
    """
    labelled = silver.filter("symbol IS NOT NULL AND name IS NOT NULL")
    return find_consecutive_runs(labelled, ["symbol", "name"]).selectExpr(
        "coin_id",
        "run AS version",
        "symbol",
        "name",
        "first_date AS valid_from",
        "date_sub(next_date, 1) AS valid_to",
        "n_rows",
    )


def find_shared_symbols(silver: DataFrame) -> DataFrame:
    """Find coins that share a current ticker (case-insensitive), marking the largest by market cap as primary."""
    tickers = silver.filter(has_text("symbol")).select(
        *DAILY_KEY, "symbol", "market_cap_usd"
    )
    coins = latest_per_key(tickers, ["coin_id"], ["date"]).withColumn(
        "symbol", lower("symbol")
    )
    largest_coin_expr = "min_by(coin_id, struct(nanvl(market_cap_usd, NULL) IS NULL, -nanvl(market_cap_usd, NULL), coin_id))"
    collisions = add_group_aggregates(
        coins, ["symbol"], coins="count(1)", largest=largest_coin_expr
    ).filter("coins > 1")
    return collisions.selectExpr(
        "coin_id",
        "symbol",
        "coins",
        "market_cap_usd",
        "coin_id = largest AS is_primary",
    )


def build_lineage_groups(silver: DataFrame) -> DataFrame:
    """Group coin ids into connected components, linking ids that have ever had the same symbol and name.

    Ids that share a label are linked to the lowest such id rather than pairwise, so a common label
    adds only one edge per id.
    """
    labels = checkpoint(
        silver.groupBy("coin_id", "symbol", "name").agg(expr("max(date) AS date"))
    )
    valid_labels = labels.filter(has_text("symbol") & has_text("name"))
    edges = add_group_aggregates(
        valid_labels, ["symbol", "name"], b="min(coin_id)"
    ).selectExpr("coin_id AS a", "b")
    roots = connected_components(edges).withColumnRenamed("node", "coin_id")

    coins = labels.groupBy("coin_id").agg(expr("max(date) AS date"))
    grouped = join_lookup(coins, roots, ["coin_id"], "left").selectExpr(
        "*", "nvl(root, coin_id) AS group_id"
    )
    current_id_expr = "min_by(coin_id, struct(-unix_date(date), coin_id))"
    with_group_stats = add_group_aggregates(
        grouped, ["group_id"], group_size="count(1)", current_id=current_id_expr
    )
    return with_group_stats.select("coin_id", "group_id", "group_size", "current_id")


def stitched_metrics(silver: DataFrame) -> DataFrame:
    """Compute the gold metrics over each lineage group's valid prices, keyed by the group's current id.

    Moving averages continue across id changes instead of resetting. If several members have a price on the
    same date, the current id takes precedence, then the lowest id. ``quoted_as`` records which id was used.
    """
    groups = build_lineage_groups(silver).select("coin_id", "current_id")
    member_prices = filter_valid_prices(silver).join(groups, "coin_id")
    preferred_quote = expr(
        "min(struct(coin_id <> current_id, coin_id, price_usd)) AS quote"
    )
    daily_quotes = member_prices.groupBy("current_id", "date").agg(preferred_quote)
    stitched = daily_quotes.selectExpr(
        "current_id AS coin_id", "date", "quote.coin_id AS quoted_as", "quote.price_usd"
    )
    return add_metrics(stitched)
