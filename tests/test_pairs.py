"""Tests that pairwise correlations are exact for any batch size and do not shuffle a price history per pair."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quotelake.analytics.portfolios import compute_watchlist_correlations
from quotelake.functions.values import correlation
from quotelake.operators import pairs
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_rows,
    settings,
    measure_shuffle_bytes,
    values,
)

VECTORS_SCHEMA = "coin_id string, first_day int, returns array<double>"


def test_histories_are_shuffled_per_coin_not_per_pair(spark):
    rng = np.random.default_rng(0)
    coins = [f"coin{n}" for n in range(300)]
    n_days = 120
    price_rows = [
        row
        for coin in coins
        for row in make_price_rows(coin, rng.uniform(1, 2, n_days + 1).tolist())
    ]
    silver_df = make_df(spark, "daily_market", price_rows)
    watchlists_df = make_df(
        spark, "watchlists", [{"watchlist_id": 1, "coin_ids": coins}]
    )
    n_pairs = len(coins) * (len(coins) - 1) // 2
    # Use many partitions so duplicate histories are not adjacent, where shuffle compression would hide them.
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 100,
        },
    ):
        assert (
            0
            < measure_shuffle_bytes(
                spark, lambda: compute_watchlist_correlations(watchlists_df, silver_df)
            )
            < n_pairs * n_days
        )
    assert values(
        compute_watchlist_correlations(watchlists_df, silver_df)
        .groupBy("watchlists", "n_days")
        .count()
    ) == [(1, n_days, n_pairs)]


def test_coins_per_tile_are_bounded_for_large_watchlists(spark, monkeypatch):
    monkeypatch.setattr(pairs, "MEMBERS_PER_SLICE", 20)
    pairs_df = pairs.pair_coins_in_groups(
        spark.range(200).selectExpr("0 AS watchlist_id", "id AS coin_id"),
        "watchlist_id",
    )
    coin_counts_df = (
        pairs_df.selectExpr("tile", "explode(array(coin_a, coin_b))")
        .distinct()
        .groupBy("tile")
        .count()
    )
    assert max(count for _, count in values(coin_counts_df)) < 80


@pytest.mark.parametrize("limit", [30, 2**20])
def test_correlations_match_reference_join_on_date(spark, monkeypatch, limit):
    monkeypatch.setattr(pairs, "RETURNS_PER_BATCH", limit)
    rng = np.random.default_rng(1)
    series = [
        *(
            (
                f"long{n}",
                n,
                [x if x > -1 else None for x in rng.normal(size=9000).tolist()],
            )
            for n in range(5)
        ),
        ("constant", 0, [0.1] * 30),
        ("constant at first", 0, [0.3] * 5 + [0.7]),
        ("short", 0, [0.1, 0.5, 0.2]),
        ("even days", 0, [0.1, None, 0.2, None, 0.4]),
        ("odd days", 1, [0.3, None, 0.1]),
        ("early", -50, [0.1, 0.2]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, series)
    pairs_df = make_df(
        spark,
        "coin_a string, coin_b string",
        combinations([row[0] for row in series] + ["unknown"], 2),
    )
    returns_df = vectors_df.selectExpr("*", "posexplode(returns)").filter(
        "col IS NOT NULL"
    )
    a_df, b_df = (
        returns_df.selectExpr(
            f"coin_id AS coin_{side}", "first_day + pos AS day", f"col AS {side}"
        )
        for side in "ab"
    )
    grouped = (
        pairs_df.join(a_df, "coin_a")
        .join(b_df, ["coin_b", "day"])
        .groupBy("coin_a", "coin_b")
    )
    expected_df = grouped.agg(
        expr("count(1) AS n_days"), correlation("a", "b").alias("correlation")
    )
    assert_same_rows(pairs.correlate(pairs_df, vectors_df), expected_df)
