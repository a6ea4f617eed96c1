"""K-means clustering of coins by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, log1p, stddev_pop, when

from quotelake.functions.values import is_positive, has_multiple_values
from quotelake.models.linear import feature_vector
from quotelake.operators.series import daily_returns
from quotelake.session import materialize, run_concurrently

FEATURES = ("mean_move", "up_share", "log_volume")


def build_trading_profiles(silver: DataFrame, min_returns: int) -> DataFrame:
    """Compute each coin's mean absolute log return, share of positive returns and mean log volume.

    Coins with fewer than ``min_returns`` returns are excluded.
    """
    volume = when(is_positive("volume_24h_usd"), col("volume_24h_usd")).otherwise(0.0)
    returns_by_coin = daily_returns(silver).groupBy("coin_id")
    profiles_df = returns_by_coin.agg(
        expr("count(1) AS n_returns"),
        expr("avg(abs(log_return)) AS mean_move"),
        expr("avg(int(log_return > 0)) AS up_share"),
        avg(log1p(volume)).alias("log_volume"),
    )
    return profiles_df.filter(f"n_returns >= {min_returns}").drop("n_returns")


def segment_coins(
    silver: DataFrame, n_segments: int = 5, min_returns: int = 20, n_init: int = 3
) -> DataFrame:
    """Return the trading profiles with a ``segment`` assigned by k-means on their standardised features.

    K-means can converge to a poor local optimum, so ``n_init`` models are fitted concurrently with different
    seeds and the one with the lowest training cost is used.
    """
    profiles_df = materialize(build_trading_profiles(silver, min_returns), "profiles")
    stddev_exprs = (
        when(has_multiple_values(name), stddev_pop(name)) for name in FEATURES
    )
    n_coins, *stddevs = profiles_df.agg(count("*"), *stddev_exprs).first()
    if not n_coins:
        return profiles_df.withColumn("segment", lit(0))
    # Distances are translation invariant, so the features need scaling but not centring.
    scaled_features = (
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    )
    features_df = profiles_df.select("*", feature_vector(*scaled_features))
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        silver.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
