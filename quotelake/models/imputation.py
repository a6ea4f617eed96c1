"""Impute missing prices in the silver table."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, dayofmonth, expr, when

from quotelake.functions.values import clamp, log_or_null
from quotelake.models.evaluation import EvaluationResult, median
from quotelake.models.linear import fit_linear_regression
from quotelake.operators.series import BY_DATE
from quotelake.schemas import DAILY_KEY
from quotelake.session import materialize

# A price more than twice or less than half that of both neighbours is a bad tick and is not used for interpolation.
SPIKE_THRESHOLD = math.log(2)

# Daily log returns are clipped to this magnitude so that remaining outliers cannot dominate the fit.
MAX_STEP = 0.25

# Log price bounds that keep exp() within the range of a double.
LOG_RANGE = (-700.0, 700.0)

FEATURES = ("trend_in", "trend_out", "market_surprise")


def _clip_step(log_return: str) -> str:
    return f"greatest(least(nvl({log_return}, 0D), {MAX_STEP}), -{MAX_STEP})"


def _slope(start: str, end: str) -> str:
    return f"({end}.level - {start}.level) / datediff({end}.date, {start}.date)"


def _nearest_non_null(window_func: str, column: str, offset: int = 1) -> str:
    return f"{window_func}({column}, {offset}) IGNORE NULLS OVER ({BY_DATE})"


def _interpolate_log_prices(log_prices: DataFrame) -> DataFrame:
    """Add ``bridge``, the linear interpolation of the surrounding known log prices, and the trend on either side."""
    with_neighbours = log_prices.selectExpr(
        "*",
        f"{_nearest_non_null('lag', 'known')} AS carried",
        f"{_nearest_non_null('lead', 'known')} AS coming",
    )
    is_spike = f"known - greatest(carried, coming) > {SPIKE_THRESHOLD} OR least(carried, coming) - known > {SPIKE_THRESHOLD}"
    is_anchor = (
        f"known IS NOT NULL AND (carried IS NULL OR coming IS NULL OR NOT ({is_spike}))"
    )
    with_anchors = with_neighbours.selectExpr(
        "*", f"IF({is_anchor}, struct(date, known AS level), NULL) AS pier"
    )
    with_nearest_anchors = with_anchors.selectExpr(
        "*",
        f"{_nearest_non_null('lag', 'pier', 2)} AS earlier",
        f"{_nearest_non_null('lag', 'pier')} AS before",
        f"{_nearest_non_null('lead', 'pier')} AS after",
        f"{_nearest_non_null('lead', 'pier', 2)} AS later",
    )
    interpolation_expr = (
        f"before.level + {_slope('before', 'after')} * datediff(date, before.date)"
    )
    interpolated = with_nearest_anchors.selectExpr(
        *log_prices.columns,
        "carried",
        f"coalesce({interpolation_expr}, before.level, after.level) AS bridge",
        f"{_clip_step(_slope('earlier', 'before'))} AS trend_in",
        f"{_clip_step(_slope('after', 'later'))} AS trend_out",
    )
    return interpolated.filter("bridge IS NOT NULL")


def impute_prices(
    silver: DataFrame, held_out_days: Collection[int] = (10, 20, 30)
) -> EvaluationResult:
    """Impute all missing prices for coins with at least one known price.

    Gaps are interpolated linearly in log space. A regression trained on leave-one-out residuals then corrects
    each estimate for the trends on both sides and for the other coins' movement that day. Actual prices on
    the ``held_out_days`` of each month are also masked and serve as the test set.
    """
    log_price = log_or_null("price_usd")
    is_held_out = log_price.isNotNull() & dayofmonth("date").isin(*held_out_days)
    log_prices = silver.select(
        *DAILY_KEY,
        log_price.alias("truth"),
        is_held_out.alias("held_out"),
        when(~is_held_out, log_price).alias("known"),
    )
    residual_expr = f"nvl2(known, {_clip_step('known - bridge')}, NULL) AS surprise"
    residuals = materialize(
        _interpolate_log_prices(log_prices)
        .selectExpr("*", residual_expr)
        .drop("known"),
        "examples",
    )

    # Safe to broadcast with only one row per date. Each row's own residual is excluded from its market feature.
    market_totals = residuals.groupBy("date").agg(
        expr("nvl(sum(surprise), 0) AS total"), expr("count(surprise) AS coins")
    )
    examples = residuals.join(broadcast(market_totals), "date").selectExpr(
        "*", "(total - nvl(surprise, 0)) / greatest(coins, 1) AS market_surprise"
    )
    correction = fit_linear_regression(
        examples.filter("surprise IS NOT NULL"), FEATURES, "surprise"
    )
    imputed = examples.filter("surprise IS NULL").withColumn(
        "level", clamp(col("bridge") + correction, *LOG_RANGE)
    )

    errors = (
        median(f"abs({prediction_col} - truth)")
        for prediction_col in ("level", "carried")
    )
    scores = imputed.filter("held_out AND carried IS NOT NULL").agg(*errors).first()
    estimates = imputed.selectExpr(*DAILY_KEY, "held_out", "exp(level) AS estimate")
    return EvaluationResult(
        estimates, "median absolute log error of the imputed prices", *scores
    )
