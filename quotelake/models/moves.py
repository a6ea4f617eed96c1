"""Models for the magnitude and direction of a coin's next daily return.

Both models are trained on dates before ``test_from`` and evaluated on the rest. Every feature uses a
window that ends before the current row, which prevents look-ahead bias.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit

from quotelake.functions.values import clamp
from quotelake.models.evaluation import EvaluationResult, area_under_roc, median
from quotelake.models.linear import fit_logistic_regression, fit_linear_regression
from quotelake.operators.series import BY_DATE, daily_returns
from quotelake.schemas import DAILY_KEY
from quotelake.session import materialize

# Log returns beyond this size are bad ticks more often than real moves.
MAX_MOVE = 0.5

# A coin whose mean absolute log return is below this is treated as pegged.
PEGGED_MOVE = 0.005


def _trailing_window(window_size: int) -> str:
    return f"OVER ({BY_DATE} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


def _capped_returns(silver: DataFrame) -> DataFrame:
    return daily_returns(silver).withColumn(
        "capped", clamp(col("log_return"), -MAX_MOVE, MAX_MOVE)
    )


def _train_test_split(
    features_df: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize the features once and split them by date. If the training set is empty, so is the test set."""
    features_df = materialize(features_df, "examples")
    train_df = features_df.filter(col("date") < test_from)
    return train_df, (
        train_df if train_df.isEmpty() else features_df.filter(col("date") >= test_from)
    )


def forecast_size(silver: DataFrame, test_from: date) -> EvaluationResult:
    """Predict each absolute log return from the coin's trailing averages over several horizons.

    The regression uses square-root-transformed values. These are roughly symmetric, so their mean
    estimates the median move, which minimises absolute error.
    """
    features = {
        f"level_{window_size}": f"nvl(avg(root) {_trailing_window(window_size)}, 0)"
        for window_size in (3, 10, 30)
    }
    features["level_ever"] = (
        f"nvl(avg(root) OVER ({BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    features["is_new"] = f"int(row_number() OVER ({BY_DATE}) = 1)"
    moves_df = _capped_returns(silver).selectExpr(
        *DAILY_KEY, "abs(capped) AS actual_move", "sqrt(abs(capped)) AS root"
    )
    train_df, test_df = _train_test_split(
        moves_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in features.items())
        ),
        test_from,
    )

    predicted_sqrt = greatest(
        fit_linear_regression(train_df, features, "root"), lit(0.0)
    )
    predictions_df = test_df.select(
        *DAILY_KEY,
        "actual_move",
        least(predicted_sqrt * predicted_sqrt, lit(MAX_MOVE)).alias("predicted_move"),
    )
    baseline = train_df.agg(median("actual_move")).scalar()
    mae_exprs = (
        avg(F.abs(prediction - col("actual_move")))
        for prediction in (col("predicted_move"), baseline)
    )
    scores = predictions_df.agg(*mae_exprs).first()
    return EvaluationResult(
        predictions_df, "mean absolute error of the predicted moves", *scores
    )


def predict_direction(silver: DataFrame, test_from: date) -> EvaluationResult:
    """Predict the probability of a positive return from recent returns, scaled by the coin's mean absolute return.

    Most coins show momentum, pegged coins mean-revert, and coins with a stale price do not rise at all.
    """
    history_df = _capped_returns(silver).selectExpr(
        *DAILY_KEY,
        "daily_return > 0 AS went_up",
        f"IF(datediff(date, lag(date) OVER ({BY_DATE})) = 1, lag(capped) OVER ({BY_DATE}), NULL) AS yesterday",
        f"avg(capped) {_trailing_window(7)} AS drift",
        f"avg(abs(capped)) {_trailing_window(20)} AS usual",
    )
    momentum_expr = "nvl(tanh(try_divide(yesterday, 2 * usual)), 0)"
    features = {
        "push": momentum_expr,
        "pegged_push": f"IF(usual < {PEGGED_MOVE}, {momentum_expr}, 0)",
        "lively_push": f"{momentum_expr} * nvl(sqrt(usual), 0)",
        "trend": "nvl(tanh(try_divide(drift, usual)), 0)",
        "frozen": "int(yesterday <=> 0)",
    }
    features_df = history_df.selectExpr(
        *DAILY_KEY, "went_up", *(f"{sql} AS {name}" for name, sql in features.items())
    )
    train_df, test_df = _train_test_split(features_df, test_from)

    predictions_df = test_df.select(
        *DAILY_KEY,
        "went_up",
        fit_logistic_regression(train_df, features, "went_up").alias("prob_up"),
    )
    score = area_under_roc(predictions_df, "prob_up", "went_up")
    return EvaluationResult(
        predictions_df,
        "area under the ROC curve of the predicted directions",
        score,
        0.5,
    )
