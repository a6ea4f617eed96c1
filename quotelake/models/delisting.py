"""Predict which coins are about to be delisted from the source."""

from datetime import date

from pyspark.sql import DataFrame

from quotelake.functions.values import log_or_null
from quotelake.models.evaluation import EvaluationResult, area_under_roc
from quotelake.models.linear import fit_logistic_regression
from quotelake.operators.series import BY_DATE
from quotelake.schemas import DAILY_KEY
from quotelake.session import materialize

EXPANDING_WINDOW = f"OVER ({BY_DATE} ROWS UNBOUNDED PRECEDING)"
RECENT_WINDOW = f"OVER ({BY_DATE} ROWS 3 PRECEDING)"
LAST_DATE = f"max(date) OVER ({BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

# Trading volume declines before a delisting, so the features compare a coin's latest rows with its history.
FEATURES = {
    "fade": f"nvl(avg(log_units) {RECENT_WINDOW} - avg(log_units) {EXPANDING_WINDOW}, 0)",
    "turnover": f"nvl(avg(log_turnover) {RECENT_WINDOW}, 0)",
    "turnover_unknown": f"int(count(log_turnover) {RECENT_WINDOW} = 0)",
    "silent_days": "age % 7",
}


def predict_vanishing(
    silver: DataFrame, cutoff_date: date, horizon_days: int = 15
) -> EvaluationResult:
    """Predict the delisting risk of each coin seen in the week ending on ``cutoff_date``.

    A coin counts as delisted if it has no rows ``horizon_days`` or more after the cutoff. The model is trained
    on earlier end-of-week snapshots whose labels were known by the cutoff. Rows after the cutoff are used only
    for the ground-truth ``vanished`` label.
    """
    log_volume = log_or_null("volume_24h_usd")
    daily_activity = silver.select(
        *DAILY_KEY,
        (log_volume - log_or_null("price_usd")).alias("log_units"),
        (log_volume - log_or_null("market_cap_usd")).alias("log_turnover"),
    )
    history = daily_activity.selectExpr(
        "*",
        f"datediff(DATE '{cutoff_date}', date) AS age",
        f"datediff({LAST_DATE}, DATE '{cutoff_date}') < {horizon_days} AS vanished",
    ).filter("age >= 0")
    features = history.selectExpr(
        "coin_id",
        "vanished",
        "age DIV 7 AS weeks_ago",
        f"NOT lead(age) OVER ({BY_DATE}) DIV 7 <=> age DIV 7 AS closes_week",
        f"datediff({LAST_DATE}, date) - age % 7 < {horizon_days} AS vanished_since",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )
    examples = materialize(features.filter("closes_week"), "examples")

    risk = fit_logistic_regression(
        examples.filter(f"7 * weeks_ago > {horizon_days}"), FEATURES, "vanished_since"
    )
    predictions = examples.filter("weeks_ago = 0").select(
        "coin_id", "vanished", risk.alias("risk")
    )
    auc = area_under_roc(predictions, "risk", "vanished")
    return EvaluationResult(
        predictions, "area under the ROC curve of the risk of vanishing", auc, 0.5
    )
