"""Evaluate model predictions on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ranges import add_rank, compute_range_bounds
from quotelake.session import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with their test ``score`` and a naive ``baseline`` score for the metric named by ``measure``.

    A score is None if it cannot be computed from the test set.
    """

    predictions: DataFrame
    measure: str
    score: float | None
    baseline: float | None

    def report(self) -> DataFrame:
        """Log the test result and return the predictions."""
        log.info(
            "%s: %s, against a baseline of %s", self.measure, self.score, self.baseline
        )
        return self.predictions


def median(expr: str) -> Column:
    """Return an approximate median aggregate. A relative rank error of 0.001 keeps each task's sketch small."""
    return F.expr(f"approx_percentile({expr}, 0.5, 1000)")


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    label_counts = (
        F.expr(f"double(count_if({label_col})) AS hits"),
        F.expr(f"double(count_if(NOT {label_col})) AS misses"),
    )
    labelled = predictions.filter(f"{label_col} IS NOT NULL")
    scores = labelled.selectExpr(
        score_col, label_col, "xxhash64(*) AS lot", "0 AS everyone"
    )
    with cached(scores):
        ranked = add_rank(
            scores,
            "place",
            "everyone",
            score_col,
            "lot",
            compute_range_bounds(scores, score_col),
        )
        # Mann-Whitney U statistic, using the average rank for ties.
        u_statistic = "sum(hits * (place + (hits + misses - 1) / 2)) - sum(hits) * (sum(hits) + 1) / 2"
        counts_by_rank = ranked.groupBy("place").agg(*label_counts)
        return counts_by_rank.selectExpr(
            f"try_divide({u_statistic}, sum(hits) * sum(misses))"
        ).first()[0]
