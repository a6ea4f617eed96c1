"""Linear models fitted by MLlib and applied as plain column expressions."""

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit

# Light L2 regularisation keeps the fit well defined with collinear features or perfectly separable classes.
RIDGE_PENALTY = 1e-3


def feature_vector(*features: Column | str) -> Column:
    """Assemble the ``features`` vector column expected by MLlib estimators."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def _prepare_training_data(
    train_df: DataFrame, features: Collection[str], label: str
) -> DataFrame:
    return train_df.select(feature_vector(*features), expr(f"double({label}) AS label"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Collection[str]
) -> Column:
    terms = (
        f"{weight} * {name}"
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return expr(" + ".join(terms)) + model.intercept


def fit_linear_regression(
    train_df: DataFrame, features: Collection[str], label: str
) -> Column:
    """Fit a linear regression and return its prediction as a column, or 0 if ``train_df`` is empty.

    ``label`` is a SQL expression, and ``features`` must be non-null.
    """
    if train_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        _prepare_training_data(train_df, features, label)
    )
    return _linear_predictor(model, features)


def fit_logistic_regression(
    train_df: DataFrame, features: Collection[str], label: str
) -> Column:
    """Fit a logistic regression and return the probability that the SQL expression ``label`` is true.

    Falls back to 0.5 if ``train_df`` is empty.
    """
    if train_df.isEmpty():
        return lit(0.5)
    model = LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-3).fit(
        _prepare_training_data(train_df, features, label)
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))
