"""Model entry points that take a Spark session and an input directory. Models with a test set log their metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import anomalies, delisting, imputation, moves, segments, trend
from quotelake.sources.inputs import read_input

# By default, models are trained on data through February 2024 and evaluated on later dates.
DEFAULT_CUT_OFF = date(2024, 2, 29)
DEFAULT_TEST_FROM = date(2024, 3, 1)


def price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's recent daily growth factor and its price extrapolated one week ahead."""
    return trend.project_trends(read_input(spark, data_dir, "daily_market"))


def forecast_volatility(
    spark: SparkSession, data_dir: str, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return the predicted and actual magnitude of each daily move from ``test_from`` onwards."""
    return moves.forecast_size(
        read_input(spark, data_dir, "daily_market"), test_from
    ).report()


def predict_return_direction(
    spark: SparkSession, data_dir: str, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return the predicted probability of a price rise and the outcome per coin and date from ``test_from`` onwards."""
    return moves.predict_direction(
        read_input(spark, data_dir, "daily_market"), test_from
    ).report()


def predict_delisting(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return the delisting risk and the actual outcome for each coin that was active at ``cut_off``."""
    return delisting.predict_vanishing(
        read_input(spark, data_dir, "daily_market"), cut_off
    ).report()


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zero-filled and null prices, as well as known prices held out for evaluation."""
    return imputation.impute_prices(
        read_input(spark, data_dir, "daily_market")
    ).report()


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by volatility, direction and volume."""
    return segments.segment_coins(read_input(spark, data_dir, "daily_market"))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and the main contributing feature for each polled record."""
    return anomalies.score_records(read_input(spark, data_dir, "market_records"))
