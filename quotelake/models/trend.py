"""Price forecasts based on each coin's recent exponential trend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.operators.series import filter_valid_prices


def project_trends(
    silver: DataFrame, window_size: int = 30, min_rows: int = 10, days_ahead: int = 7
) -> DataFrame:
    """Regress log price on calendar day over each coin's latest ``window_size`` rows and extrapolate ``days_ahead``.

    Days and prices are relative to the latest row, so a constant price is forecast exactly.
    """
    window_spec = "PARTITION BY coin_id ORDER BY date DESC"
    recent_df = (
        filter_valid_prices(silver)
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS nth")
        .filter(f"nth <= {window_size}")
    )
    with_latest_df = recent_df.selectExpr(
        "*",
        f"first(date) OVER ({window_spec}) AS last_date",
        f"first(price_usd) OVER ({window_spec}) AS last_price",
    )
    points_df = with_latest_df.selectExpr(
        "*", "datediff(date, last_date) AS x", "ln(price_usd) - ln(last_price) AS y"
    )
    trends_df = points_df.groupBy("coin_id").agg(
        expr("count(1) AS n_rows"),
        expr("max(date) AS last_date"),
        expr("exp(regr_slope(y, x)) AS daily_growth"),
        expr(
            f"max(last_price) * exp(regr_intercept(y, x) + {days_ahead} * regr_slope(y, x)) AS forecast_price"
        ),
    )
    return trends_df.filter(f"n_rows >= {min_rows}")
