"""Tests that the models outperform naive baselines on held-out rows and are free of data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, pmod, when, xxhash64

from quotelake.models import queries, sql
from quotelake.models.anomalies import score_records
from quotelake.models.delisting import predict_vanishing
from quotelake.models.evaluation import area_under_roc
from quotelake.models.imputation import impute_prices
from quotelake.models.moves import forecast_size, predict_direction
from quotelake.models.queries import DEFAULT_CUT_OFF, DEFAULT_TEST_FROM
from quotelake.models.segments import FEATURES
from quotelake.sources.inputs import read_input
from tests.awkward import EDGE_CASE_NUMBERS
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_price_rows,
    make_record,
    run_sql,
    values,
    write_table,
)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a small synthetic market with learnable signal, where about 1 in 25 rows is missing or corrupt.

    Volatility varies by coin, all returns have momentum, and every third coin loses volume and is delisted.
    """
    rng, rows = np.random.default_rng(7), []
    market_returns = rng.normal(0, 0.02, 122)
    for coin_index in range(90):
        noise = market_returns + rng.normal(0, 0.005 * 2 ** (coin_index % 5), 122)
        prices = np.exp(np.cumsum(noise + 0.5 * np.append(0, noise[:-1])))
        lifetime = 35 + 2 * coin_index % 70 if coin_index % 3 == 0 else math.inf
        for age, row in enumerate(
            make_price_rows(f"coin{coin_index}", prices.tolist(), -91)
        ):
            volume = (
                row["price_usd"]
                * 10 ** (coin_index % 4 + 3)
                * min(1, (lifetime - age) / 25) ** 3
            )
            row |= {"volume_24h_usd": volume, "market_cap_usd": row["price_usd"] * 1e7}
            if rng.random() < 0.02:
                row[rng.choice(["price_usd", "volume_24h_usd"])] = rng.choice(
                    EDGE_CASE_NUMBERS
                )
            if age < lifetime and rng.random() > 0.02:
                rows.append(row)
    data_dir = tmp_path_factory.mktemp("planted")
    write_table(data_dir / "daily_market.parquet", "daily_market", rows)
    return str(data_dir)


def check_and_join_expected(predictions_df, data_dir, reference_sql, *exact_columns):
    """Assert that ``exact_columns`` match the reference SQL result, and return the predictions joined to it."""
    predicted = predictions_df.toArrow()
    expected = run_sql(data_dir, reference_sql)
    assert_same_rows(predicted.select(exact_columns), expected.select(exact_columns))
    join_keys = [name for name in ("coin_id", "date") if name in exact_columns]
    return predicted.to_pandas().merge(
        expected.to_pandas(), on=join_keys, suffixes=("", "_by_sql")
    )


def compute_rank_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def perturb_prices_and_volumes(df, condition):
    """Scale prices and volumes by pseudo-random factors in the rows that match ``condition``."""
    factors = {
        name: 1 + pmod(xxhash64("date", name), lit(9))
        for name in ("price_usd", "volume_24h_usd")
    }
    return df.withColumns(
        {
            name: col(name) * when(condition, factor).otherwise(1)
            for name, factor in factors.items()
        }
    )


def assert_same_predictions(left, right, *columns):
    left, right = values(left, *columns), values(right, *columns)
    assert [row[:-1] for row in left] == [row[:-1] for row in right] != []
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-8
    )


@pytest.mark.parametrize(
    ("tables", "share"),
    [("planted_dir", 0.95), ("sample_dir", 1.0), ("large_dir", 0.95)],
)
def test_volatility_forecast_beats_median_baseline(spark, request, tables, share):
    data_dir = request.getfixturevalue(tables)
    result = forecast_size(
        read_input(spark, data_dir, "daily_market"), DEFAULT_TEST_FROM
    )
    pdf = check_and_join_expected(
        result.predictions, data_dir, sql.TESTED_MOVES, "coin_id", "date", "actual_move"
    )
    model_mae, baseline_mae = (
        (pdf[name] - pdf.actual_move).abs().mean()
        for name in ("predicted_move", "baseline")
    )
    assert model_mae < share * baseline_mae
    assert (result.score, result.baseline) == pytest.approx(
        (model_mae, baseline_mae), rel=1e-3
    )


@pytest.mark.parametrize(
    ("tables", "least"),
    [("planted_dir", 0.6), ("sample_dir", 0.5), ("large_dir", 0.55)],
)
def test_predicted_directions_beat_chance(spark, request, tables, least):
    data_dir = request.getfixturevalue(tables)
    result = predict_direction(
        read_input(spark, data_dir, "daily_market"), DEFAULT_TEST_FROM
    )
    pdf = check_and_join_expected(
        result.predictions, data_dir, sql.TESTED_MOVES, "coin_id", "date", "went_up"
    )
    assert compute_rank_auc(pdf.prob_up, pdf.went_up) > least
    assert result.score == pytest.approx(
        compute_rank_auc(pdf.prob_up, pdf.went_up), abs=1e-9
    )


@pytest.mark.parametrize("tables", ["planted_dir", "large_dir"])
def test_delisted_coins_get_higher_risk_scores(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = predict_vanishing(
        read_input(spark, data_dir, "daily_market"), DEFAULT_CUT_OFF
    )
    pdf = check_and_join_expected(
        result.predictions, data_dir, sql.ACTIVE_COINS, "coin_id", "vanished"
    )
    assert compute_rank_auc(pdf.risk, pdf.vanished) >= 0.75


@pytest.mark.parametrize(
    ("tables", "share"),
    [("planted_dir", 0.85), ("sample_dir", 1.0), ("large_dir", 0.85)],
)
def test_imputed_prices_beat_forward_fill_baseline(spark, request, tables, share):
    data_dir = request.getfixturevalue(tables)
    estimates_df = queries.impute_missing_prices(spark, data_dir)
    pdf = check_and_join_expected(
        estimates_df, data_dir, sql.MISSING_PRICES, "coin_id", "date", "held_out"
    )
    holdout = pdf[pdf.held_out & pdf.baseline.notna()]
    model_error, baseline_error = (
        np.log(holdout[name] / holdout.true_price).abs().median()
        for name in ("estimate", "baseline")
    )
    assert model_error < share * baseline_error


@pytest.mark.parametrize(
    ("query", "statement", "exact", "bounds"),
    [
        (
            queries.forecast_volatility,
            sql.TESTED_MOVES,
            ("date", "actual_move"),
            ("predicted_move", 0, 0.5),
        ),
        (
            queries.predict_return_direction,
            sql.TESTED_MOVES,
            ("date", "went_up"),
            ("prob_up", 0, 1),
        ),
        (queries.predict_delisting, sql.ACTIVE_COINS, ("vanished",), ("risk", 0, 1)),
        (
            queries.impute_missing_prices,
            sql.MISSING_PRICES,
            ("date", "held_out"),
            ("estimate", 1e-305, 1e305),
        ),
        (queries.coin_segments, sql.TRADING_PROFILES, FEATURES, ("segment", 0, 4)),
    ],
    ids=["size", "direction", "vanishing", "imputation", "segments"],
)
def test_all_edge_case_rows_get_predictions_within_bounds(
    spark, awkward_dir, query, statement, exact, bounds
):
    column, lower, upper = bounds
    pdf = check_and_join_expected(
        query(spark, awkward_dir), awkward_dir, statement, "coin_id", *exact
    )
    assert pdf[column].between(lower, upper).all()


@pytest.mark.parametrize(
    ("model", "column"),
    [(forecast_size, "predicted_move"), (predict_direction, "prob_up")],
)
def test_predictions_do_not_use_same_day_or_future_data(
    spark, sample_dir, model, column
):
    silver_df = read_input(spark, sample_dir, "daily_market")
    as_of_date = date(2024, 3, 12)
    variants = (
        silver_df,
        perturb_prices_and_volumes(silver_df, col("date") >= as_of_date),
    )
    predictions = (
        model(df, DEFAULT_TEST_FROM).predictions.where(col("date") <= as_of_date)
        for df in variants
    )
    assert_same_predictions(*predictions, "coin_id", "date", column)


@pytest.mark.parametrize("model", [forecast_size, predict_direction])
def test_predictions_are_empty_without_training_rows(spark, model):
    assert model(
        make_df(spark, "daily_market", make_price_rows("a", [1.0, 2.0, 3.0])), day(0)
    ).predictions.isEmpty()


def test_delisting_risk_does_not_depend_on_rows_after_cutoff(spark, sample_dir):
    silver_df = read_input(spark, sample_dir, "daily_market")
    variants = (silver_df, silver_df.where(col("date") <= DEFAULT_CUT_OFF))
    predictions = (
        predict_vanishing(df, DEFAULT_CUT_OFF).predictions for df in variants
    )
    assert_same_predictions(*predictions, "coin_id", "risk")


def test_delisting_risk_is_zero_without_positive_labels(spark):
    result = predict_vanishing(
        make_df(spark, "daily_market", make_price_rows("a", [1.0] * 90, -60)), day(0)
    )
    assert values(result.predictions) == [("a", False, 0.0)]
    assert result.score is None


def test_imputation_does_not_depend_on_held_out_prices(spark, sample_dir):
    silver_df = read_input(spark, sample_dir, "daily_market")
    variants = (
        silver_df,
        perturb_prices_and_volumes(silver_df, dayofmonth("date").isin(10, 20, 30)),
    )
    assert_same_predictions(
        *(impute_prices(df).predictions for df in variants),
        "coin_id",
        "date",
        "estimate",
    )


@pytest.mark.parametrize("tables", ["planted_dir", "sample_dir", "large_dir"])
def test_segments_form_five_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = check_and_join_expected(
        queries.coin_segments(spark, data_dir),
        data_dir,
        sql.TRADING_PROFILES,
        "coin_id",
        *FEATURES,
    )
    scaled_features = pdf[list(FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    centroids = scaled_features.groupby(pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_corrupted_records_score_higher_and_report_reason(spark, sample_dir):
    # Inject each type of synthetic fault into 1 in 200 records.
    fault = col("record_id") % 200
    corrupted_df = read_input(spark, sample_dir, "market_records").withColumns(
        {
            "current_price": col("current_price") * when(fault == 1, 50).otherwise(1),
            "circulating_supply": col("circulating_supply")
            * when(fault == 2, 300).otherwise(1),
            "last_updated": when(
                fault == 3, col("received_at") + timedelta(9)
            ).otherwise(col("last_updated")),
        }
    )
    pdf = score_records(corrupted_df).toArrow().to_pandas()
    assert sorted(pdf.record_id) == [
        n for (n,) in values(corrupted_df.select("record_id").distinct())
    ]
    fault_types = pdf.record_id % 200
    for fault_type in (1, 2, 3):
        assert compute_rank_auc(pdf.score, fault_types == fault_type) > 0.9
    assert list(pdf.main_reason[fault_types == 3].mode()) == ["quote_age"]


def test_anomaly_score_increases_with_price_deviation(spark):
    prices = [1.0] * 200 + [10.0, 1000.0, None, math.nan, -1.0]
    records = [make_record(n, "a", price) for n, price in enumerate(prices)]
    scored = values(
        score_records(make_df(spark, "market_records", records * 2)),
        "record_id",
        "main_reason",
        "score",
    )
    assert [reason for _, reason, _ in scored] == [None] * 200 + [
        "price_against_coin"
    ] * 5
    assert 0 == scored[0][2] < scored[200][2] < scored[201][2]


def test_all_edge_case_records_get_finite_anomaly_scores(spark, awkward_dir):
    scores = values(
        queries.quote_anomaly_scores(spark, awkward_dir), "record_id", "score"
    )
    assert (
        len(scores)
        == read_input(spark, awkward_dir, "market_records")
        .select("record_id")
        .distinct()
        .count()
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_roc_auc_counts_ties_as_half(spark):
    df = make_df(
        spark,
        "chance double, outcome boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert area_under_roc(df, "chance", "outcome") == 3.5 / 4


def test_roc_auc_distinguishes_tiny_probabilities(spark):
    df = make_df(
        spark,
        "chance double, outcome boolean",
        [(1e-9, False), (2e-9, True), (3e-9, None)],
    )
    assert area_under_roc(df, "chance", "outcome") == 1
