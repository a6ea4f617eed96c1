"""Test analytics with no SQL equivalent against brute force, and cover long histories missing from the sample data."""

import math

import numpy as np
import pytest

from quotelake.analytics import (
    backtest,
    factors,
    indicators,
    queries,
    sketches,
    sql,
    twins,
)
from quotelake.analytics.benchmarks import compute_betas, compute_cross_rates
from quotelake.plans.lake import TRADES
from tests.awkward import generate_edge_case_tables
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


def returns_to_prices(returns):
    return np.exp(np.cumsum(returns)).tolist()


def collect_by_date(df, column):
    return [value for _, value in values(df, "date", column)]


def test_ema_and_rsi_stay_accurate_over_long_history(spark):
    prices = returns_to_prices(np.random.default_rng(1).normal(0, 0.05, 6000))
    silver_df = make_df(spark, "daily_market", make_price_rows("a", prices))

    expected_ema = [prices[0]]
    for price in prices[1:]:
        expected_ema.append(2 / 31 * price + 29 / 31 * expected_ema[-1])
    assert collect_by_date(
        indicators.compute_emas(silver_df), "ema_30"
    ) == pytest.approx(expected_ema, rel=1e-10)

    moves = np.maximum(np.outer(np.diff(prices), [1, -1]), 0)
    smoothed = [moves[:14].mean(axis=0)]
    for move in moves[14:]:
        smoothed.append((13 * smoothed[-1] + move) / 14)
    expected_rsi = [100 * gain / (gain + loss) for gain, loss in smoothed]
    assert collect_by_date(indicators.compute_rsi(silver_df), "rsi") == pytest.approx(
        expected_rsi, rel=1e-10
    )


def test_beta_against_any_benchmark(spark):
    returns = np.random.default_rng(1).normal(0, 0.05, 30)
    coins = {
        "base": returns_to_prices(returns),
        "inverse": returns_to_prices(-2 * returns),
        "still": [3.0] * 30,
        "new": [1.0, 2.0],
    }
    silver_df = make_df(
        spark,
        "daily_market",
        [
            row
            for coin, prices in coins.items()
            for row in make_price_rows(coin, prices)
        ],
    )
    expected = [
        ("base", 29, 1.0, 1.0),
        ("inverse", 29, -2.0, -1.0),
        ("still", 29, 0.0, None),
    ]
    schema = "coin_id string, n_days bigint, beta double, correlation double"
    assert_same_rows(compute_betas(silver_df, "base"), make_df(spark, schema, expected))
    assert compute_betas(silver_df, "it's absent").isEmpty()


def test_records_with_same_timestamp_use_latest_rate_as_of_that_time(spark):
    tied_records = [make_record(n, f"coin{n}", 8.0, 5) for n in range(10, 200)]
    rates = [
        make_record(1, "base", 1.0, 4),
        make_record(2, "base", 2.0, 5),
        make_record(3, "base", 4.0, 5),
        make_record(4, "base", 9.0, 6),
    ]
    cross_rates_df = compute_cross_rates(
        make_df(spark, "market_records", tied_records + rates), "base"
    ).where("coin_id <> 'base'")
    assert set(values(cross_rates_df, "rate_record_id", "cross_price")) == {(3, 2.0)}


def compute_svd_loadings(data_dir):
    daily_returns = run_sql(data_dir, sql.DAILY_RETURNS).to_pandas()
    returns = daily_returns.pivot(index="coin_id", columns="date", values="log_return")
    returns = returns[(returns.count(axis=1) >= 20) & (returns.abs().sum(axis=1) > 0)]
    matrix = returns.fillna(0).to_numpy()
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    loadings = matrix @ np.linalg.svd(matrix).Vh[0]
    return list(
        zip(returns.index, returns.count(axis=1), loadings * np.sign(loadings.sum()))
    )


@pytest.mark.parametrize(
    "block_cells", [factors.BLOCK_CELLS, 1000], ids=["one pass", "iterated"]
)
def test_factor_loadings_match_svd(spark, data_dir, monkeypatch, block_cells):
    monkeypatch.setattr(factors, "BLOCK_CELLS", block_cells)
    expected_df = make_df(
        spark,
        "coin_id string, n_returns bigint, loading double",
        compute_svd_loadings(data_dir),
    )
    assert_same_rows(queries.market_factor_loadings(spark, data_dir), expected_df)


def assert_nearly_all_pairs_found(spark, data_dir):
    def index_by_pair(table):
        return {(a, b): metrics for a, b, *metrics in values(table)}

    approx_pairs = index_by_pair(queries.approx_correlated_pairs(spark, data_dir))
    exact_pairs = index_by_pair(run_sql(data_dir, sql.ALL_CORRELATED_PAIRS))
    assert all(
        metrics == pytest.approx(exact_pairs[pair])
        for pair, metrics in approx_pairs.items()
    )
    assert len(approx_pairs) >= 0.9 * len(exact_pairs) > 0


def test_correlated_pairs_have_high_recall_and_no_false_positives(spark, large_dir):
    assert_nearly_all_pairs_found(spark, large_dir)


@pytest.mark.parametrize(
    "kind", ["barely alike", "short overlap", "patchy", "early spike", "copies"]
)
def test_finds_correlated_pairs_in_edge_cases(spark, tmp_path, kind):
    rng, rows = np.random.default_rng(4), []
    shared_returns = rng.normal(0, 0.05, 120)
    for i in range(60):
        returns_a = (
            shared_returns if kind == "copies" and i < 20 else rng.normal(0, 0.05, 120)
        )
        returns_b = returns_a + rng.normal(
            0,
            {"barely alike": 0.015, "early spike": 0.1, "copies": 0}.get(kind, 0.01),
            120,
        )
        if kind == "early spike":
            returns_a[1 + i % 6] = returns_b[1 + i % 6] = 9.0
        rows_a, rows_b = (
            make_price_rows(f"{prefix}{i}", returns_to_prices(r), 10)
            for prefix, r in (("a", returns_a), ("b", returns_b))
        )
        if kind == "short overlap":
            rows_a, rows_b = rows_a[: 62 + i % 50], rows_b[i % 50 :]
        rows += [
            row for row in rows_a + rows_b if kind != "patchy" or rng.random() > 0.12
        ]
    write_table(
        tmp_path / "daily_market.parquet",
        "daily_market",
        rows + generate_edge_case_tables()["daily_market"],
    )
    assert_nearly_all_pairs_found(spark, str(tmp_path))


def make_pairs_with_gaps(num_uncorrelated, num_pairs, is_missing):
    """Build price rows for uncorrelated coins without gaps, and correlated pairs where one coin has missing dates."""
    rng, rows = np.random.default_rng(5), []
    for i in range(num_uncorrelated + num_pairs):
        returns = rng.normal(0, 0.05, 120)
        rows += make_price_rows(f"a{i}", returns_to_prices(returns))
        if i < num_pairs:
            correlated_rows = make_price_rows(
                f"b{i}", returns_to_prices(returns + rng.normal(0, 0.007, 120))
            )
            rows += [
                row
                for day_offset, row in enumerate(correlated_rows)
                if not is_missing(day_offset, rng.random())
            ]
    return rows


@pytest.mark.parametrize(
    "is_missing",
    [lambda _, rand: rand < 0.2, lambda n, _: n % 5 == 4],
    ids=["random", "fifth"],
)
def test_finds_correlated_pairs_when_minority_of_coins_have_gaps(
    spark, tmp_path, is_missing
):
    write_table(
        tmp_path / "daily_market.parquet",
        "daily_market",
        make_pairs_with_gaps(300, 60, is_missing),
    )
    assert_nearly_all_pairs_found(spark, str(tmp_path))


def test_candidate_pair_count_scales_linearly_with_coin_count(spark):
    def count_candidates(scale):
        silver_df = make_df(
            spark,
            "daily_market",
            make_pairs_with_gaps(100 * scale, 20 * scale, lambda _, rand: rand < 0.2),
        )
        return twins.find_candidate_pairs(silver_df, 0.95, 60).count()

    assert all(
        18 * scale <= count_candidates(scale) <= 25 * scale for scale in (1, 4, 16)
    )


def test_backtest_trades_one_row_after_signal_and_applies_fees(spark, lake):
    swing_prices = [10.0] * 30 + [20.0, 25.0, 40.0] + [1.0] * 5 + [50.0, 80.0, 100.0]
    silver_rows = (
        make_price_rows("swing", swing_prices)
        + make_price_rows("flat", [0.1] * 31)
        + make_price_rows("young", [1.0] * 30)
    )
    performance_df = backtest.run_backtest(
        lake, make_df(spark, "daily_market", silver_rows), fee=0.5
    )
    expected_trades = [
        (day(31), "buy", 25.0),
        (day(38), "sell", 50.0),
        (day(39), "buy", 80.0),
    ]
    assert (
        values(lake.table(TRADES).read(), "date", "side", "price_usd")
        == expected_trades
    )
    assert values(performance_df) == [
        ("flat", 0, 0, False, 1.0, 0.5),
        ("swing", 2, 0, True, 0.3125, 2.5),
    ]
    no_fee_df = backtest.compute_strategy_performance(
        backtest.positions(
            make_df(spark, "daily_market", make_price_rows("swing", swing_prices))
        ),
        fee=0,
    )
    assert values(no_fee_df) == [("swing", 2, 1, True, 2.5, 5.0)]


def test_distinct_coin_estimates_are_within_five_percent(spark, data_dir):
    estimated = values(queries.approx_distinct_coins(spark, data_dir))
    exact = values(run_sql(data_dir, sql.EXACT_DISTINCT_COINS))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    assert all(
        actual[1:] == pytest.approx(expected[1:], rel=0.05, abs=2)
        for actual, expected in zip(estimated, exact)
    )


def test_distinct_coin_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    records_df = spark.range(900_000).selectExpr(
        f"date_add(DATE '{day(0)}', int(id % 9)) AS dt", "string(id) AS id"
    )
    assert values(sketches.estimate_distinct_coins(records_df))[-1][
        1:
    ] == pytest.approx((100_000, 700_000, 900_000), rel=0.05)


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_return_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = dict(values(run_sql(data_dir, sql.SORTED_RETURNS)))
    estimated = values(queries.approx_return_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (date, len(sorted_returns)) for date, sorted_returns in returns.items()
    ]
    for date, count, *estimates in estimated:
        for q, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = max(math.floor((q - 0.01) * count), 1)
            max_rank = min(math.ceil((q + 0.01) * count) + 1, count)
            assert (
                returns[date][min_rank - 1] <= estimate <= returns[date][max_rank - 1]
            )
