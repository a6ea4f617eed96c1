"""Find highly correlated coins with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Returns are hashed with random hyperplane projections (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002), so similar coins tend to share a bucket and others rarely do. Coins cover different
date ranges, so each is hashed once per calendar window. Only coins that share a bucket and have similar
fingerprints become candidate pairs, for which the exact correlation is then computed. The number of buckets
grows with the number of coins, so only truly similar coins form large buckets, and their pairs are the result.

A missing date loses two daily returns but not the overall price change, so the return across a gap is spread evenly
over its days. This keeps a coin with gaps similar to a correlated coin, though less so than with a complete history.
Coins are therefore grouped into coverage tiers (the ``grade`` column). Each tier has its own search, tuned to its
coverage, which also includes all coins in higher-coverage tiers.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.functions.values import array_literal
from quotelake.operators.pairs import MEMBERS_PER_SLICE, correlate
from quotelake.operators.series import (
    BY_DATE,
    filter_valid_prices,
    build_return_vectors,
)
from quotelake.operators.skew import join_salted
from quotelake.session import checkpoint, materialize

# Windows overlap by half, so any 60 consecutive days contain a full window.
WINDOW_DAYS = 40
WINDOW_STEP_DAYS = WINDOW_DAYS // 2

# Per-window recall for a pair at the correlation threshold. Even a short overlap has two windows, giving 94%.
WINDOW_RECALL = 0.75
MIN_HASH_TABLES = 24
FINGERPRINT_WORDS = 4
FINGERPRINT_BITS = 64 * FINGERPRINT_WORDS
COINS_PER_BLOCK = 64

# Coverage (fraction of days with a price) each tier is tuned for. The last tier also includes all coins below it.
COVERAGE_THRESHOLDS = (0.95, 0.85, 0.75, 0.6, 0.45)


@dataclass(frozen=True)
class Hashing:
    """LSH parameters for one coverage tier: the number of hash ``tables`` and the ``bits`` per hash code."""

    tables: int
    bits: int

    @classmethod
    def tuned(cls, num_coins: int, min_similarity: float) -> "Hashing":
        """Choose parameters that leave most buckets empty while matching windows at the given cosine similarity."""
        bit_match_prob = 1 - math.acos(min(min_similarity, 0.99)) / math.pi
        bits = num_coins.bit_length() + 2
        return cls(
            max(
                math.ceil(-math.log(1 - WINDOW_RECALL) / bit_match_prob**bits),
                MIN_HASH_TABLES,
            ),
            bits,
        )


def _compute_gap_filled_returns(silver: DataFrame, min_returns: int) -> DataFrame:
    """Compute each coin's gap-filled daily log returns (``moves``) from ``first_day``, and its coverage tier.

    ``coverage`` is the fraction of days with a price. Gap lengths are capped when computing it, because a long
    gap only removes some windows and leaves the others unaffected.
    """
    log_returns = filter_valid_prices(silver).selectExpr(
        "coin_id",
        "unix_date(date) AS day",
        f"datediff(date, lag(date) OVER ({BY_DATE})) AS days",
        f"ln(price_usd) - ln(lag(price_usd) OVER ({BY_DATE})) AS move",
    )
    coin_returns = (
        log_returns.where("days IS NOT NULL")
        .groupBy("coin_id")
        .agg(
            expr("count_if(days = 1) AS n_returns"),
            expr("min(day - days + 1) AS first_day"),
            expr(f"1 / avg(least(days, {WINDOW_STEP_DAYS // 2})) AS coverage"),
            expr(
                "flatten(sort_array(collect_list(struct(day, array_repeat(move / days, days) AS run))).run) AS moves"
            ),
        )
    )
    tier_expr = f"size(filter({array_literal(COVERAGE_THRESHOLDS[:-1])}, least -> coverage < least)) AS grade"
    return coin_returns.where(f"n_returns >= {min_returns}").selectExpr("*", tier_expr)


def _split_into_windows(
    first_day: int, returns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a coin's window IDs and the mean-centred returns in each window, with missing values zero-filled.

    Windows with constant returns are skipped because they would produce spurious matches. Sparse windows are also
    skipped, unless they hold enough of the coin's total squared returns to dominate a correlation.
    """
    first_window = first_day // WINDOW_STEP_DAYS - 1
    padded = np.concatenate(
        [
            np.full(first_day - first_window * WINDOW_STEP_DAYS, np.nan),
            returns,
            np.full(WINDOW_DAYS, np.nan),
        ]
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_DAYS)[
        ::WINDOW_STEP_DAYS
    ]
    present = ~np.isnan(windows)
    counts = present.sum(axis=1)
    sum_squares = np.nansum(windows**2, axis=1)
    has_enough_signal = (3 * counts >= 2 * counts.max()) | (
        2 * sum_squares >= np.nansum(returns**2)
    )
    is_informative = has_enough_signal & (
        np.fmax.reduce(windows, axis=1) > np.fmin.reduce(windows, axis=1)
    )
    windows = windows[is_informative]
    present = present[is_informative]
    centred = windows - windows.mean(axis=1, where=present, keepdims=True)
    return first_window + np.flatnonzero(is_informative), np.where(present, centred, 0)


def _compute_lsh_hashes(
    filled_returns: DataFrame, params_by_tier: Mapping[int, Hashing]
) -> DataFrame:
    """Return one row per coin, window and applicable ``search``, with a ``fingerprint`` and a hash code per table."""

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(0)
        fingerprint_planes = rng.standard_normal((WINDOW_DAYS, FINGERPRINT_BITS))
        bucket_planes = {
            tier: rng.standard_normal((WINDOW_DAYS, params.tables * params.bits))
            for tier, params in params_by_tier.items()
        }
        for batch in batches:
            for start in range(0, len(batch), COINS_PER_BLOCK):
                coins = batch.iloc[start : start + COINS_PER_BLOCK]
                window_ids, coin_windows = zip(
                    *map(_split_into_windows, coins["first_day"], coins["moves"])
                )
                rows = coins.loc[
                    coins.index.repeat(list(map(len, window_ids))),
                    ["coin_id", "grade", "coverage"],
                ]
                windows = np.vstack(coin_windows)
                fingerprints = list(
                    np.packbits(windows @ fingerprint_planes > 0, axis=1).view(np.int64)
                )
                rows = rows.assign(
                    span=np.concatenate(window_ids), fingerprint=fingerprints
                )
                for tier, params in params_by_tier.items():
                    if (in_search := (rows["grade"] <= tier).to_numpy()).any():
                        hash_bits = (
                            windows[in_search] @ bucket_planes[tier] > 0
                        ).reshape(-1, params.tables, params.bits)
                        yield rows[in_search].assign(
                            search=tier,
                            codes=list(hash_bits @ (1 << np.arange(params.bits))),
                        )

    passthrough_schema = "coin_id string, grade int, coverage double"
    return filled_returns.mapInPandas(
        hash_windows,
        f"{passthrough_schema}, span int, fingerprint array<long>, search int, codes array<long>",
    )


def find_candidate_pairs(
    silver: DataFrame, min_correlation: float, min_days: int
) -> DataFrame:
    """Find pairs that share a bucket in any window, with fingerprints within a coverage-adjusted Hamming distance."""
    filled_returns = materialize(_compute_gap_filled_returns(silver, min_days), "moves")
    tier_counts = sorted(filled_returns.groupBy("grade").count().collect())
    params_by_tier = {
        tier: Hashing.tuned(num_coins, min_correlation * COVERAGE_THRESHOLDS[tier])
        for tier, num_coins in tier_counts
    }
    hashes = checkpoint(_compute_lsh_hashes(filled_returns, params_by_tier)).selectExpr(
        "*", "posexplode(codes) AS (table, code)"
    )
    hashes = hashes.selectExpr("*", "xxhash64(search, span, table, code) AS bucket")
    # Only buckets containing a coin from the tier being searched produce pairs.
    all_members, tier_members = (
        df.selectExpr(
            "bucket", f"struct(grade, coin_id, coverage, fingerprint) AS {side}"
        )
        for df, side in ((hashes, "a"), (hashes.where("grade = search"), "b"))
    )
    collisions = join_salted(
        all_members, tier_members, ["bucket"], "a.coin_id", MEMBERS_PER_SLICE
    )
    collisions = collisions.where("a.grade < b.grade OR a.coin_id < b.coin_id")

    hamming_distance = " + ".join(
        f"bit_count(a.fingerprint[{i}] ^ b.fingerprint[{i}])"
        for i in range(FINGERPRINT_WORDS)
    )
    expected_distance = f"{FINGERPRINT_BITS} * acos({min_correlation} * sqrt(a.coverage * b.coverage)) / pi()"
    candidates = collisions.where(
        f"{hamming_distance} <= {expected_distance} + 2 * sqrt({expected_distance})"
    )
    pairs = candidates.selectExpr(
        "least(a.coin_id, b.coin_id) AS coin_a",
        "greatest(a.coin_id, b.coin_id) AS coin_b",
    )
    return pairs.distinct()


def find_correlated_pairs(
    silver: DataFrame, min_correlation: float = 0.95, min_days: int = 60
) -> DataFrame:
    """Find coin pairs whose log return correlation reaches ``min_correlation`` over at least ``min_days`` common dates.

    The search may miss a pair, but there are no false positives and the reported statistics are exact.
    """
    vectors = materialize(build_return_vectors(silver, min_days), "return-vectors")
    correlations = correlate(
        find_candidate_pairs(silver, min_correlation, min_days), vectors
    )
    return correlations.where(
        f"n_days >= {min_days} AND correlation >= {min_correlation}"
    )
