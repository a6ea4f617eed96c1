"""Anomaly scoring for polled records.

Each record is reduced to scale-invariant measures, so coins are comparable regardless of their price.
There are no manual thresholds: values are scored by their empirical tail probability in the feed (Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022), and nulls
by the measure's null rate.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.functions.instants import MICROS_PER_HOUR
from quotelake.functions.values import array_literal, log_or_null
from quotelake.operators.skew import join_salted
from quotelake.session import materialize

AMOUNTS = (
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "circulating_supply",
    "total_supply",
)

# The amount columns are log-transformed here, so each difference is a log ratio. Quote age is in hours.
RECORD_MEASURES = {
    "price_against_range": "current_price - (high_24h + low_24h) / 2",
    "range_width": "high_24h - low_24h",
    "cap_against_supply": "market_cap - current_price - circulating_supply",
    "circulating_share": "circulating_supply - total_supply",
    "turnover": "total_volume - market_cap",
    "quote_age": f"(unix_micros(received_at) - unix_micros(last_updated)) / {MICROS_PER_HOUR}",
}
MEASURES = ("price_against_coin", *RECORD_MEASURES)

# Bin width starts at RESOLUTION around zero and grows geometrically, so BINS covers even extreme doubles.
RESOLUTION = 0.01
BIN_GROWTH_RATE = 0.25
BINS = 256

# A coin with more records than this in a month is salted across several tasks.
RECORDS_PER_SLICE = 20_000


def _bin_expr(measure: str) -> str:
    """Build SQL for a measure's bin index. Bin 0 is reserved for nulls."""
    bin_offset = f"signum({measure}) * log1p(abs({measure}) * {BIN_GROWTH_RATE / RESOLUTION}) / {BIN_GROWTH_RATE}"
    return f"nvl(int({bin_offset} + {BINS / 2 + 0.5}), 0)"


def _bin_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and bin each measure, including the price relative to the coin's monthly median."""
    log_amounts = records.withColumns({name: log_or_null(name) for name in AMOUNTS})
    bin_exprs = (f"{_bin_expr(sql)} AS {name}" for name, sql in RECORD_MEASURES.items())
    deduplicated = log_amounts.selectExpr(
        "record_id", "id AS coin_id", "dt", "current_price", *bin_exprs
    ).distinct()
    keyed = deduplicated.selectExpr(
        "*", "struct(coin_id, trunc(dt, 'month')) AS coin_month"
    )
    median_price = expr(
        "approx_percentile(IF(coin_id <> '', current_price, NULL), 0.5, 100) AS usual_price"
    )
    medians = keyed.groupBy("coin_month").agg(median_price)
    quotes = join_salted(keyed, medians, ["coin_month"], "record_id", RECORDS_PER_SLICE)
    deviation_bin = f"{_bin_expr('current_price - usual_price')} AS price_against_coin"
    return quotes.selectExpr(
        "record_id", "coin_id", "dt", deviation_bin, *RECORD_MEASURES
    )


def _fit_bin_rarities(binned: DataFrame) -> np.ndarray:
    """Return the rarity (inverse two-sided empirical tail probability) for each measure and bin."""
    exploded = binned.selectExpr(
        f"posexplode(array({', '.join(MEASURES)})) AS (measure, bin)"
    )
    counts = np.zeros((len(MEASURES), BINS))
    for measure_idx, bin_idx, count in (
        exploded.groupBy("measure", "bin").count().collect()
    ):
        counts[measure_idx, bin_idx] = count
    null_counts, value_counts = np.hsplit(counts, [1])
    tail_counts = np.minimum(
        value_counts.cumsum(axis=1), value_counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    )
    extreme_counts = np.hstack([null_counts, 2 * tail_counts])
    return np.maximum(
        counts.sum(axis=1, keepdims=True) / np.maximum(extreme_counts, 1), 1
    )


def score_records(records: DataFrame) -> DataFrame:
    """Return each distinct record's anomaly ``score`` (0 is most typical) and its most anomalous measure.

    The score is the log of the mean rarity. With a sum of logs, normal noise in the other measures would
    mask a clear anomaly in a single one.
    """
    binned = materialize(_bin_records(records), "binned-records")
    lookups = zip(MEASURES, _fit_bin_rarities(binned).tolist())
    rarities = binned.withColumns(
        {name: expr(f"{array_literal(lookup)}[{name}]") for name, lookup in lookups}
    )
    scored = rarities.selectExpr(
        "*", f"ln(({' + '.join(MEASURES)}) / {len(MEASURES)}) AS score"
    )
    rarity_structs = ", ".join(
        f"struct({name} AS rarity, '{name}' AS measure)" for name in MEASURES
    )
    reason = f"IF(score > 0, greatest({rarity_structs}).measure, NULL) AS main_reason"
    return scored.selectExpr("record_id", "coin_id", "dt", "score", reason)
