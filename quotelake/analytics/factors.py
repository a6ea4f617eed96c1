"""Compute the market factor: the first principal direction of all coins' returns, indexed by date.

The matrix X has one row per coin and one column per date. It stays on the executors, which multiply it by one
block of vectors at a time. Only those vectors are transferred, and their size is bounded by the date range.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quotelake.functions.values import clamp
from quotelake.operators.series import build_return_vectors
from quotelake.session import materialize

# Maximum number of elements in a block of vectors. For up to 512 dates, a single pass is exact.
BLOCK_CELLS = 512 * 512
CONVERGENCE_TOLERANCE = 1e-11


def _iter_normalized_rows(
    coins: pd.DataFrame, days: range
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each coin's L2-normalized row of X as a (column slice, values) pair."""
    for start, returns in zip(coins["first_day"] - days.start, coins["returns"]):
        row = np.where(np.isnan(returns), 0, returns)
        yield slice(start, start + len(row)), row / np.linalg.norm(row)


def _multiply_gram_matrix(
    vectors: DataFrame, days: range, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'X @ block`` and the sum of all rows of X in a single pass."""
    broadcast_block = vectors.sparkSession.sparkContext.broadcast(block)
    shape = (len(days), block.shape[1] + 1)

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros(shape)
        for coins in batches:
            for col_slice, row in _iter_normalized_rows(coins, days):
                product[col_slice] += np.outer(
                    row, np.append(row @ broadcast_block.value[col_slice], 1)
                )
        yield pd.DataFrame({"cell": np.arange(product.size), "value": product.ravel()})

    partials = vectors.select("first_day", "returns").mapInPandas(
        compute_partial_product, "cell bigint, value double"
    )
    cells = (
        partials.groupBy("cell")
        .agg(expr("sum(value) AS value"))
        .toArrow()
        .sort_by("cell")
    )
    product = cells["value"].to_numpy().reshape(shape)
    return product[:, :-1], product[:, -1]


def _compute_top_eigenvector(vectors: DataFrame, days: range) -> np.ndarray:
    """Compute the top eigenvector of X'X by block Lanczos iteration, sign-aligned with the sum of the rows of X."""
    block_width = min(len(days), max(1, BLOCK_CELLS // len(days)))
    basis = basis_products = np.empty((len(days), 0))
    block_product = np.random.default_rng(0).standard_normal((len(days), block_width))
    while True:
        block = np.linalg.qr(np.hstack([basis, block_product])).Q[:, basis.shape[1] :]
        block_product, column_sums = _multiply_gram_matrix(vectors, days, block)
        basis = np.hstack([basis, block])
        basis_products = np.hstack([basis_products, block_product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ basis_products)
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            basis_products @ eigenvectors[:, -1] - eigenvalues[-1] * factor
        )
        if (
            basis.shape[1] == len(days)
            or residual <= CONVERGENCE_TOLERANCE * eigenvalues[-1]
        ):
            return factor if column_sums @ factor >= 0 else -factor


def compute_factor_loadings(silver: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each coin's market factor loading, from -1 to 1. Coins with only zero returns are excluded."""
    vectors = materialize(
        build_return_vectors(silver, min_returns).where("exists(returns, r -> r <> 0)"),
        "return-vectors",
    )
    start_day, end_day = vectors.selectExpr(
        "min(first_day)", "max(first_day + size(returns))"
    ).first()
    if start_day is None:
        return vectors.selectExpr("coin_id", "n_returns", "double(NULL) AS loading")
    days = range(start_day, end_day)
    factor = _compute_top_eigenvector(vectors, days)

    def project_onto_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for coins in batches:
            loadings = [
                row @ factor[col_slice]
                for col_slice, row in _iter_normalized_rows(coins, days)
            ]
            yield coins[["coin_id", "n_returns"]].assign(loading=loadings)

    loadings = vectors.mapInPandas(
        project_onto_factor, "coin_id string, n_returns bigint, loading double"
    )
    return loadings.withColumn("loading", clamp(col("loading"), -1.0, 1.0))
