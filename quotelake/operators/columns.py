"""Helpers that avoid re-evaluating expensive column expressions."""

from pyspark.sql import DataFrame


def add_column_without_inlining(df: DataFrame, output_col: str, sql: str) -> DataFrame:
    """Add a column through a single-row generator so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It does not push
    those filters below a generator, so the expression is never duplicated, however the column is used.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {output_col}")
