"""Dry-run audits of how the pending loads would change silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

from quotelake.operators.merge import latest_per_key
from quotelake.plans.corrections import NULL_KEY, accepted_rows, keyed_rows
from quotelake.schemas import DAILY_KEY, DAILY_VALUES, LOAD_ORDER
from quotelake.session import materialize


def find_key_violations(loads: DataFrame) -> DataFrame:
    """Find groups of rows with a null or duplicate key within a load."""
    key_groups = loads.groupBy("load_id", *DAILY_KEY).agg(
        expr("min(row_id) AS first_row_id"),
        expr("max(row_id) AS last_row_id"),
        expr("count(DISTINCT row_id) AS n_rows"),
    )
    violation_expr = f"IF({NULL_KEY}, 'null_key', 'repeated_key') AS violation"
    violations = key_groups.filter(f"{NULL_KEY} OR n_rows > 1")
    return violations.selectExpr(
        "first_row_id", "last_row_id", "load_id", *DAILY_KEY, violation_expr, "n_rows"
    )


def count_rows_per_load(loads: DataFrame, silver: DataFrame) -> DataFrame:
    """Report each load's input, insert and update row counts, and whether it is accepted.

    The first accepted row for a key not yet in silver is an insert. All other accepted rows are updates.
    """
    key_counts = loads.groupBy("load_id", *DAILY_KEY).agg(
        expr("count(DISTINCT row_id) AS n")
    )
    load_stats = key_counts.groupBy("load_id").agg(
        expr("sum(n) AS rows_in"), expr(f"any({NULL_KEY} OR n > 1) AS refused")
    )
    load_stats = materialize(load_stats, "load-sizes")
    accepted = accepted_rows(loads, load_stats.filter("refused"))
    first_load_per_key = accepted.groupBy(*DAILY_KEY).agg(
        min_by("load_id", struct(*LOAD_ORDER)).alias("load_id")
    )
    insert_counts = (
        first_load_per_key.join(silver, list(DAILY_KEY), "left_anti")
        .groupBy("load_id")
        .agg(expr("count(1) AS n"))
    )
    return load_stats.join(insert_counts, "load_id", "left").selectExpr(
        "load_id",
        "rows_in",
        "NOT refused AS accepted",
        "nvl(n, 0) AS inserted",
        "IF(refused, 0, rows_in - nvl(n, 0)) AS updated",
        "IF(refused, 0, rows_in) AS rows_upserted",
    )


def build_change_feed(loads: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the net inserts and updates from the pending rows, listing the changed columns for each update."""
    pending = keyed_rows(loads).select(*DAILY_KEY, *DAILY_VALUES, *LOAD_ORDER)
    new = latest_per_key(pending, DAILY_KEY, LOAD_ORDER).alias("new")
    old = silver.selectExpr("*", "true AS stored").alias("old")
    changed_columns_expr = ", ".join(
        f"IF(new.{name} <=> old.{name}, NULL, '{name}')" for name in DAILY_VALUES
    )
    changes = new.join(old, list(DAILY_KEY), "left").selectExpr(
        *DAILY_KEY,
        "IF(stored, 'update', 'insert') AS change_type",
        f"IF(stored, concat_ws(',', {changed_columns_expr}), NULL) AS changed_columns",
        "old.price_usd AS old_price_usd",
        "new.price_usd AS new_price_usd",
        "row_id",
    )
    return changes.filter("NOT changed_columns <=> ''")
