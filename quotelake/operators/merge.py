"""Keyed merges: the latest row per key, primary-key checks and the upsert."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.errors import KeyViolationError

KEY_VIOLATION = "primary key violated"


def _struct(columns: Sequence[str], prefix: str = "") -> str:
    return f"struct({', '.join(f'{prefix}`{name}`' for name in columns)})"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Per key, the whole row with the greatest ``order`` (nulls lowest), plus any SQL ``aggregates``.

    This is an aggregation rather than a window, so every task reduces its rows before the shuffle
    and a key that holds much of the data arrives as one row per task.
    """
    values = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    latest = expr(f"max_by({_struct(values)}, {_struct(order)}) AS _latest")
    extras = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return (
        rows.groupBy(*keys).agg(latest, *extras).select(*keys, "_latest.*", *aggregates)
    )


def enforce_primary_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` unchanged, but any action on them fails if a key is null or occurs twice.

    The check rides on the pass that consumes the rows, and shares its shuffle with a join on ``keys``.
    """
    key = ", ".join(f"`{name}`" for name in keys)
    null_key = " OR ".join(f"`{name}` IS NULL" for name in keys)
    numbered = rows.withColumn(
        "_nth", expr(f"row_number() OVER (PARTITION BY {key} ORDER BY {key})")
    )
    return numbered.filter(
        f"CASE WHEN {null_key} THEN raise_error('{KEY_VIOLATION}: null in ' || to_json({_struct(keys)}))"
        f" WHEN _nth > 1 THEN raise_error('{KEY_VIOLATION}: repeated ' || to_json({_struct(keys)})) ELSE true END"
    ).drop("_nth")


@contextmanager
def key_violations_raised(table: str) -> Iterator[None]:
    """Turn the failure of an action on rows from :func:`enforce_key` into a ``KeyViolation``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if found := re.search(rf"{KEY_VIOLATION}: (.*\}})", str(error)):
            raise KeyViolationError(f"{table}: {found[1]}") from error
        raise


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``incoming`` into ``stored``; both must be unique on ``keys``. Nothing is deleted.

    An incoming row replaces the stored one's values, nulls included, except in the ``insert_only``
    columns. With ``newer_by``, it does so only if it is no older by those columns, which makes the
    outcome independent of the order in which batches are merged.
    """
    takes_new = "new._present"
    if newer_by:
        no_older = f"{_struct(newer_by, 'new.')} >= {_struct(newer_by, 'old.')}"
        takes_new += f" AND (old._present IS NULL OR {no_older})"

    def merged(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        condition = "old._present IS NULL" if name in insert_only else takes_new
        return f"IF({condition}, new.`{name}`, old.`{name}`) AS `{name}`"

    old = stored.selectExpr("*", "true AS _present").alias("old")
    new = incoming.selectExpr("*", "true AS _present").alias("new")
    return old.join(new, list(keys), "full_outer").selectExpr(
        *map(merged, stored.columns)
    )
