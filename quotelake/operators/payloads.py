"""Parsing of JSON response bodies into rows.

Each body is parsed once as VARIANT, which preserves every element and its JSON type. With a fixed
schema, one mismatched element would invalidate the whole document. All operations are row-level, so
validation and cleaning need no shuffle.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json_values as js
from quotelake.operators.columns import add_column_without_inlining
from quotelake.schemas import (
    AMOUNT_COLUMNS,
    DAILY_ROW,
    LABEL_COLUMNS,
    ROI_FIELDS,
    SOURCE_FIELDS,
)
from quotelake.session import ALLOW_REPEATED_JSON_KEYS

log = logging.getLogger(__name__)

CLEANED_FIELDS = (*LABEL_COLUMNS, *AMOUNT_COLUMNS)

# Spark's JSON parser limits: bytes per document, characters per string, digits per number and nesting depth.
MAX_BYTES = 128 * 2**20
MAX_STRING = 20_000_000
MAX_DIGITS = 1000
MAX_DEPTH = 999


def _exceeds_parser_limits(payload: str) -> str:
    """Build a SQL predicate for whether an unparseable payload exceeds a parser limit, and so may still be valid JSON."""
    without_strings = rf"""regexp_replace({payload}, r'"(?:[^"\\]++|\\.)*+"', '')"""
    depth_expr = rf"""aggregate(
        split(regexp_replace({without_strings}, r'[^\[\]{{}}]+', ''), ''), array(0, 0),
        (so_far, mark) -> array(so_far[0] + IF(mark IN ('[', '{{'), 1, -1), array_max(so_far)), ends -> ends[1])"""
    return (
        f"(octet_length({payload}) > {MAX_BYTES} OR {payload} RLIKE '\"[^\"]{{{MAX_STRING + 1}}}'"
        f" OR {without_strings} RLIKE '(?<![0-9.])[0-9.]{{{MAX_DIGITS + 1}}}' OR {depth_expr} > {MAX_DEPTH})"
    )


def element_schema(fields: Iterable[str]) -> str:
    """Return the struct type that extracts ``fields`` from a JSON object. Non-object elements are read as null."""
    return f"struct<{', '.join(f'{name}: variant' for name in fields)}>"


def parse_arrays(responses: DataFrame, element_type: str = "variant") -> DataFrame:
    """Parse ``payload`` into ``items``, an array of ``element_type``, and add the payload's ``shape``.

    The shape is 'array' on success. Otherwise it is 'missing', 'not_array', 'beyond_limits' or 'bad_json',
    and ``items`` is null.
    """
    if responses.sparkSession.conf.get(ALLOW_REPEATED_JSON_KEYS) != "true":
        log.warning(
            "objects that repeat a key will count as bad JSON; call session.prepare_for_responses first"
        )
    # The parser ignores trailing content after the first value. To accept exactly one complete value, wrap
    # the payload in an array with its own hash and check that the hash is parsed as the second element.
    wrapped_df = add_column_without_inlining(
        responses,
        "_listed",
        "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))",
    )
    is_valid_json = "try_variant_get(_listed, '$[1]', 'bigint') <=> xxhash64(payload)"
    parsed_df = add_column_without_inlining(
        wrapped_df,
        "items",
        f"IF({is_valid_json}, try_variant_get(_listed, '$[0]', 'array<{element_type}>'), NULL)",
    )
    shape_expr = (
        "CASE WHEN items IS NOT NULL THEN 'array' WHEN payload IS NULL THEN 'missing'"
        f" WHEN {is_valid_json} THEN 'not_array' WHEN {_exceeds_parser_limits('payload')} THEN 'beyond_limits' ELSE 'bad_json' END"
    )
    return parsed_df.selectExpr("*", f"{shape_expr} AS shape").drop("_listed")


def add_payload_shape(responses: DataFrame) -> DataFrame:
    """Add only the ``shape`` of each payload. Elements are read as the cheapest type, since none is used."""
    return parse_arrays(responses, "boolean").drop("items")


def explode_elements(responses: DataFrame, element_type: str = "variant") -> DataFrame:
    """Explode each JSON array payload into one row per ``item``, with its 0-based index ``pos``."""
    exploded_df = parse_arrays(responses, element_type).selectExpr(
        "*", "posexplode(items) AS (pos, item)"
    )
    return exploded_df.drop("payload", "items", "shape")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with its cleaned ``rows``, the ``elements`` and ``kept`` counts, and a ``verdict``.

    Elements that are not objects or have no usable id are skipped, and missing amounts default to 0. Only
    responses with the verdict 'ok' are loaded. Otherwise the verdict is the first failed check, in this order:
    'missing', 'beyond_limits', 'bad_json', 'not_array', 'bad_amount', 'no_rows', 'repeated_id'.
    """
    field_exprs = [
        f"{js.as_label(f'e.{field}')} AS {column}"
        for field, column in LABEL_COLUMNS.items()
    ]
    field_exprs += [
        f"{js.as_amount(f'e.{field}')} AS {column}"
        for field, column in AMOUNT_COLUMNS.items()
    ]
    rows_expr = f"transform(filter(items, e -> {js.is_usable_id('e.id')}), e -> struct({', '.join(field_exprs)}))"
    cleaned_df = add_column_without_inlining(
        parse_arrays(responses, element_schema(CLEANED_FIELDS)), "rows", rows_expr
    )
    has_invalid_amount = " OR ".join(
        f"r.{column} IS NULL" for column in AMOUNT_COLUMNS.values()
    )
    verdict_expr = (
        f"CASE WHEN shape <> 'array' THEN shape WHEN exists(rows, r -> {has_invalid_amount}) THEN 'bad_amount'"
        " WHEN size(rows) = 0 THEN 'no_rows'"
        " WHEN size(array_distinct(rows.coin_id)) < size(rows) THEN 'repeated_id' ELSE 'ok' END"
    )
    count_exprs = [
        "bigint(array_size(items)) AS elements",
        "bigint(array_size(rows)) AS kept",
    ]
    return cleaned_df.selectExpr("*", f"{verdict_expr} AS verdict", *count_exprs).drop(
        "payload", "items", "shape"
    )


def extract_loadable_rows(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract silver rows from responses that passed validation, using the response date rather than the quote date."""
    exploded_df = validated_df.filter("verdict = 'ok'").selectExpr(
        "dt AS date", *passthrough_cols, "inline(rows)"
    )
    return exploded_df.select(*DAILY_ROW, *passthrough_cols)


def parse_typed_records(responses: DataFrame) -> DataFrame:
    """Return one row per object element, with all source fields in their declared types and ``roi`` flattened.

    No type coercion or defaults are applied: a value of the wrong JSON type becomes null in that column only.
    """
    columns = []
    for name, data_type in SOURCE_FIELDS.items():
        if name == "roi":
            roi_exprs = {
                field: f"try_variant_get(item.roi, '$.{field}', 'variant')"
                for field in ROI_FIELDS
            }
            columns += [
                f"{js.strict_cast(expr, ROI_FIELDS[field])} AS roi_{field}"
                for field, expr in roi_exprs.items()
            ]
        else:
            columns.append(f"{js.strict_cast(f'item.{name}', data_type)} AS {name}")
    objects_df = explode_elements(responses, element_schema(SOURCE_FIELDS)).filter(
        "item IS NOT NULL"
    )
    return objects_df.selectExpr("fetch_id", "pos", "dt", *columns)


def find_skipped_elements(responses: DataFrame) -> DataFrame:
    """Return the elements skipped during cleaning as JSON text, with reason 'not_object', 'empty_id' or 'nested_id'."""
    elements_df = explode_elements(responses).withColumn(
        "id", F.expr("try_variant_get(item, '$.id', 'variant')")
    )
    reason_expr = (
        f"CASE WHEN {js.type_tag('item')} <> 'OBJ' THEN 'not_object'"
        f" WHEN {js.type_tag('id')} IN ('ARR', 'OBJ') AND NOT {js.is_empty('id')} THEN 'nested_id'"
        " ELSE 'empty_id' END"
    )
    skipped_df = elements_df.filter(f"NOT {js.is_usable_id('id')}")
    return skipped_df.selectExpr(
        "fetch_id", "pos", "dt", f"{reason_expr} AS reason", "to_json(item) AS element"
    )
