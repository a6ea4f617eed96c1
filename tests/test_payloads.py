"""Tests for validating and cleaning response payloads. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

from quotelake.functions.instants import parse_timestamp, utc_date
from quotelake.operators.payloads import (
    MAX_STRING,
    validate_responses,
    extract_loadable_rows,
    find_skipped_elements,
    parse_typed_records,
)
from quotelake.plans import queries, sql
from quotelake.sources.inputs import read_responses
from tests.support import (
    day,
    get_executed_plan,
    make_df,
    quotes,
    make_response,
    run_sql,
    values,
)


def make_responses_df(spark, payloads):
    return make_df(
        spark,
        "market_snapshots",
        [make_response(n, payload) for n, payload in enumerate(payloads)],
    )


def get_verdicts(spark, payloads):
    return [
        verdict
        for _, verdict in values(
            validate_responses(make_responses_df(spark, payloads)),
            "fetch_id",
            "verdict",
        )
    ]


def get_loadable_values(spark, payload, *columns):
    return values(
        extract_loadable_rows(validate_responses(make_responses_df(spark, [payload]))),
        *columns,
    )


def test_skips_invalid_elements_and_loads_valid_ones(spark):
    elements = [
        {"id": "a", "current_price": "12.5"},
        7,
        "text",
        None,
        [1],
        {"id": ""},
        {"symbol": "x"},
        {"id": 0},
    ]
    assert get_loadable_values(spark, elements, "coin_id", "price_usd") == [("a", 12.5)]


def test_accepts_max_length_string_and_rejects_longer(spark):
    payloads = [
        [{"id": "a", "image": "x" * length}] for length in (MAX_STRING, MAX_STRING + 1)
    ]
    assert get_verdicts(spark, payloads) == ["ok", "beyond_limits"]


def test_renames_fields_and_assigns_logical_date(spark):
    element = {
        "id": "a",
        "symbol": "sym",
        "current_price": 1,
        "market_cap": 2e3,
        "total_volume": 3.5,
        "price_change_percentage_24h": -4,
        "last_updated": "2020-01-01T00:00:00Z",
    }
    assert get_loadable_values(spark, [element]) == [
        ("a", "sym", None, day(0), 1.0, 2000.0, 3.5, -4.0)
    ]


def test_any_truthy_scalar_is_a_valid_id(spark):
    ids = [
        " ",
        "0",
        "false",
        17,
        17.0,
        -2.5,
        True,
        None,
        "",
        0,
        0.0,
        False,
        [],
        {},
        ["x"],
        {"slug": "x"},
    ]
    valid_ids = get_loadable_values(spark, [{"id": value} for value in ids], "coin_id")
    assert valid_ids == [
        (" ",),
        ("-2.5",),
        ("0",),
        ("17",),
        ("17.0",),
        ("false",),
        ("true",),
    ]


def test_missing_amounts_default_to_zero_and_numeric_amounts_are_cast(spark):
    elements = [
        *quotes(a=None, b="", c=False, d=0, e=[], f={}, g=True, h=" 3.5 ", i="-1e3"),
        {"id": "j"},
    ]
    assert dict(
        get_loadable_values(spark, elements, "coin_id", "price_usd")
    ) == dict.fromkeys("abcdefj", 0.0) | {
        "g": 1.0,
        "h": 3.5,
        "i": -1000.0,
    }


def test_invalid_amount_rejects_entire_response(spark):
    amounts = [
        "n/a",
        "1,204.5",
        " ",
        "1.0d",
        "0x10",
        "true",
        "[]",
        [None],
        [1],
        {"usd": 1},
    ]
    assert set(
        get_verdicts(spark, [quotes(good=1, bad=amount) for amount in amounts])
    ) == {"bad_amount"}


def test_first_failing_check_determines_verdict(spark):
    cases = [
        (None, "missing"),
        ({"id": "a"}, "not_array"),
        ("null", "not_array"),
        ('"[]"', "not_array"),
        ([], "no_rows"),
        ([{"id": "", "current_price": "n/a"}], "no_rows"),
        ([{"id": "17"}, {"id": 17}], "repeated_id"),
        ([{"id": "a"}, {"id": "a", "market_cap": "n/a"}], "bad_amount"),
        ([{"id": "a"}, {"id": "A"}, {"id": "a "}, {"current_price": "n/a"}], "ok"),
        ([{"id": "a", "ath": "n/a"}], "ok"),
    ]
    payloads, expected = zip(*cases)
    assert get_verdicts(spark, payloads) == list(expected)


def test_payload_must_be_exactly_one_json_value(spark):
    malformed = [
        "",
        " ",
        '[{"id": "a"',
        "[] []",
        "[]]",
        "[],1",
        "[]],[[",
        "[1,]",
        "[{'id': 'a'}]",
        "[NaN]",
        "<html>",
    ]
    assert set(get_verdicts(spark, malformed)) == {"bad_json"}


def test_duplicate_json_key_uses_last_value(spark):
    assert get_loadable_values(
        spark, '[{"id": "a", "current_price": 1, "current_price": 2}]', "price_usd"
    ) == [(2.0,)]


def test_large_response_is_not_truncated(spark):
    elements = [
        {"id": f"coin{n}", "name": "x" * 500, "current_price": n} for n in range(40_000)
    ]
    loadable_df = extract_loadable_rows(
        validate_responses(make_responses_df(spark, [elements]))
    )
    assert values(loadable_df.selectExpr("count(1)", "max(price_usd)")) == [
        (40_000, 39_999.0)
    ]


def test_cleaning_parses_once_and_does_not_shuffle(spark):
    plan = get_executed_plan(
        extract_loadable_rows(
            validate_responses(make_responses_df(spark, [quotes(a=1)]))
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_type_mismatch_nulls_only_the_affected_field(spark):
    element = {
        "id": 17,
        "name": "Café\n",
        "current_price": "1.5",
        "market_cap": 10**21,
        "market_cap_rank": 2.5,
        "total_volume": True,
        "roi": {"times": 2, "currency": 5},
        "ath_date": "2024-03-01",
        "last_updated": "2024-03-01T02:00:00.25+02:00",
    }
    [row] = (
        parse_typed_records(make_responses_df(spark, [[7, element]]))
        .toArrow()
        .to_pylist()
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "fetch_id": 0,
        "pos": 1,
        "dt": day(0),
        "name": "Café\n",
        "market_cap": 1e21,
        "roi_times": 2.0,
        "last_updated": datetime(2024, 3, 1, 0, 0, 0, 250_000, UTC),
    }


def test_skipped_elements_include_position_and_reason(spark):
    elements = [
        {"id": "a"},
        None,
        {"id": None, "name": None},
        {"id": ["x"]},
        {"id": {}},
        "text",
    ]
    assert values(
        find_skipped_elements(make_responses_df(spark, [elements])),
        "pos",
        "reason",
        "element",
    ) == [
        (1, "not_object", "null"),
        (2, "empty_id", '{"id":null,"name":null}'),
        (3, "nested_id", '{"id":["x"]}'),
        (4, "empty_id", '{"id":{}}'),
        (5, "not_object", '"text"'),
    ]


def test_quarantine_contains_all_skipped_elements(spark, data_dir):
    def parse_elements(table):
        return [
            (*metadata, json.loads(element)) for *metadata, element in values(table)
        ]

    quarantined = parse_elements(queries.quarantine_elements(spark, data_dir))
    assert quarantined == parse_elements(run_sql(data_dir, sql.SKIPPED_ELEMENTS))
    validated_df = validate_responses(read_responses(spark, data_dir))
    assert values(validated_df.selectExpr("sum(elements - kept)")) == [
        (len(quarantined),)
    ]


def test_parse_timestamp_requires_valid_time_with_utc_offset(spark):
    expected = datetime(2024, 3, 1, 0, 30, tzinfo=UTC)
    valid = [
        "2024-03-01T00:30:00Z",
        "2024-03-01T00:30Z",
        "2024-02-29T21:30:00,000-0300",
        "2024-03-01T02:30:00+02",
    ]
    invalid = [
        "2024-03-01T00:30:00",
        "2024-03-01",
        "2024-02-30T00:00:00Z",
        "2024-03-01T00:30:00Z\n",
        "now",
        "",
    ]
    input_df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed_df = input_df.selectExpr("text", f"{parse_timestamp('text')} AS at").filter(
        "at IS NOT NULL"
    )
    assert values(parsed_df.selectExpr("*", utc_date("at"))) == [
        (text, expected, day(0)) for text in sorted(valid)
    ]
