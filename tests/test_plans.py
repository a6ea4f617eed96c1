"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from quotelake.catalog import QUERIES
from tests.support import get_executed_plan, settings

QUERIES_WITHOUT_SHUFFLE = ["validate_requests"]
QUERIES_WITH_JOINS = [
    "compact_records",
    "watchlist_market_page",
    "request_coverage",
    "fetch_retries",
    "load_row_counts",
    "silver_change_feed",
    "reconcile_silver_with_records",
    "symbol_collisions",
    "stitched_metrics",
]


@pytest.fixture
def plan_of(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda query_name: get_executed_plan(
            QUERIES[query_name](spark, sample_dir)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_large_table_joins_need_no_broadcast_or_cartesian_product(plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_price_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(price_usd,0.0\)",
        plan_of("trailing_returns"),
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_movers", r"WindowGroupLimit.*Partial"),
        ("market_cap_index", r"WindowGroupLimit.*Partial"),
        ("market_listing_page", "TakeOrderedAndProject"),
        ("approx_distinct_coins", "partial_hll_sketch_agg"),
    ],
)
def test_large_groups_are_reduced_map_side(plan_of, name, step):
    assert re.search(step, plan_of(name))
