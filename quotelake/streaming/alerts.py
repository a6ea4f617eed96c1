"""Alerts on large price moves.

In-order records only append alerts. Every record is also stored as a tick to distinguish duplicate deliveries from
late-arriving records. A late record affects all later ones, so its coin is replayed from the last alert before that
record and subsequent alerts are replaced. The final alerts are therefore independent of file arrival order.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.instants import date_literal, utc_date
from quotelake.functions.values import percent_change
from quotelake.operators.anchors import add_anchors
from quotelake.operators.merge import latest_per_key
from quotelake.operators.skew import join_lookup
from quotelake.plans.lake import Lake
from quotelake.plans.records import filter_priced_records
from quotelake.schemas import RECORD_ORDER
from quotelake.session import cached
from quotelake.sources.table import collect_distinct_dates
from quotelake.streaming.runner import start_stream
from quotelake.streaming.tables import ALERTS, ALERT_ANCHORS, WATCHED_TICKS

POSITION = f"struct({', '.join(RECORD_ORDER)})"


def _add_replay_ticks(lake: Lake, new_ticks: DataFrame) -> DataFrame:
    """Return ``new_ticks`` plus, for each coin with late ticks, the stored ticks since the preceding alert."""
    earliest_late = (
        new_ticks.filter("late")
        .groupBy("coin_id")
        .agg(expr(f"min({POSITION}) AS since"))
    )
    alerts = (
        lake.table(ALERTS)
        .read()
        .select("coin_id", "current_price", "date", *RECORD_ORDER)
    )
    prior_alerts = join_lookup(alerts, earliest_late, ["coin_id"]).filter(
        f"{POSITION} < since"
    )
    replay_starts = latest_per_key(
        prior_alerts.drop("since"), ["coin_id"], RECORD_ORDER
    )
    replay_starts = earliest_late.join(
        replay_starts.selectExpr("*", f"{POSITION} AS restart").drop(*RECORD_ORDER),
        "coin_id",
        "left",
    )
    (start_date,) = replay_starts.selectExpr(
        f"min(nvl(date, {date_literal(date.min)}))"
    ).first()
    stored_ticks = (
        lake.table(WATCHED_TICKS).read().filter(f"date >= {date_literal(start_date)}")
    )
    ticks = join_lookup(
        new_ticks.unionByName(stored_ticks, True),
        replay_starts.drop("date"),
        ["coin_id"],
        "left",
    )
    pending_ticks = ticks.filter(
        f"IF(since IS NULL, late IS NOT NULL, restart IS NULL OR {POSITION} > restart)"
    )
    return pending_ticks.selectExpr(
        *WATCHED_TICKS.columns, "IF(since IS NULL, anchor, current_price) AS anchor"
    )


def _raise_alerts(lake: Lake, batch: DataFrame, threshold: float) -> None:
    tick_table = lake.table(WATCHED_TICKS)
    anchor_table = lake.table(ALERT_ANCHORS)
    alert_table = lake.table(ALERTS)
    dates = collect_distinct_dates(batch)
    anchors = anchor_table.read().selectExpr("coin_id", "anchor", f"{POSITION} AS seen")
    new_ticks = join_lookup(
        batch.distinct().join(tick_table.read(dates), "record_id", "left_anti"),
        anchors,
        ["coin_id"],
        "left",
    )

    with cached(
        new_ticks.selectExpr("*", f"nvl({POSITION} <= seen, false) AS late").drop(
            "seen"
        )
    ) as new_ticks:
        in_order = new_ticks.filter("late").isEmpty()
        pending_ticks = new_ticks if in_order else _add_replay_ticks(lake, new_ticks)
        with cached(
            add_anchors(pending_ticks, RECORD_ORDER, threshold)
        ) as anchored_ticks:
            alerts = anchored_ticks.filter("moved").selectExpr(
                "*", "price AS current_price", "anchor AS anchor_price"
            )
            alerts = alerts.withColumn("move_pct", percent_change("price", "anchor"))
            if in_order:
                alert_table.insert_new(alerts, dates)
            else:
                alert_table.replace_keys(
                    anchored_ticks.select("record_id", "date"), alerts
                )
            updated_anchors = anchored_ticks.selectExpr(
                "coin_id", "IF(moved, price, anchor) AS anchor", *RECORD_ORDER
            )
            anchor_table.upsert(
                latest_per_key(updated_anchors, ALERT_ANCHORS.keys, RECORD_ORDER)
            )
        # Write ticks last, so a batch retried after a failure still treats them as new and at worst replays them.
        tick_table.insert_new(new_ticks, dates)


def watch_prices(
    lake: Lake, records: DataFrame, every: str | None = None, threshold: float = 0.1
) -> StreamingQuery:
    """Append an alert when a coin's price moves by at least ``threshold`` from its last alert or initial price."""
    ticks = filter_priced_records(records).selectExpr(
        "coin_id",
        *RECORD_ORDER,
        "current_price AS price",
        f"{utc_date('received_at')} AS date",
    )
    raise_alerts = partial(_raise_alerts, threshold=threshold)
    return start_stream(
        lake, "alerts", ticks, raise_alerts, every, appends_to=[ALERTS, WATCHED_TICKS]
    )
