"""Compact the intraday feed of typed records and export it as raw documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, to_date, to_json

from quotelake.functions.instants import ISO_MICROS_FORMAT
from quotelake.functions.values import has_text, is_positive
from quotelake.operators.merge import latest_per_key
from quotelake.operators.ranges import add_chunk_index
from quotelake.operators.series import add_metrics
from quotelake.plans.lake import RECORD_PAGES, Lake
from quotelake.schemas import (
    AMOUNT_COLUMNS,
    DAILY_KEY,
    DAILY_ROW,
    RECORD_ORDER,
    ROI_FIELDS,
    SOURCE_FIELDS,
)
from quotelake.sources.table import collect_distinct_dates

# Pages are built and written in chunks of this size to spread high-volume dates across tasks and files.
PAGES_PER_RUN = 256


def filter_identified_records(df: DataFrame) -> DataFrame:
    """Return records with a non-empty ``id``, renamed to ``coin_id``."""
    return df.filter(has_text("id")).withColumnRenamed("id", "coin_id")


def filter_priced_records(df: DataFrame) -> DataFrame:
    """Return records with a coin id and a valid price."""
    return filter_identified_records(df).filter(is_positive("current_price"))


def filter_timestamped_quotes(df: DataFrame) -> DataFrame:
    """Return priced records that also have a source quote timestamp."""
    return filter_priced_records(df).filter("last_updated IS NOT NULL")


def _to_daily_rows(df: DataFrame) -> DataFrame:
    amount_exprs = [
        f"nvl({field}, 0D) AS {column}" for field, column in AMOUNT_COLUMNS.items()
    ]
    return filter_identified_records(df).selectExpr(
        "coin_id", "symbol", "name", "dt AS date", *amount_exprs, *RECORD_ORDER
    )


def compact(df: DataFrame) -> DataFrame:
    """Return the latest record per coin and logical date as a silver row, with a count of its ``versions``.

    Versions are counted separately using only the ids; a combined aggregation would shuffle every full record.
    """
    daily_df = _to_daily_rows(df)
    versions_df = daily_df.groupBy(*DAILY_KEY).agg(
        count_distinct("record_id").alias("versions")
    )
    return (
        latest_per_key(daily_df, DAILY_KEY, RECORD_ORDER)
        .join(versions_df, list(DAILY_KEY))
        .select(*DAILY_ROW, "versions")
    )


def get_closing_prices(df: DataFrame) -> DataFrame:
    """Return the latest record's price for each coin and logical date, or 0 if that price is null."""
    prices_df = _to_daily_rows(df).select(*DAILY_KEY, "price_usd", *RECORD_ORDER)
    return latest_per_key(prices_df, DAILY_KEY, RECORD_ORDER).drop(*RECORD_ORDER)


def compute_event_metrics(events_df: DataFrame) -> DataFrame:
    """Compute the gold metrics over each user's latest event value per day."""
    valid_df = events_df.filter("user_id IS NOT NULL AND ts IS NOT NULL").withColumn(
        "date", to_date("ts")
    )
    latest_df = latest_per_key(
        valid_df, ("user_id", "date"), ("ts", "event_id", "value")
    )
    return add_metrics(
        latest_df.select("user_id", "date", "value"), keys=["user_id"], value="value"
    )


def _json_safe(expr: str, dtype: str) -> str:
    """Build SQL that replaces NaN and infinity with null, since JSON cannot represent them."""
    return (
        f"IF(abs({expr}) < double('inf'), {expr}, NULL)" if dtype == "double" else expr
    )


def paginate_records(df: DataFrame, page_size: int = 200) -> DataFrame:
    """Paginate each date's distinct records, in ``record_id`` order, into JSON arrays in the source response format.

    Null fields are included, and all other values round-trip exactly. Chunk boundaries are computed from the ids
    alone, so each record is shuffled once; deduplication and page numbering happen within each chunk.
    """
    field_exprs = {
        name: _json_safe(name, dtype) for name, dtype in SOURCE_FIELDS.items()
    }
    roi_sql = ", ".join(
        f"{_json_safe(f'roi.{name}', dtype)} AS {name}"
        for name, dtype in ROI_FIELDS.items()
    )
    field_exprs["roi"] = f"IF(roi IS NULL, NULL, struct({roi_sql}))"
    record_expr = f"struct({', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())}) AS record"
    chunked_df = add_chunk_index(
        df.selectExpr("dt", "record_id", record_expr),
        "run",
        "dt",
        "record_id",
        PAGES_PER_RUN * page_size,
    )

    window = "OVER (PARTITION BY dt, run ORDER BY record_id)"
    rank_exprs = (
        f"dense_rank() {window} AS nth",
        f"row_number() {window} = rank() {window} AS first_copy",
    )
    deduped_df = chunked_df.selectExpr("*", *rank_exprs).filter("first_copy")
    sorted_records = F.expr(
        "sort_array(collect_list(struct(record_id, record))).record"
    )
    json_options = {
        "ignoreNullFields": "false",
        "timestampFormat": ISO_MICROS_FORMAT,
        "timeZone": "UTC",
    }
    paged_df = deduped_df.selectExpr(
        "*", f"int(run * {PAGES_PER_RUN} + (nth - 1) DIV {page_size} + 1) AS page"
    )
    pages_df = paged_df.groupBy("dt", "run", "page").agg(
        F.expr("count(1) AS records"),
        F.expr("min(record_id) AS first_record_id"),
        F.expr("max(record_id) AS last_record_id"),
        to_json(sorted_records, json_options).alias("payload"),
    )
    return pages_df.drop("run")


def export_records(lake: Lake, df: DataFrame, page_size: int = 200) -> None:
    """Write the records in ``df`` as pages, overwriting the partitions for their dates."""
    lake.table(RECORD_PAGES).replace_dates(
        paginate_records(df, page_size), collect_distinct_dates(df, "dt"), grouped=True
    )
