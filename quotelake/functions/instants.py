"""Timestamp parsing and UTC date arithmetic, independent of the session time zone.

The helpers take and return SQL expression strings, so they also work inside SQL lambda expressions.
"""

from datetime import UTC, date, datetime

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 timestamp. The UTC offset is required because the time is ambiguous without it.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 string as a timestamp, returning null if it is invalid or has no UTC offset."""
    with_seconds = f"IF(substr({text}, 17, 1) = ':', {text}, overlay({text} PLACING ':00' FROM 17 FOR 0))"
    return f"IF({text} RLIKE r'{ISO_TIMESTAMP_PATTERN}', try_cast(replace({with_seconds}, ',', '.') AS timestamp), NULL)"


def floor_timestamp(timestamp: str, interval_micros: int) -> str:
    """Round ``timestamp`` down to a multiple of ``interval_micros`` since the Unix epoch (midnight UTC)."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int(unix_micros({floor_timestamp(timestamp, MICROS_PER_DAY)}) DIV {MICROS_PER_DAY}))"


def date_literal(day: date | None) -> str:
    """Build a SQL date literal. PySpark's own literal fails on years before 1000, which feeds use as placeholders."""
    return f"DATE '{day}'" if day else "date(NULL)"


def now() -> datetime:
    """Return the current UTC time. Each job calls this once so that all rows it writes share the same timestamp."""
    return datetime.now(UTC)
