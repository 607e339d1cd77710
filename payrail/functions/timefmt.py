"""Timestamp text in RFC 3339, UTC, microseconds, as the event payloads carry it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RFC3339_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# RFC 3339 date-time: date 'T' time, optional fraction, then 'Z' or a numeric offset.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def rfc3339(ts: Column) -> Column:
    """UTC timestamp as RFC 3339 text with microseconds and 'Z' (session zone is UTC)."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), RFC3339_MICROS)


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text to a timestamp, null when the text is not RFC 3339."""
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))
