"""Parsing and bucketing of event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layout of receivedAt: date, 'T', time, a dot, 1 to 6 fraction
# digits (a true fraction: .5 is 500 ms) and a literal 'Z' for UTC.
RECEIVED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\z"


def parse_received_at(text: Column) -> Column:
    """UTC timestamp of a receivedAt text, or null when it is not in the layout."""
    return F.when(text.rlike(RECEIVED_AT_PATTERN), text.try_cast("timestamp"))


_DAY_MICROS = 86_400 * 1_000_000
_HOUR_MICROS = 3_600 * 1_000_000


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS))
