"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3_600) * 3_600)


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def now_millis() -> Column:
    """Processing time in epoch milliseconds: one value per query run or micro-batch."""
    return F.unix_millis(F.current_timestamp())
