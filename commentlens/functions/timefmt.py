"""Time buckets and number formats, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_of(epoch_seconds: Column) -> Column:
    """UTC minute containing an epoch-seconds value: floor(t / 60) * 60 as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / 60) * 60)


def hour_of(epoch_seconds: Column) -> Column:
    return F.timestamp_seconds(F.floor(epoch_seconds / 3600) * 3600)


def utc_date_of(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds (with microseconds) of a timestamp."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def hour_of_timestamp(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)


def double_text(x: Column) -> Column:
    """A double as Java prints it: 1.777852835E9, 12345.5, 0.0."""
    return x.cast("string")
