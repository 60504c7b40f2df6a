"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso8601_to_epoch_seconds(text: Column) -> Column:
    """Whole UTC epoch seconds of an ISO-8601 timestamp; NULL when unparseable.

    Accepts 'Z', '+00:00' style offsets, and no zone at all (read as UTC), with
    or without fractional seconds.  Fractions are truncated toward the past.
    """
    t = F.trim(text)
    has_zone = t.rlike(r"(?i)(z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    ts = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"), with_zone.try_cast("timestamp"))
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts.cast("timestamp"))


def micros_to_timestamp(micros: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(micros)
