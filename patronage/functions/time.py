"""Time helpers on zone-less timestamps (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def to_datetime(value) -> dt.datetime:
    """Parse a date or timestamp given as text, ``date`` or ``datetime``; a bare date is midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, floored (06-29 10:00 to 06-30 00:00 is 0).

    Counts elapsed time rather than calendar midnights, and floors negative spans downwards.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def quarter_label(ts: Column) -> Column:
    """Calendar quarter as text ``yyyyQn``."""
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))
