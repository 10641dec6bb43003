"""Time-zone independent time arithmetic on ``timestamp_ntz`` columns.

All lake times are UTC wall-clock values stored without a zone.  Every
helper here stays in ``timestamp_ntz``, day-time intervals and date parts,
never converting through the session time zone, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ntz_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or ISO text."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def interval_seconds(iv: str | Column) -> Column:
    """Length of a day-time interval in seconds, with fractions, as double."""
    iv = _c(iv)
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), iv).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), iv).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with fractions (NULL if either is NULL)."""
    return interval_seconds(_c(end) - _c(start))


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds since midnight of an NTZ timestamp, with fractions."""
    ts = _c(ts)
    return (
        F.hour(ts).cast("double") * 3600.0
        + F.minute(ts).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), ts).cast("double")
    )


def from_epoch_millis(ms: str | Column) -> Column:
    """NTZ timestamp from epoch milliseconds read as UTC."""
    return F.timestamp_add("MILLISECOND", _c(ms), ntz_literal(EPOCH))


def add_hours(ts: str | Column, hours: str | Column | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else _c(hours)
    return F.timestamp_add("HOUR", h, _c(ts))
