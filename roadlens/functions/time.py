"""Calendar parts of timestamps in UTC, whatever the session time zone.

Spark renders ``TIMESTAMP`` values in the session time zone, so ``year(ts)``
changes with ``spark.sql.session.timeZone``.  These helpers work from the
microseconds since the epoch instead, which are the same everywhere, and
stay built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_year(ts: str | Column) -> Column:
    """The UTC calendar year."""
    return F.year(utc_date(ts))


def month_start(date: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date), "month")


def iso_weekday(date: str | Column) -> Column:
    """Day of week of a date, 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(_col(date)) + 1).cast("int")
