"""UTC calendar helpers that do not depend on the session time zone.

Timestamps in the tables are instants; their calendar day and month are
taken in UTC from the instant itself, so results are the same whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_midnight(day: dt.date) -> Column:
    """The instant of midnight UTC at the start of ``day``, as a timestamp literal."""
    epoch = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()
    return F.timestamp_seconds(F.lit(int(epoch)))
