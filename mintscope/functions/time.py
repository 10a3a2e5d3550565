"""Time literals and buckets. The session time zone is UTC (see
``mintscope.session.use_utc``), so day and minute buckets are UTC ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A naive or aware datetime, a date or ISO text, as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp constant. Built from UTC text so that it does not depend on
    the Python process's local zone; the optimizer folds it, and comparisons
    against it reach the parquet scan as pushed filters."""
    text = as_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    return F.lit(text).cast("timestamp")


def midnight_before(as_of: dt.datetime | dt.date | str, days: int) -> dt.datetime:
    """Midnight UTC of the day ``days`` days before ``as_of``."""
    t = as_utc(as_of)
    return dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc) - dt.timedelta(days=days)


def year_before(as_of: dt.datetime | dt.date | str) -> dt.datetime:
    """The same instant one calendar year earlier (29 February becomes the 28th)."""
    t = as_utc(as_of)
    try:
        return t.replace(year=t.year - 1)
    except ValueError:
        return t.replace(year=t.year - 1, day=28)


def day_of(col: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(col)
