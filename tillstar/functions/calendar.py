"""Calendar expressions: integer date and month keys, month lengths, weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(value: str | dt.date | dt.datetime | None) -> dt.date | None:
    """Accept ``yyyy-mm-dd``, ``yyyymmdd`` or a date; return a date."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """yyyymmdd as an integer, computed arithmetically (no string round trip)."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(col: Column | str) -> Column:
    """yyyymm as an integer."""
    d = _c(col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def days_in_month(col: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_c(col)))


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _c(col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
