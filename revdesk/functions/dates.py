"""Report-calendar expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | _dt.date | None) -> _dt.date:
    """Report date from ``'YYYY-MM-DD'`` or a date; ``None`` means the day before today."""
    if value is None:
        return _dt.date.today() - _dt.timedelta(days=1)
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_start(d: str | Column) -> Column:
    """First day of the date's calendar month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def lit_date(d: _dt.date) -> Column:
    return F.lit(d).cast("date")
