"""Period sums of a dated ledger: total, report day, month and average day.

All four measures come out of one aggregate of conditional sums, so a ledger
is scanned once however many periods are asked for, and the partial aggregate
runs map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from revdesk.functions.dates import lit_date
from revdesk.functions.money import money_sum

# "month_of_year": every row whose month number equals the report month, in
# any year and including days after the report date (the desk's long-standing
# definition).  "month_to_date": the report month of the report year, through
# the report date.
MONTH_SCOPES = ("month_of_year", "month_to_date")


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def in_report_month(biz_date: Column, as_of: Column, month_scope: str) -> Column:
    """Whether a date falls in the report month of ``as_of`` (a date column)."""
    if month_scope == "month_of_year":
        return F.month(biz_date) == F.month(as_of)
    if month_scope == "month_to_date":
        return biz_date.between(F.trunc(as_of, "month"), as_of)
    raise ValueError(f"month_scope must be one of {MONTH_SCOPES}, not {month_scope!r}")


@dataclass
class period_measures:
    """Aggregate expressions of the period sums of ``amount`` for one report date."""

    amount: str | Column
    biz_date: str | Column
    as_of: _dt.date | Column
    month_scope: str = "month_of_year"

    def _as_of(self) -> Column:
        return self.as_of if isinstance(self.as_of, Column) else lit_date(self.as_of)

    def aggregates(self) -> list[Column]:
        amount, d, as_of = _c(self.amount), _c(self.biz_date), self._as_of()
        return [
            money_sum(amount).alias("total"),
            money_sum(F.when(d == as_of, amount)).alias("day_income"),
            money_sum(F.when(in_report_month(d, as_of, self.month_scope), amount)).alias("month_income"),
        ]

    def avg_day(self, month_income: str | Column = "month_income") -> Column:
        """Month income divided by the report date's day of month (not by days with data)."""
        return _c(month_income).cast("double") / F.dayofmonth(self._as_of()).cast("double")
