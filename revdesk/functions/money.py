"""Money expressions. Money is DECIMAL(18,2); ratios and averages are DOUBLE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents_to_money(cents: str | Column) -> Column:
    """Integer cents to currency units as an exact decimal."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum that skips NULLs and gives 0 for an empty or all-NULL set."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def long_sum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")
