"""Commercial deal income attributed after each roster account's first upgrade."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revdesk.functions.dates import lit_date, month_start
from revdesk.functions.money import MONEY, money_sum
from revdesk.operators.periods import period_measures

ELIGIBLE_COLUMNS = ["nick_name", "alias", "biz_date", "amount"]


def _dated_register(register: DataFrame) -> DataFrame:
    return register.filter(F.col("milestone_date").isNotNull()).select("alias", "milestone_date")


def post_milestone_income(ledger: DataFrame, register: DataFrame, as_of: _dt.date, sort: bool = True) -> DataFrame:
    """Deals dated from the alias's upgrade date through ``as_of``, both inclusive.

    An equi-join on alias with a range condition on the date; deals without a
    date never qualify, repeated deals all stay.  With ``sort`` the rows come
    back ordered by alias, then date.
    """
    deals = ledger.filter(F.col("biz_date").isNotNull() & (F.col("biz_date") <= lit_date(as_of)))
    joined = deals.join(_dated_register(register), "alias").filter(
        F.col("biz_date") >= F.col("milestone_date")
    )
    out = joined.select(*ELIGIBLE_COLUMNS)
    return out.orderBy(F.col("alias").asc_nulls_last(), F.col("biz_date").asc_nulls_last()) if sort else out


def excluded_deals(ledger: DataFrame, register: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every deal the attribution leaves out, with the first reason that holds.

    Deals without an alias can't match and go around the join, where they
    would all meet in one task.
    """
    reg = register.select("alias", "milestone_date", F.lit(True).alias("_registered"))
    unnamed = ledger.filter(F.col("alias").isNull()).withColumns(
        {"milestone_date": F.lit(None).cast("date"), "_registered": F.lit(None).cast("boolean")}
    )
    j = ledger.filter(F.col("alias").isNotNull()).join(reg, "alias", "left").unionByName(unnamed)
    reason = (
        F.when(F.col("_registered").isNull() | F.col("milestone_date").isNull(), "no_milestone")
        .when(F.col("biz_date").isNull(), "undated")
        .when(F.col("biz_date") < F.col("milestone_date"), "before_milestone")
        .when(F.col("biz_date") > lit_date(as_of), "after_as_of")
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "file_name", "row_index", "alias", "biz_date", "date_text", "amount", "milestone_date", "reason"
    )


def commercial_income_monthly(eligible: DataFrame) -> DataFrame:
    """Post-upgrade commercial income per alias and calendar month."""
    return eligible.groupBy("alias", month_start("biz_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deal_count"), money_sum("amount").alias("amount")
    )


def top_commercial_accounts(eligible: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` aliases with the most post-upgrade commercial income; ties by alias."""
    order = [F.col("total_amount").desc(), F.col("alias").asc()]
    top = eligible.groupBy("alias").agg(money_sum("amount").alias("total_amount")).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "alias", "total_amount"
    )


def commercial_period_summary(eligible: DataFrame, as_of: _dt.date) -> DataFrame:
    """Total, report-day, month and average-day sums of the post-upgrade income."""
    m = period_measures("amount", "biz_date", as_of)
    return eligible.agg(*m.aggregates()).select(
        lit_date(as_of).alias("as_of"), "total", "day_income", "month_income", m.avg_day().alias("avg_day")
    )


def period_summary_lenient(ledger: DataFrame, as_of: _dt.date) -> DataFrame:
    """Period sums over all deals; undated deals count in the total only."""
    m = period_measures("amount", "biz_date", as_of)
    return ledger.agg(*m.aggregates()).select("total", "month_income", m.avg_day().alias("avg_day"), "day_income")


def milestone_cohort_income(register: DataFrame, eligible: DataFrame) -> DataFrame:
    """Post-upgrade income grouped by the month in which accounts upgraded."""
    reg = _dated_register(register).withColumn("milestone_month", month_start("milestone_date"))
    per_alias = eligible.groupBy("alias").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("amount")
    )
    j = reg.join(per_alias, "alias", "left")
    out = j.groupBy("milestone_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"),
        money_sum("amount").alias("amount"),
    )
    return out.withColumn(
        "amount_per_account", F.col("amount").cast("double") / F.col("accounts").cast("double")
    )
