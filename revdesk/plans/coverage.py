"""How complete and how active the daily statistics are: missing days and rolling account counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revdesk import labels as L
from revdesk.functions.dates import lit_date
from revdesk.functions.money import cents_to_money, money_sum
from revdesk.operators.latest import latest_per_key
from revdesk.plans.curated import AD_KEYS, AD_MEASURES

#: Binary logarithm of the places of a stored summary: a standard error of 0.8 % at 16 KB a date.
SUMMARY_SIZE = 14


def statistics_gaps(follower_daily: DataFrame, ad_stats: DataFrame) -> DataFrame:
    """Runs of dates without follower statistics within each account's span, with the ad income of the two reported slots.

    Both tables are first reduced to one row per account and date.  An
    account's dates are then cut into segments, each opened by a date with
    follower statistics; a gap lies between that date and the next segment's.
    An account has one row per calendar date at most, which bounds the windows.
    """
    income = F.when(F.col("pos_type").isin(L.SLOT_BOTTOM, L.SLOT_IN_ARTICLE), cents_to_money("income"))
    days = (
        latest_per_key(ad_stats, AD_KEYS, "fetched_at", AD_MEASURES)
        .select("account_id", "ref_date", income.alias("income"), F.lit(0).alias("known"))
        .unionByName(follower_daily.select("account_id", "ref_date", F.lit(None).cast("decimal(18,2)").alias("income"), F.lit(1).alias("known")))
        .groupBy("account_id", "ref_date")
        .agg(F.sum("income").alias("income"), F.max("known").alias("known"))
    )
    by_date = Window.partitionBy("account_id").orderBy("ref_date")
    segments = (
        days.withColumn("segment", F.sum("known").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("account_id", "segment")
        .agg(
            F.min("ref_date").alias("first"),
            F.max("ref_date").alias("last"),
            money_sum(F.when(F.col("known") == 0, F.col("income"))).alias("lost_income"),
        )
    )
    following = F.lead("first").over(Window.partitionBy("account_id").orderBy("segment"))
    # Only the segment before the first follower date, number 0, isn't opened by one.
    start = F.when(F.col("segment") == 0, F.col("first")).otherwise(F.date_add("first", 1))
    gaps = segments.select("account_id", start.alias("gap_start"), F.coalesce(F.date_sub(following, 1), "last").alias("gap_end"), "lost_income")
    days = F.datediff("gap_end", "gap_start") + 1
    return gaps.withColumn("days", days).where("days > 0").select("account_id", "gap_start", "gap_end", "days", "lost_income")


def daily_activity(ad_stats: DataFrame) -> DataFrame:
    """One summary per date of the accounts with ad income: a sketch that can be merged with other dates'."""
    active = ad_stats.where("income > 0")
    return active.groupBy(F.col("ref_date").alias("biz_date")).agg(F.hll_sketch_agg("account_id", F.lit(SUMMARY_SIZE)).alias("summary"))


def active_accounts_rolling(
    activity: DataFrame, first: _dt.date, last: _dt.date, windows: tuple[int, ...] = (7, 28, 90)
) -> DataFrame:
    """Estimated distinct active accounts in the ``windows`` days ending with each date, from stored summaries alone.

    There is one summary per date, so the windows over all dates stay small
    whatever the number of accounts.
    """
    dates = activity.sparkSession.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(last))).alias("biz_date"))
    wanted = activity.where(F.col("biz_date").between(lit_date(first - _dt.timedelta(days=max(windows) - 1)), lit_date(last)))
    days = wanted.join(dates.withColumn("asked", F.lit(True)), "biz_date", "full").withColumn("day", F.datediff("biz_date", lit_date(first)))

    def active(length: int):
        union = F.hll_union_agg("summary").over(Window.orderBy("day").rangeBetween(1 - length, 0))
        return F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double").alias(f"active_{length}")

    return days.select("biz_date", "asked", *[active(n) for n in windows]).where("asked").drop("asked")
