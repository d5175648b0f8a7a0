"""Curated statistics: the current version of each row, validation and monthly roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revdesk.functions.dates import month_start
from revdesk.functions.money import cents_to_money, long_sum, money_sum
from revdesk.operators.latest import latest_per_key

FOLLOWER_KEYS = ["account_id", "ref_date"]
FOLLOWER_COUNTS = ["cumulate_user", "new_user", "cancel_user"]
AD_KEYS = ["account_id", "ref_date", "pos_type"]
AD_MEASURES = ["view_count", "click_count", "income"]


def follower_daily_latest(follower_daily: DataFrame) -> DataFrame:
    """One row per account and day: the load with the latest ``fetched_at``."""
    out = latest_per_key(follower_daily, FOLLOWER_KEYS, "fetched_at", FOLLOWER_COUNTS)
    return out.select(*FOLLOWER_KEYS, *FOLLOWER_COUNTS, "fetched_at")


def ad_stats_latest(ad_stats: DataFrame) -> DataFrame:
    """One row per account, day and slot: the latest load; rows without a slot are left out."""
    out = latest_per_key(ad_stats.filter(F.col("pos_type").isNotNull()), AD_KEYS, "fetched_at", AD_MEASURES)
    return out.select(*AD_KEYS, *AD_MEASURES, "fetched_at")


def _quarantine(groups: DataFrame, reasons: list[tuple[str, object]]) -> DataFrame:
    """One row per group and applying reason, from (reason, predicate) pairs."""
    tagged = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in reasons]), lambda r: r.isNotNull()
    )
    return groups.withColumn("reason", F.explode(tagged))


def _known(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id").distinct().withColumn("_known", F.lit(True))


def follower_validation(follower_daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Quarantine of follower rows: incomplete, impossible, unknown, repeated or superseded.

    Identical rows form one group (``copies``); a group gets one row per reason.
    """
    cols = ["account_id", "ref_date", "fetched_at", *FOLLOWER_COUNTS]
    groups = follower_daily.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    newest = F.max("fetched_at").over(Window.partitionBy(*FOLLOWER_KEYS))
    groups = groups.withColumn("_newest", newest).join(_known(accounts), "account_id", "left")
    counts = [F.col(c) for c in FOLLOWER_COUNTS]
    reasons = [
        ("null_count", counts[0].isNull() | counts[1].isNull() | counts[2].isNull()),
        ("negative_count", (counts[0] < 0) | (counts[1] < 0) | (counts[2] < 0)),
        ("unknown_account", F.col("_known").isNull()),
        ("repeated", F.col("copies") > 1),
        ("superseded", F.col("_newest") > F.col("fetched_at")),
    ]
    out = _quarantine(groups, reasons)
    return out.select(*cols, "reason", "copies")


def ad_stats_validation(ad_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Quarantine of ad rows: no slot or measure, impossible, unknown, repeated or superseded."""
    cols = ["account_id", "ref_date", "pos_type", *AD_MEASURES, "fetched_at"]
    groups = ad_stats.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    newest = F.max("fetched_at").over(Window.partitionBy(*AD_KEYS))
    groups = groups.withColumn("_newest", newest).join(_known(accounts), "account_id", "left")
    m = [F.col(c) for c in AD_MEASURES]
    reasons = [
        ("null_slot", F.col("pos_type").isNull()),
        ("null_measure", m[0].isNull() | m[1].isNull() | m[2].isNull()),
        ("clicks_over_views", F.col("click_count") > F.col("view_count")),
        ("negative_measure", (m[0] < 0) | (m[1] < 0) | (m[2] < 0)),
        ("unknown_account", F.col("_known").isNull()),
        ("repeated", F.col("copies") > 1),
        ("superseded", F.col("pos_type").isNotNull() & (F.col("_newest") > F.col("fetched_at"))),
    ]
    out = _quarantine(groups, reasons)
    return out.select(*cols, "reason", "copies")


def follower_monthly(latest: DataFrame) -> DataFrame:
    """Monthly follower movement per account: new, cancelled, net and month-end followers."""
    end = F.max(F.struct(F.when(F.col("cumulate_user").isNotNull(), F.col("ref_date")).alias("d"), "cumulate_user"))
    agg = latest.groupBy("account_id", month_start("ref_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        long_sum("new_user").alias("new_users"),
        long_sum("cancel_user").alias("cancelled"),
        end.alias("_end"),
    )
    return agg.select(
        "account_id",
        "month",
        "days",
        "new_users",
        "cancelled",
        (F.col("new_users") - F.col("cancelled")).alias("net"),
        F.col("_end.cumulate_user").alias("end_followers"),
    )


def revenue_per_follower_monthly(ad_latest: DataFrame, follower_latest: DataFrame) -> DataFrame:
    """Ad income per thousand followers for every account and month."""
    keys = ["account_id", "month"]
    income = ad_latest.groupBy("account_id", month_start("ref_date").alias("month")).agg(
        money_sum(cents_to_money("income")).alias("ad_income")
    )
    followers = follower_latest.groupBy("account_id", month_start("ref_date").alias("month")).agg(
        F.avg("cumulate_user").alias("avg_followers")
    )
    both = income.join(followers, keys, "full")
    ad = F.coalesce("ad_income", F.lit(0)).cast("decimal(18,2)")
    per_k = F.when(
        F.col("avg_followers") != 0, F.lit(1000.0) * ad.cast("double") / F.col("avg_followers")
    )
    return both.select(*keys, ad.alias("ad_income"), "avg_followers", per_k.alias("income_per_thousand"))
