"""Revenue and deals tied to accounts: facts of all channels, cohort payback, deal prices and the effect of upgrades."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revdesk import labels as L
from revdesk.functions import cells as C
from revdesk.functions.dates import lit_date
from revdesk.functions.money import MONEY, cents_to_money, long_sum, money_sum
from revdesk.plans.roster import account_keys, roster_rows, upgrade_notices

FACT_COLUMNS = ["channel", "file_name", "row_index", "account_id", "matched_by", "nick_name", "biz_date", "amount"]

#: Days compared on either side of an upgrade.
UPGRADE_WINDOW = 28


def _name_key(name: str) -> Column:
    """Display name without white space or case; NULL when nothing is left."""
    key = F.lower(F.regexp_replace(name, r"(?U)\s", ""))
    return F.when(key != "", key)


def _owners(accounts: DataFrame, key: Column, name: str) -> DataFrame:
    """Per key: how many accounts have it, and one of them."""
    keyed = accounts.select(key.alias(name), "account_id").filter(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_owners"), F.min("account_id").alias(f"{name}_account"))


def revenue_facts(novel: DataFrame, dispatch: DataFrame, commercial: DataFrame, ads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every revenue row of the four channels with the account it belongs to and how that was found.

    Ads rows name their account.  The others are matched by alias and, where no
    account has the alias, by display name; a key that several accounts share
    decides nothing.  A row without a key gets one of its own with a leading
    space, which no account's key has, so such rows don't meet in one task.
    """

    def keyed(ledger: DataFrame, channel: str, alias: Column) -> DataFrame:
        own = F.concat(F.lit(" "), F.xxhash64("file_name", "row_index").cast("string"))
        return ledger.select(
            F.lit(channel).alias("channel"), "file_name", "row_index", "nick_name", "biz_date", "amount",
            F.coalesce(alias, own).alias("by_alias"), F.coalesce(_name_key("nick_name"), own).alias("by_name"),
        )

    sheets = (
        keyed(novel, "novel", F.col("alias"))
        .unionByName(keyed(dispatch, "dispatch", F.lit(None).cast("string")))
        .unionByName(keyed(commercial, "commercial", F.col("alias")))
    )
    found = sheets.join(_owners(accounts, C.alias_key("alias"), "by_alias"), "by_alias", "left").join(
        _owners(accounts, _name_key("nick_name"), "by_name"), "by_name", "left"
    )
    owners = F.coalesce("by_alias_owners", "by_name_owners")
    matched_by = (
        F.when(owners.isNull(), "none").when(owners > 1, "ambiguous").when(F.col("by_alias_owners") == 1, "alias").otherwise("name")
    )
    account = F.when(owners == 1, F.coalesce("by_alias_account", "by_name_account"))
    matched = found.withColumns({"matched_by": matched_by, "account_id": account})
    from_ads = ads.select(
        F.lit("ads").alias("channel"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("row_index"),
        "account_id",
        F.when(F.col("account_id").isNull(), "none").otherwise("id").alias("matched_by"),
        "nick_name",
        "biz_date",
        F.col("total_income").alias("amount"),
    )
    return matched.select(*FACT_COLUMNS).unionByName(from_ads)


def cohort_listings(roster_sheets: DataFrame) -> DataFrame:
    """(label, alias) of every roster row that has a cohort label; repeats and rows without an alias included."""
    return roster_rows(roster_sheets).filter(F.col("label").isNotNull()).select("label", "alias")


def _cohort_costs(costs: DataFrame) -> DataFrame:
    """What was spent on each cohort label."""
    return costs.filter(F.col("label").isNotNull()).groupBy("label").agg(F.sum("cost").cast(MONEY).alias("cost"))


def account_payback_by_cohort(listings: DataFrame, novel: DataFrame, ads: DataFrame, accounts: DataFrame, costs: DataFrame) -> DataFrame:
    """Income of each cohort's accounts against what was spent on them.

    An alias counts for every label it is listed under.  Both ledgers are
    summed per alias before they meet the labels, so an alias with many rows
    is never repeated row by row.
    """
    members = listings.filter(F.col("alias").isNotNull()).distinct()
    per_account = ads.groupBy("account_id").agg(F.sum("total_income").alias("ads"))
    none = F.lit(None).cast(MONEY)
    income = (
        novel.filter(F.col("alias").isNotNull())
        .groupBy("alias")
        .agg(F.sum("amount").alias("novel"))
        .withColumn("ads", none)
        .unionByName(per_account.join(account_keys(accounts), "account_id").select("alias", none.alias("novel"), "ads"))
        .groupBy("alias")
        .agg(F.sum("novel").alias("novel"), F.sum("ads").alias("ads"))
    )
    earned = (
        members.join(income, "alias", "left")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("aliases"), F.sum("novel").alias("novel"), F.sum("ads").alias("ads"))
    )
    labels = listings.select("label").distinct()
    rows = labels.join(earned, "label", "left").join(_cohort_costs(costs), "label", "full")
    rows = rows.select(
        "label",
        F.coalesce("aliases", F.lit(0)).cast("bigint").alias("aliases"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("novel", "ads")],
        "cost",
    ).withColumn("total", (F.col("novel") + F.col("ads")).cast(MONEY))
    payback = F.when(F.col("cost") != 0, F.col("total").cast("double") / F.col("cost").cast("double"))
    return rows.select("label", "aliases", "novel", "ads", "total", "cost", payback.alias("payback"))


def cohort_payback_times(
    listings: DataFrame, novel: DataFrame, ads: DataFrame, accounts: DataFrame, costs: DataFrame, last: _dt.date
) -> DataFrame:
    """How many days the accounts of each cohort take to earn back their share of its cost.

    Accounts that haven't done so by ``last`` count as still at risk for as
    long as they were observed, which is what keeps ``open_share`` (the
    estimated share not yet paid back after so many days) fair to young
    accounts.  Income is summed per alias and date first; an alias then has one
    row per calendar date at most, which bounds its running total.
    """
    members = listings.filter(F.col("alias").isNotNull()).distinct()
    shares = members.groupBy("label").agg(F.count(F.lit(1)).alias("aliases")).join(_cohort_costs(costs).filter("cost > 0"), "label")
    ads_rows = ads.join(account_keys(accounts).select("account_id", "alias"), "account_id").select("alias", "biz_date", F.col("total_income").alias("amount"))
    income = novel.select("alias", "biz_date", "amount").unionByName(ads_rows)
    income = income.filter(F.col("alias").isNotNull() & F.col("amount").isNotNull() & (F.col("biz_date") <= lit_date(last)))
    income = income.groupBy("alias", "biz_date").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("alias").orderBy("biz_date").rowsBetween(Window.unboundedPreceding, 0)
    income = income.select("alias", "biz_date", F.sum("amount").over(so_far).alias("earned"))

    # The share isn't rounded: earned >= cost / aliases.
    covered = F.col("earned") * F.col("aliases") >= F.col("cost")
    times = (
        members.join(F.broadcast(shares), "label")
        .join(income, "alias")
        .groupBy("label", "alias")
        .agg(F.min("biz_date").alias("start"), F.min(F.when(covered, F.col("biz_date"))).alias("end"))
        .select("label", F.datediff(F.coalesce("end", lit_date(last)), "start").alias("days"), F.col("end").isNotNull().alias("paid"))
        .groupBy("label", "days")
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if("paid").alias("paid_back"))
    )
    by_days = Window.partitionBy("label").orderBy("days")
    risk = F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    times = times.withColumn("at_risk", risk).filter("paid_back > 0")
    open_share = F.product(1 - F.col("paid_back") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return times.select("label", "days", "at_risk", "paid_back", open_share.alias("open_share"))


def deal_price_per_follower(deals: DataFrame, accounts: DataFrame, latest_followers: DataFrame) -> DataFrame:
    """Each deal's price per thousand followers that its account had when it was published.

    ``deals`` carries the advertiser.  The follower count is the last known one
    up to the deal's date.  It is looked up once per alias and date: an alias
    has at most one entry per calendar day on either side, which bounds the
    window however many deals it booked.
    """
    counts = (
        latest_followers.filter(F.col("cumulate_user").isNotNull())
        .join(account_keys(accounts).select("account_id", "alias"), "account_id")
        .groupBy("alias", F.col("ref_date").alias("biz_date"))
        .agg(F.max("cumulate_user").alias("count"))
    )
    asked = deals.filter(F.col("alias").isNotNull() & F.col("biz_date").isNotNull()).select("alias", "biz_date").distinct()
    days = (
        counts.select("alias", "biz_date", F.struct("biz_date", "count").alias("known"), F.lit(False).alias("asked"))
        .unionByName(asked.select("alias", "biz_date", F.lit(None).alias("known"), F.lit(True).alias("asked")))
    )
    # A day's own count sorts before the question about it.
    so_far = Window.partitionBy("alias").orderBy("biz_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    answers = days.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).filter("asked").select(
        "alias", "biz_date", F.col("known.biz_date").alias("followers_date"), F.col("known.count").alias("followers")
    )
    price = F.when(F.col("followers") != 0, (1000 * F.col("amount")).cast("double") / F.col("followers").cast("double"))
    return deals.join(answers, ["alias", "biz_date"], "left").select(
        "file_name", "row_index", "alias", "advertiser", "biz_date", "amount", "followers_date", "followers",
        price.alias("price_per_thousand"),
    )


def upgrade_effect(notifications: DataFrame, latest_ads: DataFrame, latest_followers: DataFrame, window: int = UPGRADE_WINDOW) -> DataFrame:
    """Ad income and follower growth of each upgraded account in the ``window`` days before and after.

    The day of the upgrade is in neither window.  Both statistics are stacked
    as daily figures, so they meet the upgrades in one join.
    """
    upgrades = (
        upgrade_notices(notifications)
        .filter(F.col("update_time").isNotNull())
        .groupBy("account_id")
        .agg(F.to_date(F.min("update_time")).alias("upgraded_on"))
    )
    income = latest_ads.groupBy("account_id", "ref_date").agg(F.sum(cents_to_money("income")).cast(MONEY).alias("income"))
    days = income.select(
        "account_id", "ref_date", "income", F.lit(None).cast("bigint").alias("growth"), F.lit(0).alias("day")
    ).unionByName(
        latest_followers.select(
            "account_id", "ref_date", F.lit(None).cast(MONEY).alias("income"),
            (F.col("new_user") - F.col("cancel_user")).alias("growth"), F.lit(1).alias("day"),
        )
    )
    offset = F.datediff("ref_date", "upgraded_on")
    near = days.join(upgrades, "account_id").filter(offset.between(-window, window) & (offset != 0))
    sides = {"before": offset < 0, "after": offset > 0}
    sums = near.groupBy("account_id").agg(
        *[long_sum(F.when(side, F.col("day"))).alias(f"days_{name}") for name, side in sides.items()],
        *[money_sum(F.when(side, F.col("income"))).alias(f"income_{name}") for name, side in sides.items()],
        *[long_sum(F.when(side, F.col("growth"))).alias(f"growth_{name}") for name, side in sides.items()],
    )
    measures = [c for c in sums.columns if c != "account_id"]
    return upgrades.join(sums, "account_id", "left").fillna(0, measures).select("account_id", "upgraded_on", *measures)
