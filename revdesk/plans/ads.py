"""Ad income: slot statistics, the roster's daily ad income and its audits.

All joins here are keyed by account and day, so one very large account spreads
over as many shuffle partitions as it has days and no task holds a hot key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk import labels as L
from revdesk.functions.dates import lit_date, month_start
from revdesk.functions.money import MONEY, cents_to_money, long_sum, money_sum
from revdesk.plans.roster import account_keys
from revdesk.plans.workbooks import AD_INCOME_COLUMNS

SLOT_PAIR_COLUMNS = [
    "account_id",
    "biz_date",
    "slot1_views",
    "slot1_clicks",
    "slot1_income",
    "slot4_views",
    "slot4_clicks",
    "slot4_income",
]


def _slot_side(stats: DataFrame, slot: int, prefix: str) -> DataFrame:
    return (
        stats.filter(F.col("pos_type") == slot)
        .select(
            "account_id",
            F.col("ref_date").alias("biz_date"),
            F.col("view_count").alias(f"{prefix}_views"),
            F.col("click_count").alias(f"{prefix}_clicks"),
            cents_to_money("income").alias(f"{prefix}_income"),
        )
        .distinct()
    )


def ad_slot_pairs(ad_stats: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Bottom and in-article slot figures side by side per account and day.

    Every bottom-slot row pairs with every in-article row of the same account and
    day; a row without a partner keeps NULLs for the other slot.  Rows equal in
    all columns collapse, so exact repeats vanish while revised rows multiply.
    Both sides are hash-partitioned once on (account, day); the de-duplications
    and the full join reuse that partitioning instead of shuffling again.

    Each side is de-duplicated before the join, and account and day are never
    NULL, so every joined row is already distinct: a key either pairs its rows
    or leaves them unmatched, never both.  No de-duplication after the join is
    needed, which would shuffle all columns again.
    """
    a, b = slot_sides(ad_stats, since)
    pairs = a.join(b, ["account_id", "biz_date"], "full")
    return pairs.select(*SLOT_PAIR_COLUMNS)


def slot_sides(ad_stats: DataFrame, since: _dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The de-duplicated bottom and in-article slot rows, hash-partitioned on (account, day)."""
    stats = ad_stats.filter(F.col("pos_type").isin(L.SLOT_BOTTOM, L.SLOT_IN_ARTICLE))
    if since is not None:
        stats = stats.filter(F.col("ref_date") >= lit_date(since))
    stats = stats.repartition("account_id", "ref_date")
    return _slot_side(stats, L.SLOT_BOTTOM, "slot1"), _slot_side(stats, L.SLOT_IN_ARTICLE, "slot4")


def roster_accounts(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Accounts whose alias key is in the roster (the roster is applied before any join)."""
    return account_keys(accounts).join(roster, "alias", "left_semi").select("account_id", "nick_name")


def ad_income(
    accounts: DataFrame,
    follower_daily: DataFrame,
    ad_stats: DataFrame,
    roster: DataFrame,
    since: _dt.date = _dt.date(2018, 9, 1),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Daily follower and ad figures with total ad income for the roster's accounts.

    One row per follower row (repeats and revisions included) of a roster account
    from ``since`` on, times its slot pairs of that day.  The total is the sum of
    both slots' income; a day with one slot has no total unless
    ``missing_as_zero``.  Ad days without a follower row are not reported.

    Because only follower days are kept, the follower rows are joined to each
    slot side in turn on their own (account, day) keys, which gives the same
    rows as joining the full slot pairs, but every join stays on one
    partitioning and the pairs are never shuffled again.
    """
    members = roster_accounts(accounts, roster)
    followers = follower_daily.filter(F.col("ref_date") >= lit_date(since))
    followers = followers.join(members, "account_id").select(
        "account_id",
        "nick_name",
        F.col("ref_date").alias("biz_date"),
        "new_user",
        "cancel_user",
        "cumulate_user",
    )
    bottom, in_article = slot_sides(ad_stats, since)
    keys = ["account_id", "biz_date"]
    rows = followers.join(bottom, keys, "left").join(in_article, keys, "left")
    if missing_as_zero:
        total = F.coalesce("slot1_income", F.lit(0)) + F.coalesce("slot4_income", F.lit(0))
    else:
        total = F.col("slot1_income") + F.col("slot4_income")
    rows = rows.withColumn("total_income", total.cast(MONEY))
    return rows.select(*AD_INCOME_COLUMNS)


def ad_income_by_known_date(
    accounts: DataFrame, follower_daily: DataFrame, ad_stats: DataFrame, roster: DataFrame, since: _dt.date = _dt.date(2018, 9, 1)
) -> DataFrame:
    """(biz_date, known_on, amount): the roster's ad income by day and by the first report date that knows it.

    A report for a date is made on the day after it.  A row of the ad income is
    known once its follower row and both slots' figures are, so it is dated by
    the latest of the three; figures loaded several times count from their
    first load.  One pass thus serves the reports of all dates.
    """
    keys = ["account_id", "ref_date"]
    known_on = F.date_sub(F.to_date("fetched_at"), 1)
    followers = (
        follower_daily.filter(F.col("ref_date") >= lit_date(since))
        .join(roster_accounts(accounts, roster).select("account_id"), "account_id")
        .groupBy(*keys, known_on.alias("known"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    figures = ad_stats.filter((F.col("ref_date") >= lit_date(since)) & F.col("income").isNotNull())
    figures = figures.groupBy(*keys, "pos_type", "view_count", "click_count", "income").agg(F.min(known_on).alias("known"))

    def slot(number: int, name: str) -> DataFrame:
        return figures.filter(F.col("pos_type") == number).select(*keys, cents_to_money("income").alias(name), F.col("known").alias(f"{name}_known"))

    rows = followers.join(slot(L.SLOT_BOTTOM, "bottom"), keys).join(slot(L.SLOT_IN_ARTICLE, "inside"), keys)
    return rows.groupBy(F.col("ref_date").alias("biz_date"), F.greatest("known", "bottom_known", "inside_known").alias("known_on")).agg(
        F.sum(F.col("rows") * (F.col("bottom") + F.col("inside"))).cast(MONEY).alias("amount")
    )


def ad_income_with_history(history: DataFrame, income: DataFrame) -> DataFrame:
    """The spreadsheet history followed by the database ad income, repeats kept."""
    return history.select(*AD_INCOME_COLUMNS).unionByName(income.select(*AD_INCOME_COLUMNS))


def split_counted_twice(spreadsheet: DataFrame, income: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spreadsheet rows to keep, and those of account-days for which the database has a total.

    Rows without an account or a day can't be in the database and are kept.
    """
    keys = ["account_id", "biz_date"]
    known = income.filter(F.col("total_income").isNotNull()).select(*keys).distinct()
    return spreadsheet.join(known, keys, "left_anti"), spreadsheet.join(known, keys, "left_semi")


def ad_history_overlap(history: DataFrame, income: DataFrame) -> DataFrame:
    """Account-days held both by the spreadsheet ad history and by the database ad income.

    The ads ledger of the report appends the two, so these days are counted
    twice.  Each side is first summed per (account, day) with partial
    aggregation, so repeated rows cannot multiply in the join, and the join is
    keyed by (account, day), which spreads a large account over its days.
    """
    keys = ["account_id", "biz_date"]
    h = (
        history.filter(F.col("account_id").isNotNull() & F.col("biz_date").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("history_rows"), money_sum("total_income").alias("history_income"))
    )
    d = income.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("database_rows"), money_sum("total_income").alias("database_income")
    )
    return h.join(d, keys).select(*keys, "history_rows", "history_income", "database_rows", "database_income")


def ad_history_reconciliation(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Each account-day of the spreadsheet ad history against the database's own statistics.

    The database side is the latest income of the two reported slots (bottom
    and in-article) per account and day, NULLs skipped.  Status is ``match``,
    ``differs`` or ``not_in_database``.  Both sides are summed per (account,
    day) before a join on that key, so repeats cannot multiply and a large
    account is spread over its days.
    """
    keys = ["account_id", "biz_date"]
    h = (
        history.filter(F.col("account_id").isNotNull() & F.col("biz_date").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("history_rows"), money_sum("total_income").alias("history_income"))
    )
    d = (
        latest.filter(F.col("pos_type").isin(L.SLOT_BOTTOM, L.SLOT_IN_ARTICLE))
        .groupBy("account_id", F.col("ref_date").alias("biz_date"))
        .agg(
            F.count(F.lit(1)).alias("database_slots"),
            money_sum(cents_to_money("income")).alias("database_income"),
        )
    )
    out = h.join(d, keys, "left")
    status = (
        F.when(F.col("database_slots").isNull(), F.lit("not_in_database"))
        .when(F.col("history_income") == F.col("database_income"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return out.select(
        *keys,
        "history_rows",
        "history_income",
        "database_slots",
        "database_income",
        (F.col("history_income") - F.col("database_income")).cast(MONEY).alias("difference"),
        status.alias("status"),
    )


def single_slot_days(pairs: DataFrame) -> DataFrame:
    """Slot pairs where exactly one slot's income is missing, so the total is lost."""
    s1, s4 = F.col("slot1_income"), F.col("slot4_income")
    return pairs.filter(s1.isNull() != s4.isNull()).select(
        "account_id",
        "biz_date",
        F.when(s1.isNull(), F.lit(1)).otherwise(F.lit(4)).alias("missing_slot"),
        F.coalesce(s1, s4).alias("present_income"),
    )


def ad_days_without_followers(pairs: DataFrame, follower_daily: DataFrame) -> DataFrame:
    """Slot pairs of days for which the account has no follower row."""
    days = follower_daily.select("account_id", F.col("ref_date").alias("biz_date"))
    return pairs.join(days, ["account_id", "biz_date"], "left_anti").select(
        "account_id", "biz_date", "slot1_income", "slot4_income"
    )


def orphan_ad_stats(ad_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ad statistics of account ids missing from the account table.

    Aggregated per account first, so the anti-join sees one row per account.
    """
    per_account = ad_stats.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        long_sum("income").alias("income"),
    )
    return per_account.join(accounts.select("account_id"), "account_id", "left_anti")


def ad_income_monthly(income: DataFrame) -> DataFrame:
    """Monthly ad income per account from the daily roster ad income rows."""
    return income.groupBy("account_id", month_start("biz_date").alias("month")).agg(
        F.count_distinct("biz_date").alias("days"),
        money_sum("slot1_income").alias("slot1_income"),
        money_sum("slot4_income").alias("slot4_income"),
        money_sum("total_income").alias("total_income"),
    )


def slot_performance_monthly(latest: DataFrame) -> DataFrame:
    """Views, clicks, income and click rate per slot and month (latest statistics)."""
    agg = latest.groupBy("pos_type", month_start("ref_date").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        long_sum("view_count").alias("views"),
        long_sum("click_count").alias("clicks"),
        money_sum(cents_to_money("income")).alias("income"),
    )
    ctr = F.when(F.col("views") != 0, F.col("clicks").cast("double") / F.col("views").cast("double"))
    return agg.withColumn("ctr", ctr)


def account_ad_income(latest: DataFrame) -> DataFrame:
    """All-period ad income per account (latest statistics, every slot)."""
    return latest.groupBy("account_id").agg(money_sum(cents_to_money("income")).alias("income"))


def top_ad_accounts(latest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most ad income; ties by account id.

    ``orderBy().limit()`` plans a per-partition top-n and a merge of n rows per
    partition, so no task ever sorts all accounts.
    """
    top = account_ad_income(latest).orderBy(F.col("income").desc(), F.col("account_id").asc()).limit(n)
    return _ranked(top, [F.col("income").desc(), F.col("account_id").asc()]).select(
        "rank", "account_id", "income"
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the (already limited, at most n) rows 1, 2, 3, ... in ``order``."""
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_account_income(latest: DataFrame) -> DataFrame:
    """Ad income per account and day over every slot, in currency units."""
    return latest.groupBy("account_id", F.col("ref_date").alias("biz_date")).agg(
        money_sum(cents_to_money("income")).alias("income")
    )
