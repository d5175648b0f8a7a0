"""Accounts and their successors: moved, banned and re-registered accounts as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.functions.money import money_sum
from revdesk.operators.components import connected_components
from revdesk.plans.ads import account_ad_income
from revdesk.plans.roster import account_keys, upgrade_notices


def succession_groups(accounts: DataFrame, migrations: DataFrame) -> DataFrame:
    """(account_id, group_id) of every account id that either table names.

    Accounts belong together when a migration names both or when they share an
    alias key, through any number of steps; ``group_id`` is the smallest id.
    """
    keys = account_keys(accounts)
    first = keys.groupBy("alias").agg(F.min("account_id").alias("b"))
    same_alias = keys.join(first, "alias").select(F.col("account_id").alias("a"), "b")
    moved = migrations.select(F.col("old_account_id").alias("a"), F.col("new_account_id").alias("b"))
    groups = connected_components(moved.unionByName(same_alias))
    ids = accounts.select("account_id").union(moved.select("a")).union(moved.select("b")).where("account_id IS NOT NULL").distinct()
    return ids.join(groups.withColumnRenamed("id", "account_id"), "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("group_id")
    )


def account_succession(accounts: DataFrame, migrations: DataFrame, notifications: DataFrame, latest_ads: DataFrame) -> DataFrame:
    """Every account with its group's size, first upgrade and ad income over all slots.

    Notices and income are reduced to one row per account before they meet the groups.
    """
    members = succession_groups(accounts, migrations).checkpoint()
    upgrades = upgrade_notices(notifications).groupBy("account_id").agg(F.min("update_time").alias("upgraded"))
    groups = (
        members.join(upgrades, "account_id", "left")
        .join(account_ad_income(latest_ads), "account_id", "left")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("accounts"), F.to_date(F.min("upgraded")).alias("upgraded_on"), money_sum("income").alias("ad_income"))
    )
    return members.join(groups, "group_id").select("account_id", "group_id", "accounts", "upgraded_on", "ad_income")
