"""Payments from advertisers: tied to the accounts they are for, and settled against the deals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revdesk.functions.cells import alias_key
from revdesk.functions.dates import lit_date
from revdesk.functions.money import MONEY, money_sum
from revdesk.operators.similar import nearest_keys
from revdesk.plans.roster import account_keys


def payment_account_links(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every payment with the alias key that its handle names, spelled exactly or with up to two mistakes.

    Handles are compared once per distinct spelling, however many payments use
    it.  ``matched_by`` is ``exact``, ``similar``, ``ambiguous`` (several
    aliases equally near, none chosen) or ``none``.  A payment without a handle
    gets a key of its own with a leading space, which no handle's key has, so
    such payments don't meet in one task.
    """
    own = F.concat(F.lit(" "), F.col("payment_id").cast("string"))
    keyed = payments.withColumn("key", F.coalesce(alias_key("handle"), own))
    typed = keyed.select("key").where(~F.col("key").startswith(" ")).distinct()
    known = account_keys(accounts).select(F.col("alias").alias("key")).distinct()
    # Payments take little room in their files but much in memory, so they are never broadcast.
    found = keyed.hint("merge").join(nearest_keys(typed, known), "key", "left")
    matched_by = (
        F.when(F.col("distance").isNull(), "none")
        .when(F.col("distance") == 0, "exact")
        .when(F.col("nearest").isNull(), "ambiguous")
        .otherwise("similar")
    )
    return found.select("payment_id", "amount", matched_by.alias("matched_by"), F.col("nearest").alias("alias"), F.col("distance").cast("int"))


def deal_receivables(deals: DataFrame, payments: DataFrame, accounts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Deals up to ``as_of`` that their alias's payments don't settle in full, oldest deal first.

    What an alias's earlier deals add up to comes in two steps, by date and
    then within the date, so that an alias with very many deals is spread over
    its dates.
    """
    due = deals.where(F.col("alias").isNotNull() & (F.col("amount") > 0) & (F.col("biz_date") <= lit_date(as_of)))
    due = due.select("file_name", "row_index", "alias", "biz_date", "amount")
    received = payments.where(F.col("paid_on") <= lit_date(as_of))
    paid = payment_account_links(received, accounts).where(F.col("alias").isNotNull()).groupBy("alias").agg(money_sum("amount").alias("paid"))

    days = due.groupBy("alias", "biz_date").agg(F.sum("amount").alias("day"))
    before = Window.partitionBy("alias").orderBy("biz_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.coalesce(F.sum("day").over(before), F.lit(0))).join(paid, "alias", "left")
    days = days.select("alias", "biz_date", "earlier", F.greatest("paid", F.lit(0)).alias("paid"))
    so_far = Window.partitionBy("alias", "biz_date").orderBy("file_name", "row_index").rowsBetween(Window.unboundedPreceding, 0)
    running = due.join(days, ["alias", "biz_date"]).withColumn("due", F.col("earlier") + F.sum("amount").over(so_far))
    left = F.least("amount", F.col("due") - F.coalesce("paid", F.lit(0)))
    return running.withColumn("open_amount", left.cast(MONEY)).where("open_amount > 0").select(
        "file_name", "row_index", "alias", "biz_date", "amount", "open_amount",
        F.datediff(lit_date(as_of), "biz_date").alias("days_open"),
    )
