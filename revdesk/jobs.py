"""Named jobs: each takes a session and the folder holding the desk's tables.

A job reads the tables it needs with declared schemas, wires the plan
functions together and returns the result as a DataFrame, without collecting
it.  Report jobs take the report date ``as_of``, by default the day before the
run.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk.functions.dates import as_date
from revdesk.functions.money import money_sum
from revdesk.operators.merge import read_current
from revdesk.plans import ads as A
from revdesk.plans import attribution as AT
from revdesk.plans import commercial as CM
from revdesk.plans import coverage as CO
from revdesk.plans import curated as CU
from revdesk.plans import estimates as E
from revdesk.plans import payments as PA
from revdesk.plans import report as R
from revdesk.plans import roster as RO
from revdesk.plans import succession as SU
from revdesk.plans import workbooks as W
from revdesk.plans import runs as RU
from revdesk.schemas import AD_STATS, FOLLOWER_DAILY
from revdesk.session import run_dir, shared_dir
from revdesk.sources import sinks
from revdesk.sources.jdbc import read_jdbc_increment
from revdesk.sources.tables import DeskTables
from revdesk.sources.workbook_cells import import_workbook_files
from revdesk.streaming import curated as SC
from revdesk.streaming import notices as SN
from revdesk.streaming import payback as SP
from revdesk.streaming import workbooks as SW

AD_PROGRAMME_START = _dt.date(2018, 9, 1)

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str) -> DeskTables:
    return DeskTables(spark, data_dir)


# --- workbooks ----------------------------------------------------------------


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank cell of the four workbook folders with its header."""
    return W.workbook_cells(_t(spark, data_dir).all_sheets())


def workbook_file_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cells of the workbooks that arrive as raw files, stored by folder; unreadable files are set aside by name."""
    return import_workbook_files(_t(spark, data_dir).workbook_files, target or run_dir(spark, "workbook-files"))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired date and date-cell kind of every dated sheet row."""
    return W.normalize_dates(_t(spark, data_dir).all_sheets())


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet with the role the reporting jobs give it."""
    return W.sheet_catalog(_t(spark, data_dir).all_sheets())


def deal_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout, missing headers and dropped rows of each deal workbook."""
    return W.deal_sheet_layouts(_t(spark, data_dir).deal_sheets)


def commercial_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed commercial deal ledger."""
    return W.commercial_ledger(_t(spark, data_dir).deal_sheets)


def novel_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Novel top-up rows of the payback workbooks."""
    return W.novel_ledger(_t(spark, data_dir).report_sheets)


def novel_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Novel sheets whose running total is added up as daily income."""
    return W.novel_running_totals(_t(spark, data_dir).report_sheets)


def dispatch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch detail rows in date order."""
    return W.dispatch_ledger(_t(spark, data_dir).report_sheets)


def ad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older ad-income history from the daily report folder."""
    return W.ad_history(_t(spark, data_dir).report_sheets)


def duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals entered more than once."""
    return W.duplicate_deals(W.commercial_ledger(_t(spark, data_dir).deal_sheets))


# --- roster and milestones ----------------------------------------------------


def cohort_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias keys of the 2018 cohort, one label per roster sheet."""
    return RO.cohort_roster(_t(spark, data_dir).roster_sheets)


def cohort_roster_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias keys of the 2018 cohort, every cohort label of each sheet."""
    return RO.cohort_roster(_t(spark, data_dir).roster_sheets, labels="all")


def roster_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of each roster sheet and the one the roster takes."""
    return RO.roster_label_audit(_t(spark, data_dir).roster_sheets)


def _kept(rows: DataFrame) -> DataFrame:
    """Small rows that several parts of a plan use, worked out once in the shared folder."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _first(t: DeskTables, roster: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    roster = roster or RO.cohort_roster(t.roster_sheets)
    return roster, RO.first_milestone(t.notifications, t.accounts, roster)


def first_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    """First upgrade notice per roster alias."""
    return _first(_t(spark, data_dir))[1]


def _register(t: DeskTables, roster: DataFrame | None = None) -> DataFrame:
    roster, first = _first(t, roster)
    return RO.milestone_register(first, roster, RO.supplement_rows(t.supplement_sheets))


def milestone_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade date per roster alias, notices first, then the supplement."""
    return _register(_t(spark, data_dir))


def milestone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster against upgrade dates by key: short, equal or excess."""
    t = _t(spark, data_dir)
    roster, first = _first(t)
    return RO.milestone_coverage(roster, first, RO.supplement_rows(t.supplement_sheets))


def roster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster aliases without a usable upgrade date."""
    t = _t(spark, data_dir)
    return RO.roster_gaps(RO.cohort_roster(t.roster_sheets), _register(t), t.accounts)


def supplement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-kept against notice-based upgrade dates."""
    t = _t(spark, data_dir)
    return RO.supplement_overlap(_first(t)[1], RO.supplement_rows(t.supplement_sheets))


def multiple_upgrade_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with more than one upgrade notice."""
    t = _t(spark, data_dir)
    return RO.multiple_upgrade_notices(t.notifications, t.accounts)


def alias_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases shared by several accounts, ignoring case and surrounding space."""
    return RO.alias_case_conflicts(_t(spark, data_dir).accounts)


# --- commercial income --------------------------------------------------------


def _eligible(t: DeskTables, as_of, sort: bool = False, register: DataFrame | None = None) -> DataFrame:
    ledger = W.commercial_ledger(t.deal_sheets)
    return CM.post_milestone_income(ledger, register or _register(t), as_of_date(as_of), sort=sort)


def as_of_date(as_of) -> _dt.date:
    return as_date(as_of)


def post_milestone_income(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Deals from each roster alias's first upgrade through the report date."""
    return _eligible(_t(spark, data_dir), as_of, sort=True)


def excluded_deals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Deals the attribution leaves out, with the reason."""
    t = _t(spark, data_dir)
    return CM.excluded_deals(W.commercial_ledger(t.deal_sheets), _register(t), as_of_date(as_of))


def commercial_income_monthly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Post-upgrade commercial income per alias and month."""
    return CM.commercial_income_monthly(_eligible(_t(spark, data_dir), as_of))


def top_commercial_accounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The ten aliases with the most post-upgrade commercial income."""
    return CM.top_commercial_accounts(_eligible(_t(spark, data_dir), as_of))


def commercial_period_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Period sums of the post-upgrade commercial income."""
    return CM.commercial_period_summary(_eligible(_t(spark, data_dir), as_of), as_of_date(as_of))


def period_summary_lenient(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Period sums over all deals, undated ones in the total only."""
    return CM.period_summary_lenient(W.commercial_ledger(_t(spark, data_dir).deal_sheets), as_of_date(as_of))


def milestone_cohort_income(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Post-upgrade income by upgrade month."""
    t = _t(spark, data_dir)
    register = _kept(_register(t))
    return CM.milestone_cohort_income(register, _eligible(t, as_of, register=register))


def deal_price_per_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every deal per thousand followers of its account on the publication date."""
    t = _t(spark, data_dir)
    return AT.deal_price_per_follower(W.commercial_ledger_rows(t.deal_sheets), t.accounts, CU.follower_daily_latest(t.follower_daily))


def payment_account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the account alias that its hand-typed handle stands for."""
    t = _t(spark, data_dir)
    return PA.payment_account_links(t.deal_payments, t.accounts)


def deal_receivables(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What advertisers still owe on commercial deals up to the report date, and for how long."""
    t = _t(spark, data_dir)
    return PA.deal_receivables(W.commercial_ledger(t.deal_sheets), t.deal_payments, t.accounts, as_of_date(as_of))


def account_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts joined with their successors; first upgrade and ad income of each group."""
    t = _t(spark, data_dir)
    return SU.account_succession(t.accounts, t.account_migrations, t.notifications, CU.ad_stats_latest(t.ad_stats))


# --- ads ----------------------------------------------------------------------


def ad_slot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom and in-article slot figures side by side."""
    return A.ad_slot_pairs(_t(spark, data_dir).ad_stats)


def _ad_income(t: DeskTables, missing_as_zero: bool = False, since=AD_PROGRAMME_START, roster: DataFrame | None = None) -> DataFrame:
    roster = roster or RO.cohort_roster(t.roster_sheets)
    return A.ad_income(t.accounts, t.follower_daily, t.ad_stats, roster, since=since, missing_as_zero=missing_as_zero)


def ad_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily follower and ad figures of the roster's accounts."""
    return _ad_income(_t(spark, data_dir))


def ad_income_missing_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster ad income counting a missing slot as zero."""
    return _ad_income(_t(spark, data_dir), missing_as_zero=True)


def _ads_ledger(t: DeskTables, with_date_text: bool = False, roster: DataFrame | None = None) -> DataFrame:
    history = W.ad_history_rows(t.report_sheets)
    if not with_date_text:
        history = history.drop("date_text")
        return A.ad_income_with_history(history, _ad_income(t, roster=roster))
    income = _ad_income(t, roster=roster).withColumn("date_text", F.lit(None).cast("string"))
    return history.unionByName(income)


def ad_income_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet ad history followed by the roster ad income."""
    return _ads_ledger(_t(spark, data_dir))


def ad_income_with_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ads ledger without spreadsheet days that the database has too; logs how much was counted twice."""
    t = _t(spark, data_dir)
    history = W.ad_history(t.report_sheets).unionByName(W.continued_ad_history(t.ad_history_sheets))
    income = _ad_income(t)
    kept, removed = A.split_counted_twice(history, income)
    rows, amount = removed.agg(F.count(F.lit(1)), money_sum("total_income")).first()
    log.info("removed %d spreadsheet rows with a total income of %s that the database holds too", rows, amount)
    return (
        kept.select(F.lit("spreadsheet").alias("source"), *W.AD_INCOME_COLUMNS)
        .unionByName(income.select(F.lit("database").alias("source"), *W.AD_INCOME_COLUMNS))
    )


def ad_history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days that both the spreadsheet ad history and the database ad income hold."""
    t = _t(spark, data_dir)
    return A.ad_history_overlap(W.ad_history_rows(t.report_sheets), _ad_income(t))


def ad_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet ad history per account-day against the database's latest slot incomes."""
    t = _t(spark, data_dir)
    return A.ad_history_reconciliation(W.ad_history_rows(t.report_sheets), CU.ad_stats_latest(t.ad_stats))


def single_slot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot pairs that lose their total because one slot is missing."""
    return A.single_slot_days(A.ad_slot_pairs(_t(spark, data_dir).ad_stats))


def ad_days_without_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad days that drop out because there is no follower row."""
    t = _t(spark, data_dir)
    return A.ad_days_without_followers(A.ad_slot_pairs(t.ad_stats), t.follower_daily)


def orphan_ad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad statistics of unknown accounts."""
    t = _t(spark, data_dir)
    return A.orphan_ad_stats(t.ad_stats, t.accounts)


def ad_income_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly roster ad income per account."""
    return A.ad_income_monthly(_ad_income(_t(spark, data_dir)))


def slot_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, clicks, income and click rate per slot and month."""
    return A.slot_performance_monthly(CU.ad_stats_latest(_t(spark, data_dir).ad_stats))


def top_ad_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with the most ad income."""
    return A.top_ad_accounts(CU.ad_stats_latest(_t(spark, data_dir).ad_stats))


def upgrade_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad income and follower growth of each upgraded account four weeks before and after."""
    t = _t(spark, data_dir)
    return AT.upgrade_effect(t.notifications, CU.ad_stats_latest(t.ad_stats), CU.follower_daily_latest(t.follower_daily))


# --- curated statistics -------------------------------------------------------


def follower_daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current follower row per account and day."""
    return CU.follower_daily_latest(_t(spark, data_dir).follower_daily)


def ad_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ad row per account, day and slot."""
    return CU.ad_stats_latest(_t(spark, data_dir).ad_stats)


def follower_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined follower rows with reasons."""
    t = _t(spark, data_dir)
    return CU.follower_validation(t.follower_daily, t.accounts)


def ad_stats_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined ad rows with reasons."""
    t = _t(spark, data_dir)
    return CU.ad_stats_validation(t.ad_stats, t.accounts)


def follower_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly follower movement per account."""
    return CU.follower_monthly(CU.follower_daily_latest(_t(spark, data_dir).follower_daily))


def revenue_per_follower_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad income per thousand followers per account and month."""
    t = _t(spark, data_dir)
    return CU.revenue_per_follower_monthly(CU.ad_stats_latest(t.ad_stats), CU.follower_daily_latest(t.follower_daily))


def statistics_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without follower statistics per account, and the ad income lost on them."""
    t = _t(spark, data_dir)
    return CO.statistics_gaps(t.follower_daily, t.ad_stats)


def active_accounts_rolling(
    spark: SparkSession, data_dir: str, first=_dt.date(2018, 1, 1), last=_dt.date(2019, 3, 31), target: str | None = None
) -> DataFrame:
    """Estimated accounts with ad income in the week, four weeks and quarter up to every day.

    One summary per date is stored at ``target`` first; the estimates are read from there.
    """
    target = target or run_dir(spark, "daily-activity")
    sinks.write_table(CO.daily_activity(_t(spark, data_dir).ad_stats), target)
    return CO.active_accounts_rolling(spark.read.parquet(target), as_of_date(first), as_of_date(last))


# --- payback report and revenue views -----------------------------------------


def _line_daily(t: DeskTables) -> DataFrame:
    ledger = R.report_ledger(
        W.novel_ledger(t.report_sheets),
        _ads_ledger(t, with_date_text=True),
        W.dispatch_ledger(t.report_sheets, sort=False),
    )
    return R.line_daily(ledger)


def payback_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The eight-line payback report for one report date."""
    t = _t(spark, data_dir)
    return R.payback_lines(_line_daily(t), t.report_costs, [as_of_date(as_of)])


def payback_report_month_to_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The payback report with month income limited to the report month to date."""
    t = _t(spark, data_dir)
    return R.payback_lines(_line_daily(t), t.report_costs, [as_of_date(as_of)], month_scope="month_to_date")


def payback_report_series(
    spark: SparkSession, data_dir: str, first=_dt.date(2019, 3, 1), last=_dt.date(2019, 3, 31)
) -> DataFrame:
    """The payback report for every day from ``first`` to ``last``."""
    t = _t(spark, data_dir)
    return R.payback_lines(_line_daily(t), t.report_costs, (as_of_date(first), as_of_date(last)))


def payback_report_as_known(
    spark: SparkSession, data_dir: str, first=_dt.date(2019, 3, 1), last=_dt.date(2019, 3, 31)
) -> DataFrame:
    """The payback report of every day as it could be made on the day after, and how later loads changed its totals."""
    t, first, last = _t(spark, data_dir), as_of_date(first), as_of_date(last)
    always = R.line_daily(
        R.report_ledger(W.novel_ledger(t.report_sheets), W.ad_history_rows(t.report_sheets), W.dispatch_ledger(t.report_sheets, sort=False))
    )
    income = A.ad_income_by_known_date(t.accounts, t.follower_daily, t.ad_stats, RO.cohort_roster(t.roster_sheets), AD_PROGRAMME_START)
    daily = always.withColumn("known_on", F.lit(None).cast("date")).unionByName(income.withColumn("line_no", F.lit(4)))
    return R.payback_report_as_known(daily, R.booked_costs(t.cost_bookings, first, last), first, last)


def break_even_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date each report line's accumulated revenue covers its cost."""
    t = _t(spark, data_dir)
    return R.break_even_dates(_line_daily(t), t.report_costs)


def _channels(t: DeskTables, commercial: DataFrame) -> DataFrame:
    return R.channel_ledger(
        W.novel_ledger(t.report_sheets),
        _ads_ledger(t),
        W.dispatch_ledger(t.report_sheets, sort=False),
        commercial,
    )


def channel_daily_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily revenue per channel."""
    t = _t(spark, data_dir)
    return R.channel_daily_revenue(_channels(t, _eligible(t, as_of)))


def channel_monthly_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly revenue per channel."""
    t = _t(spark, data_dir)
    return R.channel_monthly_revenue(_channels(t, _eligible(t, as_of)))


def channel_all_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per channel, every deal included, with the undated share."""
    t = _t(spark, data_dir)
    return R.channel_all_time_revenue(_channels(t, W.commercial_ledger(t.deal_sheets)))


def _account_daily(t: DeskTables, as_of) -> DataFrame:
    roster = _kept(RO.cohort_roster(t.roster_sheets))
    eligible = _eligible(t, as_of, register=_register(t, roster))
    return R.account_daily_revenue(W.novel_ledger(t.report_sheets), _ads_ledger(t, roster=roster), t.accounts, eligible)


def account_daily_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily revenue per alias across novel, ads and commercial income."""
    return _account_daily(_t(spark, data_dir), as_of)


def account_monthly_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly revenue per alias across novel, ads and commercial income."""
    return R.account_monthly_revenue(_account_daily(_t(spark, data_dir), as_of))


def revenue_facts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every channel's revenue rows, tied to their accounts, as one table and return it."""
    t = _t(spark, data_dir)
    target = target or run_dir(spark, "revenue-facts")
    facts = AT.revenue_facts(
        W.novel_ledger(t.report_sheets),
        W.dispatch_ledger(t.report_sheets, sort=False),
        W.commercial_ledger(t.deal_sheets),
        _ads_ledger(t),
        t.accounts,
    )
    sinks.write_table(facts, target)
    return spark.read.parquet(target)


def account_payback_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Novel and ad income of each roster cohort's accounts against the cohort's costs."""
    t = _t(spark, data_dir)
    listings = AT.cohort_listings(t.roster_sheets)
    listed = listings.select("alias").filter(F.col("alias").isNotNull()).distinct()
    return AT.account_payback_by_cohort(listings, W.novel_ledger(t.report_sheets), _ads_ledger(t, roster=listed), t.accounts, t.cohort_costs)


def cohort_payback_times(spark: SparkSession, data_dir: str, last=_dt.date(2019, 3, 31)) -> DataFrame:
    """How long the accounts of each roster cohort take to earn back their cost, as observed up to ``last``."""
    t = _t(spark, data_dir)
    listings = AT.cohort_listings(t.roster_sheets)
    listed = listings.select("alias").filter(F.col("alias").isNotNull()).distinct()
    ledger = _ads_ledger(t, roster=listed)
    return AT.cohort_payback_times(listings, W.novel_ledger(t.report_sheets), ledger, t.accounts, t.cohort_costs, as_of_date(last))


def novel_batch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily novel revenue in total and per acquisition batch."""
    return R.novel_batch_daily(W.novel_ledger(_t(spark, data_dir).report_sheets))


def dispatch_by_channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dispatch orders and income per dispatch channel."""
    return R.dispatch_by_channel_monthly(W.dispatch_ledger(_t(spark, data_dir).report_sheets, sort=False))


# --- estimates and forecasts --------------------------------------------------


def approx_active_ad_accounts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts earning ad income per month."""
    return E.approx_active_ad_accounts_monthly(_t(spark, data_dir).ad_stats)


def approx_deal_aliases_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aliases booking deals per month."""
    return E.approx_deal_aliases_monthly(W.commercial_ledger(_t(spark, data_dir).deal_sheets))


def approx_deal_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deal amount quantiles per month."""
    return E.approx_deal_amount_quantiles(W.commercial_ledger(_t(spark, data_dir).deal_sheets))


def approx_daily_ad_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily income quantiles of the two main slots."""
    return E.approx_daily_ad_income_quantiles(CU.ad_stats_latest(_t(spark, data_dir).ad_stats))


def approx_follower_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Approximate account-size quantiles on the report date."""
    return E.approx_follower_quantiles(CU.follower_daily_latest(_t(spark, data_dir).follower_daily), as_of_date(as_of))


def _ad_daily(t: DeskTables) -> DataFrame:
    return A.daily_account_income(CU.ad_stats_latest(t.ad_stats))


def ad_income_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days with ad income far from the account's recent level."""
    return E.ad_income_anomalies(_ad_daily(_t(spark, data_dir)))


def ad_income_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily ad income forecast per active account for the rest of the month."""
    d = as_of_date(as_of)
    month_end = (d.replace(day=1) + _dt.timedelta(days=32)).replace(day=1) - _dt.timedelta(days=1)
    return E.ad_income_forecast(_ad_daily(_t(spark, data_dir)), d, month_end)


def month_end_revenue_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full-month revenue forecast per report line from month-to-date figures."""
    return E.month_end_revenue_forecast(_line_daily(_t(spark, data_dir)), R.REPORT_LINES, as_of_date(as_of))


def follower_churn_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Accounts expected to lose more followers than they gain over the next four weeks."""
    t = _t(spark, data_dir)
    return E.follower_churn_forecast(
        CU.follower_daily_latest(t.follower_daily), _ad_daily(t), RO.upgrade_notices(t.notifications), as_of_date(as_of)
    )


def account_income_clusters(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Aliases grouped by the shape of their monthly income across channels."""
    return E.account_income_clusters(R.account_monthly_revenue(_account_daily(_t(spark, data_dir), as_of)))


# --- stateful runs and streams ------------------------------------------------
#
# These jobs do their work when called (a stream processes what is available,
# a run writes its outputs) in a fresh folder under the shared checkpoint
# folder, and return the resulting table as a DataFrame.


def incremental_stats_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy follower and ad statistics into the lake in load-time batches (quarterly cut-offs)."""
    t = _t(spark, data_dir)
    base = run_dir(spark, "stats-extract")
    lake, state = f"{base}/lake", f"{base}/_marks"
    sources = {"follower_daily": t.follower_daily, "ad_stats": t.ad_stats}
    for name, table in sources.items():
        first, last = table.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if first is None:
            continue
        for cutoff in RU.quarter_cutoffs(first, last):
            RU.extract_increment(spark, table, name, lake, state, cutoff)
    return RU.lake_counts(spark, lake, state, {"follower_daily": FOLLOWER_DAILY, "ad_stats": AD_STATS})


def extract_stats_from_database(
    spark: SparkSession, url: str, lake: str, state: str, cutoff: _dt.datetime, num_partitions: int = 64, **connection
) -> dict[str, str | None]:
    """Copy follower and ad statistics loaded up to ``cutoff`` from the database into the lake.

    Each table's rows since its last committed mark are selected by the
    database and read in range slices; a rerun after a stop neither loses nor
    repeats rows.  Returns the batch written per table (None if up to date).
    """
    out = {}
    for name in ("follower_daily", "ad_stats"):

        def window(low, high, name=name):
            return read_jdbc_increment(spark, url, name, low, high, num_partitions, **connection)

        out[name] = RU.extract_increment(spark, window, name, lake, state, cutoff)
    return out


def daily_report_run(spark: SparkSession, data_dir: str, as_of=None, out: str | None = None, strict: bool = False) -> DataFrame:
    """The scheduled run for one report date: milestones, eligible deals and the payback report."""
    out = out or run_dir(spark, "daily-report")
    return RU.daily_report_run(_t(spark, data_dir), out, as_of_date(as_of), strict=strict)


def _stored(like: DataFrame, target: str) -> DataFrame:
    """The curated table at ``target`` with the columns of ``like``; no rows if none were stored."""
    stored = read_current(like.sparkSession, target)
    return like.limit(0) if stored is None else stored.select(*like.columns)


def ad_stats_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated ad statistics kept current by a stream over the ad table."""
    base = run_dir(spark, "ad-stats-latest")
    SC.ad_stats_latest_stream(spark, data_dir, f"{base}/latest", f"{base}/_checkpoint", quarantine=f"{base}/quarantine")
    return _stored(_t(spark, data_dir).ad_stats.select(*CU.AD_KEYS, *CU.AD_MEASURES, "fetched_at"), f"{base}/latest")


def follower_daily_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated follower statistics kept current by a stream over the follower table."""
    base = run_dir(spark, "follower-latest")
    SC.follower_daily_latest_stream(spark, data_dir, f"{base}/latest", f"{base}/_checkpoint")
    return _stored(_t(spark, data_dir).follower_daily.select(*CU.FOLLOWER_KEYS, *CU.FOLLOWER_COUNTS, "fetched_at"), f"{base}/latest")


def ad_income_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-account ad income per day, kept current by a stream over the ad table."""
    base = run_dir(spark, "ad-income-daily")
    SC.ad_income_daily_stream(spark, data_dir, f"{base}/latest", f"{base}/daily", f"{base}/_checkpoint")
    return _stored(SC.daily_income_of(_t(spark, data_dir).ad_stats).select(*SC.DAILY_COLUMNS), f"{base}/daily")


def payback_report_incremental(
    spark: SparkSession, data_dir: str, as_of=None, target: str | None = None, max_files: int | None = None, glob: str | None = None
) -> DataFrame:
    """The payback report for one report date, kept current by a stream over the follower and ad tables."""
    t, as_of, target = _t(spark, data_dir), as_of_date(as_of), target or run_dir(spark, "payback-incremental")
    # Everything but the statistics is complete from the start and worked out once.
    members = _kept(A.roster_accounts(t.accounts, RO.cohort_roster(t.roster_sheets)).select("account_id"))
    other = R.report_ledger(W.novel_ledger(t.report_sheets), W.ad_history_rows(t.report_sheets), W.dispatch_ledger(t.report_sheets, sort=False))
    other = _kept(R.line_daily(other))
    SP.payback_report_stream(
        spark, data_dir, target, f"{target}/_checkpoint", members, other, t.report_costs, as_of, AD_PROGRAMME_START, max_files, glob
    )
    report = SP.read_report(spark, target)
    return R.payback_lines(other, t.report_costs, [as_of]) if report is None else report


def upgrade_notice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First upgrade notice and notice count per account, kept by a stateful stream."""
    base = run_dir(spark, "upgrade-notices")
    SN.upgrade_notice_stream(spark, data_dir, f"{base}/first", f"{base}/_checkpoint")
    return SN.read_first_notices(spark, f"{base}/first")


def workbook_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every workbook ingested once from the four folders by streams."""
    base = run_dir(spark, "workbook-ingest")
    return SW.workbook_ingest(spark, data_dir, f"{base}/cells", f"{base}/_files", f"{base}/_checkpoint")


# --- writers ------------------------------------------------------------------


def curate_ad_stats(spark: SparkSession, data_dir: str, target: str, quarantine: str) -> None:
    """Merge the ad table into a curated table; rows without a slot go to quarantine."""
    SC.curate_ad_batch(_t(spark, data_dir).ad_stats, target, quarantine)


def curate_follower_daily(spark: SparkSession, data_dir: str, target: str) -> None:
    """Merge the follower table into a curated table keyed by account and day."""
    SC.curate_follower_batch(_t(spark, data_dir).follower_daily, target)


def write_payback_report(spark: SparkSession, data_dir: str, target: str, as_of=None) -> None:
    """Write the report lines into a report table; only this report date is replaced."""
    sinks.write_report(payback_report(spark, data_dir, as_of), target)


def write_ledgers(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the conformed deal, novel and dispatch ledgers and the cell table."""
    t = _t(spark, data_dir)
    sinks.write_table(W.commercial_ledger(t.deal_sheets), f"{root}/commercial_ledger")
    sinks.write_table(W.novel_ledger(t.report_sheets), f"{root}/novel_ledger")
    sinks.write_table(W.dispatch_ledger(t.report_sheets), f"{root}/dispatch_ledger")
    sinks.write_table(W.workbook_cells(t.all_sheets()), f"{root}/workbook_cells", partition_by="folder")


def write_quarantines(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the quarantined follower and ad rows with their reasons."""
    sinks.write_quarantine(follower_validation(spark, data_dir), f"{root}/follower_quarantine")
    sinks.write_quarantine(ad_stats_validation(spark, data_dir), f"{root}/ad_stats_quarantine")
