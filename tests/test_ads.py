"""Ad income on a hand-computed case: slot pairing, duplicates, single-slot days."""

import datetime as dt
import decimal

from revdesk import jobs
from revdesk.operators.merge import read_current
from revdesk.plans import ads as A
from revdesk.schemas import ACCOUNTS, AD_STATS, FOLLOWER_DAILY

T0 = dt.datetime(2019, 3, 11, 1)


def test_ad_income_hand_case(spark):
    # Made-up accounts g1..g4 and their statistics.
    accounts = spark.createDataFrame([(f"g{i}", f"n{i}", f"G{i}", 0, 1) for i in range(1, 5)], ACCOUNTS)
    roster = spark.createDataFrame([("g1",), ("g2",), ("g3",)], "alias string")
    days = [("g1", dt.date(2018, 8, 31)), ("g1", dt.date(2018, 9, 1)), ("g1", dt.date(2019, 3, 9)),
            ("g1", dt.date(2019, 3, 10)), ("g2", dt.date(2019, 3, 10)), ("g4", dt.date(2019, 3, 10))]
    followers = spark.createDataFrame([(a, d, 100, 1, 0, T0) for a, d in days], FOLLOWER_DAILY)
    stats = spark.createDataFrame(
        [("g1", dt.date(2019, 3, 9), 1, 10, 1, 1250, T0), ("g1", dt.date(2019, 3, 9), 4, 10, 1, 300, T0),
         ("g1", dt.date(2019, 3, 10), 1, 10, 1, 1000, T0), ("g1", dt.date(2019, 3, 10), 1, 10, 1, 1000, T0),
         ("g2", dt.date(2019, 3, 10), 4, 10, 1, 200, T0), ("g2", dt.date(2019, 3, 10), 2, 10, 1, 999, T0),
         ("g2", dt.date(2019, 3, 8), 1, 10, 1, 100, T0)],
        AD_STATS,
    )
    rows = A.ad_income(accounts, followers, stats, roster).collect()
    got = sorted((r.account_id, r.biz_date, r.slot1_income, r.slot4_income, r.total_income) for r in rows)
    def f(x):
        return None if x is None else float(x)

    assert [(a, d, f(s1), f(s4), f(t)) for a, d, s1, s4, t in got] == [
        ("g1", dt.date(2018, 9, 1), None, None, None),
        ("g1", dt.date(2019, 3, 9), 12.5, 3.0, 15.5),
        ("g1", dt.date(2019, 3, 10), 10.0, None, None),
        ("g2", dt.date(2019, 3, 10), None, 2.0, None),
    ]
    zero = {(r.account_id, r.biz_date): float(r.total_income) for r in A.ad_income(accounts, followers, stats, roster, missing_as_zero=True).collect()}
    assert zero[("g1", dt.date(2018, 9, 1))] == 0.0 and zero[("g2", dt.date(2019, 3, 10))] == 2.0
    pairs = A.ad_slot_pairs(stats)
    lost = {(r.account_id, r.missing_slot) for r in A.single_slot_days(pairs).collect()}
    assert lost == {("g1", 4), ("g2", 1), ("g2", 4)}
    orphan_days = {(r.account_id, r.biz_date) for r in A.ad_days_without_followers(pairs, followers).collect()}
    assert orphan_days == {("g2", dt.date(2019, 3, 8))}


def test_revised_rows_multiply_in_pairs(spark):
    stats = spark.createDataFrame(
        [("a", dt.date(2019, 1, 1), 1, 10, 1, 100, T0), ("a", dt.date(2019, 1, 1), 1, 12, 1, 120, T0),
         ("a", dt.date(2019, 1, 1), 4, 5, 0, 50, T0), ("a", dt.date(2019, 1, 1), 4, 6, 0, 60, T0),
         ("a", dt.date(2019, 1, 1), None, 6, 0, 60, T0)],
        AD_STATS,
    )
    assert A.ad_slot_pairs(stats).count() == 4


def test_days_in_both_sources_are_found_and_dropped_once(spark):
    # Made-up account-days; the database has no total for the 3rd.
    day = [dt.date(2018, 9, d) for d in range(1, 5)]
    schema = "account_id string, biz_date date, total_income decimal(18,2)"
    money = decimal.Decimal
    sheet = spark.createDataFrame(
        [("a", day[0], money(5)), ("a", day[0], money(5)), ("a", day[1], money(7)), ("a", day[2], money(9)), (None, day[0], money(1)), ("a", None, None)], schema
    )
    income = spark.createDataFrame([("a", day[0], money(4)), ("a", day[2], None), ("a", day[3], money(2))], schema)
    overlap = {r.biz_date: r for r in A.ad_history_overlap(sheet, income).collect()}
    assert set(overlap) == {day[0], day[2]}
    assert (overlap[day[0]].history_rows, overlap[day[0]].history_income, overlap[day[0]].database_income) == (2, 10, 4)
    kept, removed = A.split_counted_twice(sheet, income)
    assert [(r.account_id, r.biz_date) for r in removed.collect()] == [("a", day[0])] * 2
    assert kept.count() == 4


def test_writers_store_what_the_jobs_return(spark, sf001, scratch):
    jobs.write_ledgers(spark, sf001, f"{scratch}/ledgers")
    jobs.write_quarantines(spark, sf001, f"{scratch}/quarantines")
    jobs.write_payback_report(spark, sf001, f"{scratch}/report", "2019-03-10")
    jobs.curate_ad_stats(spark, sf001, f"{scratch}/ads", f"{scratch}/ads-quarantine")
    stored = lambda path: spark.read.parquet(f"{scratch}/{path}").count()
    assert stored("ledgers/commercial_ledger") == jobs.commercial_ledger(spark, sf001).count()
    assert stored("ledgers/workbook_cells") == jobs.workbook_scan(spark, sf001).count()
    assert stored("quarantines/follower_quarantine") == jobs.follower_validation(spark, sf001).count()
    assert stored("report") == 8
    assert read_current(spark, f"{scratch}/ads").count() == jobs.ad_stats_latest(spark, sf001).count()
