"""Roster, milestones and post-upgrade attribution on a hand-computed case."""

import datetime as dt
import decimal

import pytest

from revdesk.plans import commercial as CM
from revdesk.plans import roster as RO
from revdesk.plans import workbooks as W
from revdesk.schemas import ACCOUNTS, NOTIFICATIONS, SHEET_ROWS

D = decimal.Decimal
AS_OF = dt.date(2019, 3, 10)
UPGRADE = "服务号升级完成通知"


def text(x):
    return (None, None, x)


def num(x):
    return (None if x is None else float(x), None, None)


def ts(x):
    return (None, x, None)


@pytest.fixture()
def case(spark):
    # Made-up accounts, notices and deals.
    accounts = spark.createDataFrame(
        [("gh_a", "Alpha shop", " Alpha", 2, 1), ("gh_b", "Beta shop", "beta", 0, 1), ("gh_d", "Delta", "delta", 0, 1)],
        ACCOUNTS,
    )
    notices = spark.createDataFrame(
        [(1, "gh_a", UPGRADE, "c", dt.datetime(2019, 3, 5, 8)), (2, "gh_a", UPGRADE, "c", dt.datetime(2019, 3, 1, 15)),
         (3, "gh_a", "other", "c", dt.datetime(2018, 1, 1)), (4, None, UPGRADE, "c", dt.datetime(2017, 1, 1)),
         (5, "gh_d", UPGRADE, "c", dt.datetime(2018, 1, 1))],
        NOTIFICATIONS,
    )
    roster = spark.createDataFrame([("alpha",), ("beta",)], "alias string")
    h = ["账号", "ID", "日期", "金额"]
    deals = spark.createDataFrame(
        [
            ("d.xlsx", "s", 0, 2, h, [text("A"), text("ALPHA"), ts(dt.datetime(2019, 2, 28)), num(10)]),
            ("d.xlsx", "s", 0, 3, h, [text("A"), text("Alpha"), ts(dt.datetime(2019, 3, 1, 9)), num(20)]),
            ("d.xlsx", "s", 0, 4, h, [text("A"), text("alpha"), num(43534.75), num(30)]),
            ("d.xlsx", "s", 0, 5, h, [text("A"), text("alpha"), num(43535), num(40)]),
            ("d.xlsx", "s", 0, 6, h, [text("A"), text("alpha"), text("2019-03-05"), num(50)]),
            ("d.xlsx", "s", 0, 7, h, [text("B"), text("beta"), ts(dt.datetime(2019, 3, 9)), num(60)]),
            ("d (1).xlsx", "s", 0, 7, h, [text("B"), text("beta"), ts(dt.datetime(2019, 3, 9)), num(60)]),
            ("d.xlsx", "s", 0, 8, h, [text("D"), text("delta"), ts(dt.datetime(2019, 3, 9)), num(70)]),
            ("d.xlsx", "s", 0, 9, h, [None, text("alpha"), ts(dt.datetime(2019, 3, 9)), num(999)]),
            ("d.xlsx", "notes", 1, 2, ["说明"], [text("ignored")]),
        ],
        SHEET_ROWS,
    )
    supp_h = ["账号", "ID", "日期", "原因"]
    supplement = spark.createDataFrame(
        [("s.xlsx", "Sheet1", 0, 2, supp_h, [text("B"), text(" Beta "), ts(dt.datetime(2019, 3, 8, 10)), text("r")]),
         ("s.xlsx", "Sheet1", 0, 3, supp_h, [text("B"), text("beta"), ts(dt.datetime(2019, 3, 9)), text("r")])],
        SHEET_ROWS,
    )
    return accounts, notices, roster, W.commercial_ledger(deals), RO.supplement_rows(supplement)


def test_first_milestone_takes_earliest(case):
    accounts, notices, roster, _, _ = case
    got = RO.first_milestone(notices, accounts, roster).collect()
    assert [(r.alias, r.milestone_time) for r in got] == [("alpha", dt.datetime(2019, 3, 1, 15))]


def test_post_milestone_income_bounds(case):
    accounts, notices, roster, ledger, supplement = case
    first = RO.first_milestone(notices, accounts, roster)
    register = RO.milestone_register(first, roster, supplement)
    assert {(r.alias, r.milestone_date, r.source) for r in register.collect()} == {
        ("alpha", dt.date(2019, 3, 1), "notice"), ("beta", dt.date(2019, 3, 8), "supplement")}
    kept = CM.post_milestone_income(ledger, register, AS_OF).collect()
    assert [(r.alias, r.biz_date, float(r.amount)) for r in kept] == [
        ("alpha", dt.date(2019, 3, 1), 20.0), ("alpha", dt.date(2019, 3, 10), 30.0),
        ("beta", dt.date(2019, 3, 9), 60.0), ("beta", dt.date(2019, 3, 9), 60.0)]
    excluded = {(r.row_index, r.reason) for r in CM.excluded_deals(ledger, register, AS_OF).collect()}
    assert excluded == {(2, "before_milestone"), (5, "after_as_of"), (6, "undated"), (8, "no_milestone")}
    assert len(kept) + len(excluded) == ledger.count()


def test_coverage_states(spark, case):
    accounts, notices, roster, _, supplement = case
    first = RO.first_milestone(notices, accounts, roster)
    empty = supplement.limit(0)
    assert RO.milestone_coverage(roster, first, empty).first().status == "short"
    assert RO.milestone_coverage(roster, first, supplement).first().status == "equal"
    extra = supplement.unionByName(spark.createDataFrame([("s", 9, "gamma", "G", None)], supplement.schema))
    row = RO.milestone_coverage(roster, first, extra).first()
    assert (row.status, row.extra_count, row.missing_count) == ("excess", 1, 0)


def test_backfill_is_idempotent(case):
    accounts, notices, roster, _, supplement = case
    first = RO.first_milestone(notices, accounts, roster)
    once = RO.milestone_register(first, roster, supplement)
    twice = RO.milestone_register(first, roster, supplement.unionByName(supplement))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_missing_header_fails_naming_file_and_sheet(spark):
    bad = spark.createDataFrame([("bad.xlsx", "明细", 0, 2, ["账号", "日期", "金额"], [text("a")])], SHEET_ROWS)
    with pytest.raises(Exception, match="bad.xlsx.*明细"):
        W.commercial_ledger(bad).collect()


def test_cohort_roster_label_rules(spark):
    h = ["类型", "ID"]
    rows = spark.createDataFrame(
        [("r.xlsx", "2018.09", 0, 2, h, [text("18A"), text("a")]), ("r.xlsx", "2018.09", 0, 3, h, [text("18B"), text("b")]),
         ("r.xlsx", "2018.09", 0, 4, h, [text("18A"), text("c")]), ("r.xlsx", "2018.09", 0, 5, h, [text("17"), text("d")]),
         ("r.xlsx", "2018.09", 0, 6, h, [num(18), text("e")]), ("r.xlsx", "notes", 1, 2, h, [text("18A"), text("z")])],
        SHEET_ROWS,
    )
    assert {r.alias for r in RO.cohort_roster(rows).collect()} == {"b"}
    assert {r.alias for r in RO.cohort_roster(rows, labels="all").collect()} == {"a", "b", "c"}
