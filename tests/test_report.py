"""Payback report on a hand-computed case, both month rules, and its invariants."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from revdesk.plans import report as R
from revdesk.schemas import REPORT_COSTS

D = decimal.Decimal
AS_OF = dt.date(2019, 3, 10)


@pytest.fixture()
def ledgers(spark):
    novel = spark.createDataFrame(
        [("一", dt.date(2019, 3, 10), D("100")), ("二", dt.date(2019, 3, 1), D("50")),
         ("一二", dt.date(2019, 2, 1), D("10")), ("x", dt.date(2019, 3, 5), D("40"))],
        "source_tag string, biz_date date, amount decimal(18,2)",
    )
    ads = spark.createDataFrame(
        [(dt.date(2018, 9, 1), None), (dt.date(2019, 3, 9), D("15.50")), (dt.date(2019, 3, 10), None),
         (dt.date(2019, 3, 10), None)],
        "biz_date date, total_income decimal(18,2)",
    )
    dispatch = spark.createDataFrame([(dt.date(2019, 3, 10), D("30"))], "biz_date date, amount decimal(18,2)")
    costs = spark.createDataFrame(
        [(1, "novel", D("400")), (2, "novel batch 1", D("220")), (3, "novel batch 2", D("120")), (4, "ads", D("62")),
         (5, "not operating", D("38")), (7, "dispatch", D("100"))],
        REPORT_COSTS,
    )
    return R.line_daily(R.report_ledger(novel, ads, dispatch)), costs


def _rows(df):
    return {r["line_no"]: r for r in df.collect()}


def test_payback_report_hand_case(ledgers):
    daily, costs = ledgers
    got = _rows(R.payback_lines(daily, costs, [AS_OF]))
    want = {
        1: (400, 200, 100, 190, 19, 0.5),
        2: (220, 110, 100, 100, 10, 0.5),
        3: (120, 60, 0, 50, 5, 0.5),
        4: (62, 15.5, 0, 15.5, 1.55, 0.25),
        6: (500, 215.5, 100, 205.5, 20.55, 215.5 / 500),
        7: (100, 30, 30, 30, 3, 0.3),
        8: (600, 245.5, 130, 235.5, 23.55, 245.5 / 600),
    }
    assert sorted(got) == list(range(1, 9))
    for line, (cost, total, day, month, avg, payback) in want.items():
        r = got[line]
        assert (float(r.cost), float(r.total), float(r.day_income), float(r.month_income)) == (cost, total, day, month)
        assert r.avg_day == pytest.approx(avg) and r.payback == pytest.approx(payback)
    five = got[5]
    assert (float(five.cost), five.total, five.day_income, five.month_income, five.avg_day, five.payback) == (
        38, None, None, None, None, 0.0)
    assert [r.line for r in R.payback_lines(daily, costs, [AS_OF]).collect()][:3] == ["novel", "novel batch 1", "novel batch 2"]


def test_month_to_date_rule(ledgers):
    daily, costs = ledgers
    got = _rows(R.payback_lines(daily, costs, [AS_OF], month_scope="month_to_date"))
    assert float(got[1].month_income) == 190  # nothing after the report date in this case
    got_late = _rows(R.payback_lines(daily, costs, [dt.date(2019, 3, 4)], month_scope="month_to_date"))
    assert float(got_late[1].month_income) == 50
    got_moy = _rows(R.payback_lines(daily, costs, [dt.date(2019, 3, 4)]))
    assert float(got_moy[1].month_income) == 190


def test_series_matches_single_reports(ledgers):
    daily, costs = ledgers
    series = R.payback_lines(daily, costs, (dt.date(2019, 3, 1), dt.date(2019, 3, 12)))
    assert series.count() == 12 * 8
    for day in (dt.date(2019, 3, 1), dt.date(2019, 3, 10), dt.date(2019, 3, 12)):
        one = {tuple(r) for r in R.payback_lines(daily, costs, [day]).collect()}
        part = {tuple(r) for r in series.filter(F.col("as_of") == F.lit(day)).collect()}
        assert one == part


def test_subtotals_add_up(spark, sf001):
    from revdesk import jobs

    rows = _rows(jobs.payback_report(spark, sf001, "2019-03-10"))
    for m in ("total", "day_income", "month_income"):
        assert rows[6][m] == rows[1][m] + rows[4][m]
        assert rows[8][m] == rows[1][m] + rows[4][m] + rows[7][m]
    assert rows[8].cost == rows[1].cost + rows[4].cost + rows[5].cost + rows[7].cost


def test_text_date_fails_the_report(spark):
    novel = spark.createDataFrame([("一", None, "2019-03-05", D("5"))], "source_tag string, biz_date date, date_text string, amount decimal(18,2)")
    empty_ads = spark.createDataFrame([], "biz_date date, total_income decimal(18,2)")
    empty_dispatch = spark.createDataFrame([], "biz_date date, amount decimal(18,2)")
    with pytest.raises(Exception, match="text date"):
        R.line_daily(R.report_ledger(novel, empty_ads, empty_dispatch)).collect()


def test_break_even_hand_case(ledgers):
    daily, costs = ledgers
    got = _rows(R.break_even_dates(daily, costs.filter("line_no <> 7").unionByName(
        costs.sparkSession.createDataFrame([(7, "dispatch", D("30"))], REPORT_COSTS))))
    assert got[7].break_even_date == dt.date(2019, 3, 10)
    assert got[1].break_even_date is None and float(got[1].revenue_to_date) == 200
    assert got[5].break_even_date is None
