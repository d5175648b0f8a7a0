"""Approximate aggregates within their error bounds, anomalies against a brute force,
forecasts against their acceptance rule."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from revdesk import jobs
from revdesk.plans import ads as A
from revdesk.plans import curated as CU
from revdesk.plans import estimates as E
from revdesk.plans.duckdb_sql import AD_LATEST, FOLLOWER_LATEST, LEDGER
from revdesk.plans.report import REPORT_LINES
from revdesk.schemas import FOLLOWER_DAILY
from revdesk.sources.tables import DeskTables


def _exact_quantile(values, q):
    """Smallest v with at least q*n values <= v."""
    s = sorted(values)
    k = max(math.ceil(q * len(s)), 1)
    return s[k - 1]


def _close(approx, exact, rel=0.05, absolute=0.0):
    return abs(approx - exact) <= max(rel * abs(exact), absolute)


def test_distinct_estimates(spark, sf001):
    con = duck_connection(sf001)
    exact = dict(con.execute(
        "SELECT date_trunc('month', ref_date)::DATE, count(DISTINCT account_id) FROM ad_stats WHERE income > 0 GROUP BY 1").fetchall())
    got = {r.month: r.approx_accounts for r in jobs.approx_active_ad_accounts_monthly(spark, sf001).collect()}
    assert set(got) == set(exact) and all(_close(got[m], exact[m]) for m in exact)
    exact = dict(con.execute(f"SELECT date_trunc('month', biz_date)::DATE, count(DISTINCT alias) FROM ({LEDGER}) "
                             "WHERE alias IS NOT NULL AND biz_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.approx_aliases for r in jobs.approx_deal_aliases_monthly(spark, sf001).collect()}
    assert set(got) == set(exact) and all(_close(got[m], exact[m]) for m in exact)


def test_quantile_estimates(spark, sf001):
    con = duck_connection(sf001)
    deals = con.execute(f"SELECT date_trunc('month', biz_date)::DATE m, amount::DOUBLE AS amount FROM ({LEDGER}) "
                        "WHERE amount IS NOT NULL AND biz_date IS NOT NULL").df()
    for r in jobs.approx_deal_amount_quantiles(spark, sf001).collect():
        vals = deals[deals.m == pd.Timestamp(r.month)].amount.tolist()
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _close(got, _exact_quantile(vals, q))
    ads = con.execute(f"SELECT pos_type, income / 100.0 x FROM ({AD_LATEST}) WHERE pos_type IN (1, 4) AND income IS NOT NULL").df()
    for r in jobs.approx_daily_ad_income_quantiles(spark, sf001).collect():
        vals = sorted(ads[ads.pos_type == r.pos_type].x.tolist())
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = _exact_quantile(vals, q)
            assert _close(got, exact, absolute=0.01 if exact < 0.2 else 0.0)
    f = con.execute(f"SELECT cumulate_user::DOUBLE v FROM ({FOLLOWER_LATEST}) WHERE ref_date = DATE '2019-03-10' AND cumulate_user IS NOT NULL").df().v.tolist()
    r = jobs.approx_follower_quantiles(spark, sf001, "2019-03-10").first()
    assert r.n == len(f)
    for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert _close(got, _exact_quantile(f, q))


def _daily_income(spark, data_dir):
    t = DeskTables(spark, data_dir)
    return A.daily_account_income(CU.ad_stats_latest(t.ad_stats))


def test_anomalies_match_brute_force(spark, sf001):
    daily = _daily_income(spark, sf001).toPandas()
    daily["x"] = daily.income.astype(float)
    want = set()
    for acct, g in daily.groupby("account_id"):
        by_day = dict(zip(g.biz_date, g.x))
        for d, x in by_day.items():
            base = [by_day[d - dt.timedelta(days=k)] for k in range(1, 29) if d - dt.timedelta(days=k) in by_day]
            if len(base) < 7:
                continue
            med = pd.Series(base).median()
            mad = pd.Series([abs(v - med) for v in base]).median()
            if mad > 0 and abs((x - med) / (1.4826 * mad)) > 5:
                want.add((acct, d))
    got = {(r.account_id, r.biz_date) for r in jobs.ad_income_anomalies(spark, sf001).collect()}
    assert got == want and len(want) > 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_beats_mean_baseline(spark, sf001, odd, which):
    data_dir = sf001 if which == "sf0.01" else odd
    daily = _daily_income(spark, data_dir).withColumn("x", F.col("income").cast("double"))
    fc = jobs.ad_income_forecast(spark, data_dir, "2019-03-10")
    assert fc.filter(F.col("predicted").isNull() | (F.col("predicted") < 0)).count() == 0
    assert fc.select("biz_date").distinct().count() == 21
    base = daily.filter(F.col("biz_date").between("2019-02-11", "2019-03-10")).groupBy("account_id").agg(F.avg("x").alias("mean"))
    actual = daily.filter(F.col("biz_date") > "2019-03-10")
    r = fc.join(actual, ["account_id", "biz_date"]).join(base, "account_id").agg(
        F.avg(F.abs(F.col("predicted") - F.col("x"))).alias("mae"), F.avg(F.abs(F.col("mean") - F.col("x"))).alias("mae_base")
    ).first()
    assert r.mae <= r.mae_base


def test_churn_forecast_tells_losing_from_growing_accounts(spark):
    """Made-up accounts: eight weeks of daily movements decide the sign of the following weeks."""
    start, as_of = dt.date(2018, 12, 17), dt.date(2019, 2, 10)
    # Net followers a day as (first day, change a day).
    trends = {"loses": (-5, 0), "grows": (5, 0), "turns_down": (27, -1), "turns_up": (-27, 1)}
    rows = [
        (name, start + dt.timedelta(days=k), 1000, max(0, first + step * k), max(0, -(first + step * k)), dt.datetime(2019, 3, 1))
        for name, (first, step) in trends.items()
        for k in range((as_of - start).days + 1)
    ]
    no_ads = spark.createDataFrame([], "account_id string, biz_date date, income decimal(18,2)")
    no_notices = spark.createDataFrame([], "account_id string")
    got = E.follower_churn_forecast(spark.createDataFrame(rows, FOLLOWER_DAILY), no_ads, no_notices, as_of).collect()
    assert {r.account_id: r.churn_risk for r in got} == {"loses": True, "grows": False, "turns_down": True, "turns_up": False}


def test_clusters_separate_accounts_by_channel(spark, scratch):
    """Made-up aliases that live on one channel each, steadily, with small differences in size."""
    channels = ("novel", "ads", "commercial")
    rows = [
        (f"{channel}{i}", dt.date(2018, month, 1), *[100.0 + i if c == channel else 0.0 for c in channels], 100.0 + i)
        for channel in channels for i in range(6) for month in range(7, 13)
    ]
    monthly = spark.createDataFrame(rows, "alias string, month date, novel double, ads double, commercial double, total double")
    got = E.account_income_clusters(monthly, k=3).collect()
    clusters = {c: {r.cluster for r in got if r.alias.startswith(c)} for c in channels}
    assert len(got) == 18 and all(len(x) == 1 for x in clusters.values())
    assert len(set.union(*clusters.values())) == 3


def test_month_end_forecast_has_every_line_and_its_subtotals(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2019, 3, 1), 10.0), (1, dt.date(2018, 3, 9), 4.0), (4, dt.date(2019, 3, 10), 20.0), (7, dt.date(2019, 3, 11), 99.0)],
        "line_no int, biz_date date, amount double",
    )
    rows = {r.line_no: r for r in E.month_end_revenue_forecast(daily, REPORT_LINES, dt.date(2019, 3, 10)).collect()}
    assert {n: float(r.month_to_date) for n, r in rows.items()} == {1: 10, 2: 0, 3: 0, 4: 20, 5: 0, 6: 30, 7: 0, 8: 30}
    assert rows[8].projected_month == 93 and rows[8].prior_year_month == 4 and rows[6].line == "acquisition subtotal"
