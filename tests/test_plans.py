"""Plan checks: no Python in the hot path, no cartesian joins, filters reach the scan."""

import contextlib
import io

import pytest

from revdesk import jobs

BATCH_JOBS = [
    "commercial_ledger", "novel_ledger", "dispatch_ledger", "ad_history", "workbook_scan", "cohort_roster",
    "first_milestone", "milestone_register", "post_milestone_income", "excluded_deals", "ad_slot_pairs", "ad_income",
    "ad_income_with_history", "ad_stats_latest", "follower_validation", "ad_stats_validation", "payback_report",
    "payback_report_series", "break_even_dates", "account_daily_revenue", "channel_daily_revenue",
    "ad_income_anomalies", "ad_income_forecast", "top_ad_accounts", "approx_deal_amount_quantiles",
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.commercial_ledger(spark, sf001))
    assert "PushedFilters: [IsNotNull(sheet_index), EqualTo(sheet_index,0)]" in plan
    assert "row_index:int,headers" in plan and "sheet_index:int,row_index" in plan
    plan = _plan(jobs.ad_income(spark, sf001))
    assert "GreaterThanOrEqual(ref_date,2018-09-01)" in plan
    plan = _plan(jobs.first_milestone(spark, sf001))
    assert "EqualTo(title," in plan and "content" not in plan


def test_range_join_is_an_equi_join(spark, sf001):
    plan = _plan(jobs.post_milestone_income(spark, sf001, "2019-03-10"))
    assert "NestedLoop" not in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan)
