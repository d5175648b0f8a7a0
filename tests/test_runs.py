"""Restartable runs: the incremental extract survives a stop, the daily run never duplicates."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from compare import duck_connection, duck_rows, spark_rows
from revdesk import jobs
from revdesk.plans import runs as RU
from revdesk.schemas import AD_STATS, FOLLOWER_DAILY
from revdesk.sources.tables import DeskTables


def test_extract_survives_a_stop(spark, sf001, scratch):
    t = DeskTables(spark, sf001)
    lake, state = f"{scratch}/lake", f"{scratch}/marks"
    table = t.ad_stats
    first, last = table.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    cuts = RU.quarter_cutoffs(first, last)
    RU.extract_increment(spark, table, "ad_stats", lake, state, cuts[0])
    # A run that is stopped after writing rows but before storing its mark.
    mark = RU.high_water_mark(spark, state, "ad_stats")
    table.filter((F.col("fetched_at") > F.lit(mark)) & (F.col("fetched_at") <= F.lit(cuts[2]))).write.partitionBy(
        "ref_date").parquet(f"{lake}/ad_stats/load_batch=stopped")
    for c in cuts[1:]:
        RU.extract_increment(spark, table, "ad_stats", lake, state, c)
    # Rerunning with an old cut-off adds nothing.
    assert RU.extract_increment(spark, table, "ad_stats", lake, state, cuts[1]) is None
    got = spark_rows(RU.read_lake(spark, lake, state, "ad_stats", AD_STATS))
    assert got == spark_rows(table)


def test_extract_job_counts(spark, sf001):
    con = duck_connection(sf001)
    want = duck_rows(con, "SELECT 'follower_daily', ref_date, count(*) FROM follower_daily GROUP BY 2 "
                          "UNION ALL SELECT 'ad_stats', ref_date, count(*) FROM ad_stats GROUP BY 2")
    assert spark_rows(jobs.incremental_stats_extract(spark, sf001)) == want
    assert FOLLOWER_DAILY.fieldNames()[0] == "account_id"


def test_daily_run_twice_and_after_stop(spark, sf001, scratch):
    out = f"{scratch}/out"
    t = DeskTables(spark, sf001)
    as_of = dt.date(2019, 3, 10)
    # A run stopped after its first output.
    RU.daily_report_run(t, out, as_of, outputs=("milestones",))
    first = {r.output: r.row_count for r in RU.daily_report_run(t, out, as_of).collect()}
    again = {r.output: r.row_count for r in RU.daily_report_run(t, out, as_of).collect()}
    assert first == again and set(first) == {"milestones", "eligible_deals", "payback_report"}
    assert first["payback_report"] == 8
    assert spark.read.parquet(f"{out}/eligible_deals").count() == first["eligible_deals"]
    assert spark.read.parquet(f"{out}/milestones").count() == first["milestones"]
    other = dt.date(2019, 3, 9)
    RU.daily_report_run(t, out, other)
    dates = {r.as_of for r in spark.read.parquet(f"{out}/payback_report").select("as_of").distinct().collect()}
    assert dates == {as_of, other}
    csv = spark.read.option("header", True).csv(f"{out}/eligible_deals_csv").first()
    assert len(csv.biz_date) == 10 and csv.biz_date[4] == "/"


def test_strict_run_stops_before_writing(spark, sf001, scratch):
    out = f"{scratch}/out"
    t = DeskTables(spark, sf001)
    status = jobs.milestone_coverage(spark, sf001).first().status
    if status == "equal":
        pytest.skip("coverage is complete in these tables")
    with pytest.raises(RU.CoverageError):
        RU.daily_report_run(t, out, dt.date(2019, 3, 10), strict=True)
    from revdesk.session import read_parquet_or_none

    assert read_parquet_or_none(spark, f"{out}/milestones") is None


def test_finished_run_takes_corrected_costs(spark, sf001, scratch):
    t, as_of = DeskTables(spark, sf001), dt.date(2019, 3, 10)
    RU.daily_report_run(t, scratch, as_of)
    cost = lambda: spark.read.parquet(f"{scratch}/payback_report").agg(F.sum("cost")).first()[0]
    before = cost()
    t.report_costs = t.report_costs.withColumn("cost", (F.col("cost") * 2).cast("decimal(18,2)"))
    RU.daily_report_run(t, scratch, as_of)
    assert cost() == 2 * before


def test_date_without_deals_replaces_earlier_rows(spark, sf001, scratch):
    t, as_of = DeskTables(spark, sf001), dt.date(2019, 3, 10)
    RU.daily_report_run(t, scratch, as_of, outputs=("eligible_deals",))
    assert spark.read.parquet(f"{scratch}/eligible_deals").count() > 0
    t.deal_sheets = t.deal_sheets.limit(0)
    log = RU.daily_report_run(t, scratch, as_of, outputs=("eligible_deals",)).collect()
    assert [r.row_count for r in log] == [0] and spark.read.parquet(f"{scratch}/eligible_deals").count() == 0


def test_extract_keeps_every_row_in_any_time_zone(spark, sf001, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        table = DeskTables(spark, sf001).ad_stats
        for cutoff in RU.quarter_cutoffs(*table.agg(F.min("fetched_at"), F.max("fetched_at")).first()):
            RU.extract_increment(spark, table, "ad_stats", f"{scratch}/lake", f"{scratch}/marks", cutoff)
        assert RU.read_lake(spark, f"{scratch}/lake", f"{scratch}/marks", "ad_stats", AD_STATS).count() == table.count()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_ledgers_are_written(spark, sf001, scratch):
    jobs.write_ledgers(spark, sf001, scratch)
    jobs.write_payback_report(spark, sf001, f"{scratch}/report", "2019-03-10")
    assert spark.read.parquet(f"{scratch}/commercial_ledger").count() == jobs.commercial_ledger(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/report").count() == 8
