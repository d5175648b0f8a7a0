"""Streams over files arriving out of order, in several batches, with restarts."""

import os
import time

import pytest
from pyspark.sql import functions as F

from compare import duck_connection, duck_rows, spark_rows
from revdesk import jobs
from revdesk.operators.merge import KEEP_COMMITS, read_current, upsert_latest
from revdesk.plans import workbooks as W
from revdesk.plans.duckdb_sql import AD_INCOME_DAILY, AD_LATEST, FOLLOWER_LATEST, UPGRADE_NOTICES
from revdesk.schemas import SHEET_FOLDERS
from revdesk.session import read_parquet_or_none
from revdesk.sources.tables import DeskTables
from revdesk.streaming import curated as SC
from revdesk.streaming import notices as SN
from revdesk.streaming import workbooks as SW

ORDER = {"ad_stats": "fetched_at DESC", "follower_daily": "fetched_at DESC", "notifications": "msg_id DESC"}


def _land(con, table, folder, parts, which, order=None, split=None):
    """Write chunks ``which`` of the table, split in ``parts`` by ``order`` (or by ``split``)."""
    os.makedirs(folder, exist_ok=True)
    order = order or ORDER.get(table)
    chunk = f"hash({split}) % {parts}" if split else f"ntile({parts}) OVER (ORDER BY {order}) - 1"
    for i in which:
        con.execute(
            f"COPY (SELECT * EXCLUDE (_t) FROM (SELECT *, {chunk} AS _t FROM {table}) "
            f"WHERE _t = {i}) TO '{folder}/{table}-{i}.parquet' (FORMAT parquet)"
        )


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001)


def test_ad_stats_latest_stream_with_restart(spark, con, scratch):
    land = f"{scratch}/land"
    # Newest rows land first, so revisions arrive before the rows they revise.
    _land(con, "ad_stats", land, 4, [0, 1])
    target, ckpt = f"{scratch}/latest", f"{scratch}/ckpt"
    SC.ad_stats_latest_stream(spark, land, target, ckpt, quarantine=f"{scratch}/q", max_files=1, glob="*.parquet")
    _land(con, "ad_stats", land, 4, [2, 3])
    SC.ad_stats_latest_stream(spark, land, target, ckpt, quarantine=f"{scratch}/q", max_files=1, glob="*.parquet")
    got = spark_rows(read_current(spark, target).select("account_id", "ref_date", "pos_type", "view_count", "click_count", "income", "fetched_at"))
    assert got == duck_rows(con, AD_LATEST)
    assert read_current(spark, f"{scratch}/q").filter(F.col("pos_type").isNotNull()).count() == 0


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    batch = DeskTables(spark, sf001).follower_daily
    target = f"{scratch}/latest"
    SC.curate_follower_batch(batch, target)
    first = spark_rows(read_current(spark, target))
    SC.curate_follower_batch(batch, target)
    assert spark_rows(read_current(spark, target)) == first


def test_replaced_versions_go_once_their_readers_are_done(spark, scratch):
    target = f"{scratch}/curated"

    def upsert(at, days):
        rows = spark.range(days).selectExpr("1 AS k", "date_add(DATE'2019-01-01', CAST(id AS int)) AS day", f"{at} AS v", f"{at} AS at")
        upsert_latest(rows.selectExpr("k", "day", "v", "at"), target, ["k", "day"], "at", ["v"], "day")

    upsert(0, 3)
    for at in range(1, KEEP_COMMITS):
        upsert(at, 2)
    reader = read_current(spark, target)
    for at in range(KEEP_COMMITS, 3 * KEEP_COMMITS):
        if at == 2 * KEEP_COMMITS - 1:
            assert sorted(r.v for r in reader.collect()) == [0, KEEP_COMMITS - 1, KEEP_COMMITS - 1]
        upsert(at, 2)
    assert sorted(r.v for r in read_current(spark, target).collect()) == [0, 3 * KEEP_COMMITS - 1, 3 * KEEP_COMMITS - 1]
    # The first version still holds the third day.
    assert len(os.listdir(f"{target}/versions")) <= KEEP_COMMITS + 2


def test_follower_stream_matches_latest(spark, con, scratch):
    land = f"{scratch}/land"
    _land(con, "follower_daily", land, 3, [0, 1, 2])
    target = f"{scratch}/latest"
    SC.follower_daily_latest_stream(spark, land, target, f"{scratch}/ckpt", max_files=1, glob="*.parquet")
    got = spark_rows(read_current(spark, target).select("account_id", "ref_date", "cumulate_user", "new_user", "cancel_user", "fetched_at"))
    assert got == duck_rows(con, FOLLOWER_LATEST)


def test_daily_ad_income_stream_replaces_revised_days(spark, con, scratch):
    land = f"{scratch}/land"
    _land(con, "ad_stats", land, 3, [0], order="fetched_at ASC")
    latest, daily, ckpt = f"{scratch}/latest", f"{scratch}/daily", f"{scratch}/ckpt"
    SC.ad_income_daily_stream(spark, land, latest, daily, ckpt, max_files=1, glob="*.parquet")
    _land(con, "ad_stats", land, 3, [1, 2], order="fetched_at ASC")
    SC.ad_income_daily_stream(spark, land, latest, daily, ckpt, max_files=1, glob="*.parquet")
    got = spark_rows(read_current(spark, daily).select(*SC.DAILY_COLUMNS))
    assert got == duck_rows(con, AD_INCOME_DAILY)


def test_upgrade_notice_stream_late_earlier_notice(spark, con, scratch):
    land = f"{scratch}/land"
    # Latest notices land first; earlier ones arrive late and must win.
    order = "update_time DESC NULLS FIRST"
    _land(con, "notifications", land, 3, [0], order=order)
    target, ckpt = f"{scratch}/first", f"{scratch}/ckpt"
    SN.upgrade_notice_stream(spark, land, target, ckpt, max_files=1, glob="*.parquet")
    _land(con, "notifications", land, 3, [1, 2], order=order)
    SN.upgrade_notice_stream(spark, land, target, ckpt, max_files=1, glob="*.parquet")
    got = spark_rows(SN.read_first_notices(spark, target))
    assert got == duck_rows(con, UPGRADE_NOTICES)


def test_workbook_ingest_once_per_file(spark, sf001, con, scratch):
    land = f"{scratch}/land"
    # Whole workbooks land together.
    _land(con, "deal_sheets", land, 2, [0, 1], split="file_name")
    cells, files, ckpt = f"{scratch}/cells", f"{scratch}/files", f"{scratch}/ckpt"
    SW.ingest_folder(spark, land, "deals", "deal_sheets", cells, files, ckpt, max_files=1, glob="*.parquet")
    before = spark_rows(SW.read_cells(spark, cells))
    # The same workbooks land again under the same names: nothing is added.
    con.execute(f"COPY (SELECT * FROM deal_sheets) TO '{land}/deal_sheets-again.parquet' (FORMAT parquet)")
    SW.ingest_folder(spark, land, "deals", "deal_sheets", cells, files, ckpt, max_files=1, glob="*.parquet")
    after = spark_rows(SW.read_cells(spark, cells))
    assert after == before
    want = spark_rows(W.workbook_cells(DeskTables(spark, sf001).deal_sheets.withColumn("folder", F.lit("deals"))))
    assert after == want


def test_workbook_ingest_job_matches_scan(spark, sf001):
    assert spark_rows(jobs.workbook_ingest_stream(spark, sf001)) == spark_rows(jobs.workbook_scan(spark, sf001))


def test_old_files_landing_after_a_restart_are_read(spark, con, scratch):
    land, target, ckpt = f"{scratch}/land", f"{scratch}/latest", f"{scratch}/ckpt"
    _land(con, "follower_daily", land, 2, [0])
    SC.follower_daily_latest_stream(spark, land, target, ckpt, glob="*.parquet")
    _land(con, "follower_daily", land, 2, [1])
    month_ago = time.time() - 30 * 86400
    os.utime(f"{land}/follower_daily-1.parquet", (month_ago, month_ago))
    SC.follower_daily_latest_stream(spark, land, target, ckpt, glob="*.parquet")
    got = spark_rows(read_current(spark, target).select("account_id", "ref_date", "cumulate_user", "new_user", "cancel_user", "fetched_at"))
    assert got == duck_rows(con, FOLLOWER_LATEST)


def test_two_copies_of_a_workbook_in_one_batch_count_once(spark, sf001, con, scratch):
    land = f"{scratch}/land"
    os.makedirs(land)
    for copy in ("first", "second"):
        con.execute(f"COPY deal_sheets TO '{land}/{copy}.parquet' (FORMAT parquet)")
    SW.ingest_folder(spark, land, "deals", "deal_sheets", f"{scratch}/cells", f"{scratch}/files", f"{scratch}/ckpt", glob="*.parquet")
    want = spark_rows(W.workbook_cells(DeskTables(spark, sf001).deal_sheets.withColumn("folder", F.lit("deals"))))
    assert spark_rows(SW.read_cells(spark, f"{scratch}/cells")) == want


def test_a_stop_between_write_and_commit_loses_nothing(spark, sf001, scratch, monkeypatch):
    rows, target = DeskTables(spark, sf001).follower_daily, f"{scratch}/latest"
    SC.curate_follower_batch(rows.where("day(ref_date) <= 20"), target)
    before = spark_rows(read_current(spark, target))

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr("revdesk.operators.merge.read_parquet_or_none", lambda s, path, *schema, **options: stop() if "version=" in path else read_parquet_or_none(s, path, *schema, **options))
    with pytest.raises(KeyboardInterrupt):
        SC.curate_follower_batch(rows, target)
    monkeypatch.undo()
    assert spark_rows(read_current(spark, target)) == before
    SC.curate_follower_batch(rows, target)
    SC.curate_follower_batch(rows, f"{scratch}/whole")
    assert spark_rows(read_current(spark, target)) == spark_rows(read_current(spark, f"{scratch}/whole"))


def test_two_versions_of_a_workbook_in_one_batch_leave_the_first(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/deal_sheets.parquet")
    rows = rows.where(F.col("file_name") == rows.agg(F.min("file_name")).first()[0])
    os.mkdir(f"{scratch}/landing")
    for version, part in (("first", rows.where("row_index % 3 != 0")), ("second", rows)):
        part.coalesce(1).write.parquet(f"{scratch}/{version}")
        file = next(f for f in os.listdir(f"{scratch}/{version}") if f.endswith(".parquet"))
        os.rename(f"{scratch}/{version}/{file}", f"{scratch}/landing/{version}.parquet")
        os.utime(f"{scratch}/landing/{version}.parquet", (1e9 + len(version), 1e9 + len(version)))
    SW.ingest_folder(spark, f"{scratch}/landing", "deals", "deal_sheets", f"{scratch}/cells", f"{scratch}/files", f"{scratch}/checkpoint", glob="*.parquet")
    want = W.workbook_cells(rows.where("row_index % 3 != 0").withColumn("folder", F.lit("deals"))).select(*SW.CELL_COLUMNS)
    assert sorted(map(str, SW.read_cells(spark, f"{scratch}/cells").collect())) == sorted(map(str, want.collect()))


def _in_parts(spark, data, folder, names):
    """A data folder with the named tables as folders of part files, rows dealt at random, and the others as they are."""
    os.makedirs(folder)
    for file in os.listdir(data):
        if file.removesuffix(".parquet") in names:
            spark.read.parquet(f"{data}/{file}").repartition(3).write.parquet(f"{folder}/{file}")
        else:
            os.symlink(f"{data}/{file}", f"{folder}/{file}")
    return folder


@pytest.mark.parametrize(
    "job", ["upgrade_notice_stream", "ad_stats_latest_stream", "follower_daily_latest_stream", "ad_income_daily_stream", "payback_report_incremental"]
)
def test_streams_read_tables_of_several_part_files(spark, data_root, scratch, job):
    data = f"{data_root}/sf0.001"
    parts = _in_parts(spark, data, f"{scratch}/tables", ["notifications", "ad_stats", "follower_daily"])
    run = getattr(jobs, job)
    options = {"as_of": "2019-03-10"} if job == "payback_report_incremental" else {}
    want = spark_rows(run(spark, data, **options))
    assert want and spark_rows(run(spark, parts, **options)) == want


def test_workbooks_spread_over_part_files_are_ingested_whole(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    parts = _in_parts(spark, data, f"{scratch}/tables", SHEET_FOLDERS.values())
    assert spark_rows(jobs.workbook_ingest_stream(spark, parts)) == spark_rows(jobs.workbook_scan(spark, data))
