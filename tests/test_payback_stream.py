"""The incremental payback report against full runs on the rows read so far."""

import os
import shutil

import pyarrow.parquet as pq

from revdesk import jobs
from revdesk.streaming import payback

TABLES = ("follower_daily", "ad_stats")


def test_every_restart_continues_where_the_last_run_ended(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(payback, "MERGE_EVERY", 2)
    landing, so_far, target = f"{scratch}/landing", f"{scratch}/so-far", f"{scratch}/report"
    for folder in (landing, so_far):
        os.mkdir(folder)
        for name in ("accounts", "roster_sheets", "report_sheets", "report_costs"):
            shutil.copy(f"{sf001}/{name}.parquet", folder)
    tables = {name: pq.read_table(f"{sf001}/{name}.parquet") for name in TABLES}
    parts = 6
    for run, upto in enumerate((1, 4, parts)):
        for name, table in tables.items():
            # Every part holds rows of all dates, so later ones revise and complete earlier ones; followers come late.
            first = 0 if run == 0 else (1, 4)[run - 1]
            for part in range(first, upto):
                rows = list(range(part, table.num_rows, parts))
                pq.write_table(table.take(rows), f"{landing}/{name}-{part if name == 'ad_stats' else parts - part}.parquet")
            pq.write_table(table.take([i for part in range(upto) for i in range(part, table.num_rows, parts)]), f"{so_far}/{name}.parquet")
        got = jobs.payback_report_incremental(spark, landing, "2019-03-10", target, max_files=1, glob="{name}-*.parquet")
        assert sorted(got.collect()) == sorted(jobs.payback_report(spark, so_far, "2019-03-10").select(*got.columns).collect())
    assert len(os.listdir(f"{target}/days")) <= 4
