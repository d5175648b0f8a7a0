"""Per-key picks on built rows with a hot key, ties, NULLs and repeats, against a brute force."""

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from revdesk.operators.latest import earliest_per_key, latest_per_key


def _rows(seed=11):
    rnd = random.Random(seed)
    base = dt.datetime(2019, 3, 1)
    rows = []
    for i in range(3000):
        # One account holds a third of all rows; the rest spread over 40 accounts.
        acct = "hot" if i % 3 == 0 else f"a{rnd.randrange(40)}"
        day = dt.date(2019, 3, 1 + rnd.randrange(5))
        fetched = base + dt.timedelta(hours=rnd.randrange(4))  # few load times, so ties are common
        views = None if rnd.random() < 0.1 else rnd.randrange(50)
        clicks = rnd.randrange(5)
        rows.append((acct, day, fetched, views, clicks))
    rows += rows[:200]  # repeated rows
    return rows


def _nulls_low(v):
    return (v is not None, v if v is not None else 0)


def test_latest_per_key_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "account_id string, ref_date date, fetched_at timestamp_ntz, views bigint, clicks bigint")
    got = {
        (r.account_id, r.ref_date): (r.fetched_at, r.views, r.clicks)
        for r in latest_per_key(df.repartition(8), ["account_id", "ref_date"], "fetched_at", ["views", "clicks"]).collect()
    }
    want = {}
    for acct, day, fetched, views, clicks in rows:
        cand = (fetched, views, clicks)
        cur = want.get((acct, day))
        if cur is None or tuple(map(_nulls_low, cand)) > tuple(map(_nulls_low, cur)):
            want[(acct, day)] = cand
    assert got == want


def test_earliest_per_key_puts_missing_times_last(spark):
    rows = [
        ("x", None, 1), ("x", dt.datetime(2019, 3, 2), 2), ("x", dt.datetime(2019, 3, 1), 3),
        ("y", None, 4), ("y", None, 5),
        ("z", dt.datetime(2019, 3, 1), 6), ("z", dt.datetime(2019, 3, 1), 6),
    ]
    df = spark.createDataFrame(rows, "alias string, t timestamp_ntz, msg bigint")
    got = {r.alias: r.msg for r in earliest_per_key(df, ["alias"], ["t", "msg"], ["msg"]).collect()}
    assert got == {"x": 3, "y": 4, "z": 6}


def test_hot_key_is_combined_before_the_shuffle(spark):
    df = spark.createDataFrame(_rows(), "account_id string, ref_date date, fetched_at timestamp_ntz, views bigint, clicks bigint")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        latest_per_key(df, ["account_id", "ref_date"], "fetched_at", ["views"]).explain()
    plan = out.getvalue()
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max")
    hot = df.filter(F.col("account_id") == "hot").count()
    assert hot * 3 >= df.count() - 200
