"""Payments, successions, gaps and activity on small built tables, against plain restatements."""

import datetime as dt
import random
import re
from collections import defaultdict

from revdesk import jobs
from revdesk.operators.similar import SHORT, nearest_keys
from revdesk.plans.coverage import active_accounts_rolling, daily_activity
from revdesk.plans.succession import succession_groups
from revdesk.schemas import ACCOUNT_MIGRATIONS, ACCOUNTS


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelled(rng: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é号"[rng.randrange(2)]]) + text[at + rng.randrange(2) :]
    return text


def test_nearest_keys_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    known = {"".join(rng.choices("ab号c", k=rng.choice([1, 2, 5, 9, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, 60]))) for _ in range(120)}
    typed = {misspelled(rng, rng.choice(sorted(known)), rng.randrange(4)) for _ in range(300)} - {""}
    got = {
        r["key"]: (r["nearest"], r["distance"])
        for r in nearest_keys(spark.createDataFrame([(x,) for x in typed], "key string"), spark.createDataFrame([(x,) for x in known], "key string")).collect()
    }
    want = {}
    for x in typed:
        near = defaultdict(list)
        for y in known:
            near[edits(x, y)].append(y)
        if min(near) <= 2:
            keys = near[min(near)]
            want[x] = (keys[0] if len(keys) == 1 else None, min(near))
    assert got == want
    assert {d for _, d in want.values()} == {0, 1, 2} and any(k is None for k, _ in want.values())
    assert any(len(x) > SHORT and d > 0 for x, (_, d) in want.items())


def test_signatures_are_never_broadcast(spark):
    keys = spark.createDataFrame([("abcdef",), ("abcdxx",)], "key string")
    near = nearest_keys(keys, keys.where("key = 'abcdef'"))
    assert len(near.collect()) == 2
    # A key has up to hundreds of signatures, which the planner's estimate leaves out.
    assert set(re.findall(r"(\w+Join) \[signature#", near._jdf.queryExecution().toString())) == {"SortMergeJoin"}


def test_receivables_never_broadcast_the_payments(spark, data_root):
    owed = jobs.deal_receivables(spark, f"{data_root}/sf0.001", "2019-03-10")
    assert owed.collect()
    joins = re.findall(r"(\w+Join) \[key#\d+\], \[key#\d+\], (?:Inner|LeftOuter)", owed._jdf.queryExecution().toString())
    assert set(joins) == {"SortMergeJoin"}


def test_chains_circles_and_shared_aliases_are_one_group(spark):
    accounts = spark.createDataFrame(
        [("d", None, " Name ", 0, 0), ("e", None, "name", 0, 0), ("f", None, "", 0, 0), ("g", None, None, 0, 0)], ACCOUNTS
    )
    moves = [("b", "a"), ("c", "b"), ("c", "d"), ("a", "c"), ("a", "c"), ("h", "h"), ("i", None), (None, "j"), (None, None)]
    migrations = spark.createDataFrame([(n, None, *m, None) for n, m in enumerate(moves)], ACCOUNT_MIGRATIONS)
    groups = {r["account_id"]: r["group_id"] for r in succession_groups(accounts, migrations).collect()}
    assert groups == {**dict.fromkeys("abcde", "a"), **{x: x for x in "fghij"}}


def test_rolling_accounts_are_close_to_exact_counts(spark):
    first, rng = dt.date(2018, 1, 1), random.Random(3)
    rows = [(f"a{rng.randrange(3000)}", first + dt.timedelta(days=rng.randrange(-60, 40)), rng.choice([5, 5, 0, None])) for _ in range(40000)]
    rows += rows[:500]
    stats = spark.createDataFrame(rows, "account_id string, ref_date date, income long")
    got = active_accounts_rolling(daily_activity(stats), first, first + dt.timedelta(days=139)).collect()
    assert [r["biz_date"] for r in sorted(got)] == [first + dt.timedelta(days=n) for n in range(140)]
    days = defaultdict(set)
    for account, day, income in rows:
        if income:
            days[day].add(account)
    for r in got:
        for n in (7, 28, 90):
            exact = len(set().union(*(days[r["biz_date"] - dt.timedelta(days=k)] for k in range(n))))
            assert abs(r[f"active_{n}"] - exact) <= 0.05 * exact


def test_report_as_known_equals_a_report_on_the_rows_loaded_by_then(spark, sf001):
    known = {(r["as_of"], r["line_no"]): r for r in jobs.payback_report_as_known(spark, sf001).collect()}
    from pyspark.sql import functions as F

    from revdesk.plans import report as R
    from revdesk.sources.tables import DeskTables

    t, day = DeskTables(spark, sf001), dt.date(2019, 3, 5)
    loaded = F.col("fetched_at") < F.lit("2019-03-07 00:00:00").cast("timestamp_ntz")
    t.follower_daily, t.ad_stats = t.follower_daily.where(loaded), t.ad_stats.where(loaded)
    for r in R.payback_lines(jobs._line_daily(t), t.report_costs, [day]).collect():
        got = known[day, r["line_no"]]
        assert [got[c] for c in ("total", "day_income", "month_income", "avg_day")] == [r[c] for c in ("total", "day_income", "month_income", "avg_day")]
    assert any(r["restated"] for r in known.values())
