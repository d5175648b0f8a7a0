"""Restartable batch runs: the incremental statistics extract and the daily report run."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revdesk.functions.dates import lit_date
from revdesk.functions.money import MONEY, money_sum
from revdesk.plans import ads as A
from revdesk.plans import commercial as CM
from revdesk.plans import report as R
from revdesk.plans import roster as RO
from revdesk.plans import workbooks as W
from revdesk.session import read_parquet_or_none, shared_dir
from revdesk.sources.sinks import as_of_path, write_by_as_of

# --- incremental extract ------------------------------------------------------

_MARK_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("load_batch", T.StringType()),
        T.StructField("low", T.TimestampNTZType()),
        T.StructField("high", T.TimestampNTZType()),
    ]
)


def committed_batches(spark: SparkSession, state: str, source: str) -> DataFrame | None:
    marks = read_parquet_or_none(spark, state, _MARK_SCHEMA)
    return None if marks is None else marks.filter(F.col("source") == source)


def high_water_mark(spark: SparkSession, state: str, source: str) -> _dt.datetime | None:
    """The ``fetched_at`` up to which ``source`` is committed in the lake (one small row)."""
    marks = committed_batches(spark, state, source)
    return None if marks is None else marks.agg(F.max("high")).first()[0]


def _zoneless(time: _dt.datetime) -> F.Column:
    """A date-time literal that no time zone setting shifts."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_increment(
    spark: SparkSession,
    table: DataFrame | Callable[[_dt.datetime | None, _dt.datetime], DataFrame],
    source: str,
    lake: str,
    state: str,
    cutoff: _dt.datetime,
) -> str | None:
    """Copy rows with ``mark < fetched_at <= cutoff`` into the lake, then store the new mark.

    ``table`` is the source table, or a function of ``(mark, cutoff)`` that
    returns the rows of that window (so a database can select them itself).

    Rows go to a folder named after the (mark, cutoff) batch, partitioned by
    ``ref_date``, written with overwrite; the mark is appended only after that
    write has committed.  A run stopped before its mark is stored leaves a batch
    folder that readers ignore (see :func:`read_lake`), and the rerun rewrites or
    supersedes it, so every source row lands exactly once.
    """
    mark = high_water_mark(spark, state, source)
    if mark is not None and cutoff <= mark:
        return None
    if callable(table):
        table = table(mark, cutoff)
    rows = table.filter(F.col("fetched_at") <= _zoneless(cutoff))
    if mark is not None:
        rows = rows.filter(F.col("fetched_at") > _zoneless(mark))
    low = mark.isoformat() if mark else "start"
    batch = f"{low}_{cutoff.isoformat()}".replace(":", "").replace("-", "").replace(".", "")
    rows.hint("rebalance", "ref_date").write.mode("overwrite").partitionBy("ref_date").parquet(f"{lake}/{source}/load_batch={batch}")
    spark.createDataFrame([(source, batch, mark, cutoff)], _MARK_SCHEMA).write.mode("append").parquet(state)
    return batch


def read_lake(spark: SparkSession, lake: str, state: str, source: str, schema: T.StructType) -> DataFrame:
    """Lake rows of ``source`` from committed batches only."""
    marks = committed_batches(spark, state, source)
    if marks is None:
        return spark.createDataFrame([], schema)
    # A semi-join on the partition column: Spark prunes batch folders without a
    # committed mark, and no list of batches passes through the driver.
    committed = marks.select("load_batch").distinct()
    rows = spark.read.parquet(f"{lake}/{source}").join(committed, "load_batch", "left_semi")
    return rows.select(*schema.fieldNames())


def lake_counts(spark: SparkSession, lake: str, state: str, sources: dict[str, T.StructType]) -> DataFrame:
    """Row count per source and ``ref_date`` of the committed lake rows."""
    parts = [
        read_lake(spark, lake, state, name, schema).groupBy("ref_date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"), F.col("ref_date").cast("date"), "row_count"
        )
        for name, schema in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarter_cutoffs(first: _dt.datetime, last: _dt.datetime) -> list[_dt.datetime]:
    """Cut-offs at the start of each quarter after ``first``, ending at ``last``."""
    out = []
    y, m = first.year, ((first.month - 1) // 3) * 3 + 1
    while True:
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
        c = _dt.datetime(y, m, 1)
        if c >= last:
            break
        out.append(c)
    return out + [last]


# --- daily report run ---------------------------------------------------------

_RUN_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run", T.LongType()),
    ]
)


class CoverageError(RuntimeError):
    """The roster and the upgrade dates disagree and the run is strict."""


def check_coverage(coverage: DataFrame, strict: bool) -> dict:
    row = coverage.first().asDict()
    if strict and row["status"] != "equal":
        raise CoverageError(
            f"roster coverage is {row['status']}: {row['missing_count']} aliases without an upgrade date, "
            f"{row['extra_count']} supplement aliases outside the roster"
        )
    return row


def _open_run(spark: SparkSession, runs: str, as_of: _dt.date, outputs: Sequence[str]) -> tuple[int, set[str]]:
    """(number, outputs already written) of the run to go on with: the last one if unfinished, else a new one."""
    log = read_parquet_or_none(spark, runs, _RUN_SCHEMA)
    if log is None:
        return 1, set()
    # A run logs one row per output, so these rows are few.
    last = log.filter(F.col("as_of") == lit_date(as_of)).groupBy("run").agg(F.collect_set("output")).orderBy(F.desc("run")).first()
    if last is None:
        return 1, set()
    return (last[0] + 1, set()) if set(outputs) <= set(last[1]) else (last[0], set(last[1]))


def daily_report_run(
    tables,
    out: str,
    as_of: _dt.date,
    strict: bool = False,
    ads_ledger: DataFrame | None = None,
    outputs: Sequence[str] = ("milestones", "eligible_deals", "payback_report"),
) -> DataFrame:
    """One report date: the milestones, the eligible deals and the payback report.

    The roster and the upgrade dates are built once and checkpointed, so all
    outputs read the same.  Coverage is checked before anything is written; a
    strict run stops there when aliases are missing or extra.  Each output
    replaces its own ``as_of`` folder and is then logged.  A run that was
    stopped is resumed after its last logged output; once all outputs are
    logged, the next run for the date computes them anew.  Returns the log rows
    of this run.
    """
    t = tables
    spark = t.spark
    shared_dir(spark)
    runs = f"{out}/_runs"
    run, done = _open_run(spark, runs, as_of, outputs)
    roster = RO.cohort_roster(t.roster_sheets).checkpoint()
    first = RO.first_milestone(t.notifications, t.accounts, roster).checkpoint()
    supplement = RO.supplement_rows(t.supplement_sheets)
    check_coverage(RO.milestone_coverage(roster, first, supplement), strict)
    register = RO.milestone_register(first, roster, supplement).checkpoint()

    def report() -> DataFrame:
        ads = ads_ledger
        if ads is None:
            income = A.ad_income(t.accounts, t.follower_daily, t.ad_stats, roster)
            ads = W.ad_history_rows(t.report_sheets).unionByName(income.withColumn("date_text", F.lit(None).cast("string")))
        ledger = R.report_ledger(W.novel_ledger(t.report_sheets), ads, W.dispatch_ledger(t.report_sheets, sort=False))
        return R.payback_lines(R.line_daily(ledger), t.report_costs, [as_of])

    plans = {
        "milestones": lambda: register,
        "eligible_deals": lambda: CM.post_milestone_income(W.commercial_ledger(t.deal_sheets), register, as_of),
        "payback_report": report,
    }
    for output in outputs:
        if output in done:
            continue
        write_by_as_of(plans[output](), f"{out}/{output}", as_of)
        written = spark.read.parquet(as_of_path(f"{out}/{output}", as_of))
        if output == "eligible_deals":
            write_by_as_of(written, f"{out}/eligible_deals_csv", as_of, fmt="csv", date_format="yyyy/MM/dd")
        spark.createDataFrame([(output, as_of, written.count(), run)], _RUN_SCHEMA).write.mode("append").parquet(runs)
    log = spark.read.schema(_RUN_SCHEMA).parquet(runs).filter((F.col("as_of") == lit_date(as_of)) & (F.col("run") == run))
    return log.groupBy("output", "as_of").agg(F.max("row_count").alias("row_count"))


def stored_outputs(spark: SparkSession, out: str, as_of: _dt.date) -> DataFrame:
    """(output, row_count, amount) of what is stored for one report date.

    The amount is the sum of the eligible deals and the report's grand total;
    milestones have none.
    """

    def stored(output: str) -> DataFrame:
        return spark.read.parquet(as_of_path(f"{out}/{output}", as_of))

    grand_total = F.when(F.col("line_no") == R.REPORT_LINES[-1][0], F.col("total"))
    amounts = {
        "milestones": F.max(F.lit(None).cast(MONEY)),
        "eligible_deals": money_sum("amount"),
        "payback_report": F.max(grand_total),
    }
    sums = [
        stored(output).agg(F.count(F.lit(1)).alias("row_count"), amount.cast(MONEY).alias("amount")).select(F.lit(output).alias("output"), "*")
        for output, amount in amounts.items()
    ]
    return sums[0].unionByName(sums[1]).unionByName(sums[2])


def rerun_report(before, after, out: str, as_of: _dt.date) -> DataFrame:
    """Run one report date on the tables ``before`` and again on the corrected ``after``; what the store held each time."""
    held = {}
    for run, tables in (("before", before), ("after", after)):
        daily_report_run(tables, out, as_of)
        # Three rows, kept before the next run replaces what they describe.
        found = stored_outputs(tables.spark, out, as_of).checkpoint()
        held[run] = found.select("output", F.col("row_count").alias(f"rows_{run}"), F.col("amount").alias(f"amount_{run}"))
    return held["before"].join(held["after"], "output").select(
        "output", lit_date(as_of).alias("as_of"), "rows_before", "rows_after", "amount_before", "amount_after"
    )
