"""The payback report and the channel and account revenue views.

The report runs in two steps.  First every ledger row is assigned to the report
lines it feeds (a novel row may feed the novel line and either batch line) and
summed per line and day; that aggregate combines map-side, so what is shuffled
is at most (lines x days) rows per partition whatever the ledger size.  Second,
the tiny per-line, per-day table is turned into the eight report lines,
subtotals included, and joined with the costs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revdesk import labels as L
from revdesk.functions.dates import lit_date, month_start
from revdesk.functions.money import MONEY, money_sum
from revdesk.operators.periods import in_report_month

# Report lines in order: (line_no, label, revenue components, cost components).
# Lines 5 has cost only; 6 and 8 are subtotals of their components.
REPORT_LINES = [
    (1, "novel", [1], [1]),
    (2, "novel batch 1", [2], [2]),
    (3, "novel batch 2", [3], [3]),
    (4, "ads", [4], [4]),
    (5, "not operating", [], [5]),
    (6, "acquisition subtotal", [1, 4], [1, 4, 5]),
    (7, "dispatch", [7], [7]),
    (8, "grand total", [1, 4, 7], [1, 4, 5, 7]),
]

#: The line that ad income feeds.
ADS_LINE = 4

REPORT_COLUMNS = [
    "as_of",
    "line_no",
    "line",
    "cost",
    "total",
    "day_income",
    "month_income",
    "avg_day",
    "payback",
]


def report_ledger(novel: DataFrame, ads: DataFrame, dispatch: DataFrame) -> DataFrame:
    """The three revenue ledgers as (channel, source_tag, biz_date, date_text, amount).

    ``ads`` rows carry their amount in ``total_income``; a ``date_text`` column
    is used when present.
    """

    def text_of(df: DataFrame) -> Column:
        return F.col("date_text") if "date_text" in df.columns else F.lit(None).cast("string")

    n = novel.select(
        F.lit("novel").alias("channel"), "source_tag", "biz_date", text_of(novel).alias("date_text"), "amount"
    )
    a = ads.select(
        F.lit("ads").alias("channel"),
        F.lit(None).cast("string").alias("source_tag"),
        "biz_date",
        text_of(ads).alias("date_text"),
        F.col("total_income").alias("amount"),
    )
    d = dispatch.select(
        F.lit("dispatch").alias("channel"),
        F.lit(None).cast("string").alias("source_tag"),
        "biz_date",
        text_of(dispatch).alias("date_text"),
        "amount",
    )
    return n.unionByName(a).unionByName(d)


def line_daily(ledger: DataFrame, fail_on_text_dates: bool = True) -> DataFrame:
    """Revenue per base report line (1, 2, 3, 4, 7) and date; NULL date = undated rows.

    A row whose date cell held text fails the job when ``fail_on_text_dates``.
    """
    tag = F.col("source_tag")
    lines = (
        F.when(
            F.col("channel") == "novel",
            F.array(
                F.lit(1),
                F.when(tag.contains(L.BATCH1_MARKER), F.lit(2)),
                F.when(tag.contains(L.BATCH2_MARKER), F.lit(3)),
            ),
        )
        .when(F.col("channel") == "ads", F.array(F.lit(4)))
        .when(F.col("channel") == "dispatch", F.array(F.lit(7)))
    )
    if fail_on_text_dates:
        msg = F.concat(F.lit("ledger row has a text date: "), F.col("channel"), F.lit(" "), F.col("date_text"))
        lines = F.when(F.col("date_text").isNotNull(), F.raise_error(msg)).otherwise(lines)
    exploded = ledger.select(F.explode(F.filter(lines, lambda x: x.isNotNull())).alias("line_no"), "biz_date", "amount")
    return exploded.groupBy("line_no", "biz_date").agg(F.sum("amount").cast(MONEY).alias("amount"))


def _line_catalog(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("revenue_parts", T.ArrayType(T.IntegerType())),
            T.StructField("cost_parts", T.ArrayType(T.IntegerType())),
        ]
    )
    return spark.createDataFrame(REPORT_LINES, schema)


def _line_costs(catalog: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost per report line: the sum of its cost components; NULL if one is missing.

    ``costs`` may differ by report date, given as a column ``as_of``.
    """
    keys = ["as_of", "line_no"] if "as_of" in costs.columns else ["line_no"]
    parts = catalog.select("line_no", F.size("cost_parts").alias("_n"), F.explode("cost_parts").alias("_part"))
    c = costs.select(*keys[:-1], F.col("line_no").alias("_part"), "cost")
    return (
        parts.join(c, "_part", "left")
        .groupBy(*keys)
        .agg(F.when(F.count("cost") == F.max("_n"), F.sum("cost")).cast(MONEY).alias("cost"))
    )


def _line_measures(catalog: DataFrame, daily: DataFrame, dates: Column, measures: dict[str, Column]) -> DataFrame:
    """(as_of, line_no, line, measures) of the eight lines for each of ``dates``.

    Each measure sums the amounts of the ``daily`` rows for which its condition
    holds.  Subtotals add their components; lines without revenue have NULLs.
    """
    # Per-base-line measures for every report date.
    base = daily.withColumn("as_of", dates).groupBy("as_of", F.col("line_no").alias("_part")).agg(
        *[F.sum(F.when(condition, F.col("amount"))).alias(name) for name, condition in measures.items()]
    )
    line_dates = catalog.select("line_no", "line", "revenue_parts", dates.alias("as_of"))
    parts = line_dates.select("as_of", "line_no", "line", "revenue_parts", F.explode_outer("revenue_parts").alias("_part"))
    sums = parts.join(base, ["as_of", "_part"], "left").groupBy("as_of", "line_no", "line").agg(
        F.max(F.size("revenue_parts")).alias("_n"), *[money_sum(m).alias(m) for m in measures]
    )
    # Cost-only lines carry no measures.
    return sums.select("as_of", "line_no", "line", *[F.when(F.col("_n") > 0, F.col(m)).cast(MONEY).alias(m) for m in measures])


def _report_dates(first: _dt.date, last: _dt.date) -> Column:
    return F.explode(F.sequence(lit_date(first), lit_date(last), F.expr("interval 1 day")))


def _with_ratios(lines: DataFrame, *more: str) -> DataFrame:
    """The report's columns, average day and payback worked out, in report order."""
    avg_day = F.col("month_income").cast("double") / F.dayofmonth("as_of").cast("double")
    payback = F.when(
        (F.col("cost").isNotNull()) & (F.col("cost") != 0),
        F.coalesce(F.col("total"), F.lit(0)).cast("double") / F.col("cost").cast("double"),
    )
    return lines.select(
        F.col("as_of").cast("date").alias("as_of"),
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "cost",
        "total",
        "day_income",
        "month_income",
        avg_day.alias("avg_day"),
        payback.alias("payback"),
        *more,
    ).orderBy("as_of", "line_no")


def payback_lines(
    daily: DataFrame,
    costs: DataFrame,
    as_of_dates: list[_dt.date] | tuple[_dt.date, _dt.date],
    month_scope: str = "month_of_year",
) -> DataFrame:
    """The eight report lines for each report date.

    ``as_of_dates`` is ``[as_of]`` for one report, or ``(first, last)`` for a
    daily series; the dates are generated inside the plan with ``sequence``.
    """
    first, last = as_of_dates if isinstance(as_of_dates, tuple) else (as_of_dates[0], as_of_dates[0])
    catalog = _line_catalog(daily.sparkSession)
    as_of, biz_date = F.col("as_of"), F.col("biz_date")
    measures = {
        "total": F.lit(True),
        "day_income": biz_date == as_of,
        "month_income": in_report_month(biz_date, as_of, month_scope),
    }
    lines = _line_measures(catalog, daily, _report_dates(first, last), measures)
    return _with_ratios(lines.join(F.broadcast(_line_costs(catalog, costs)), "line_no", "left"))


def booked_costs(bookings: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(as_of, line_no, cost): what was booked for each line up to each report date, 0 where nothing was."""
    booked = bookings.groupBy("line", "booked_on").agg(F.sum("cost").alias("cost"))
    lines = _line_catalog(bookings.sparkSession).select("line_no", "line", _report_dates(first, last).alias("as_of"))
    known = (F.col("b.line") == F.col("l.line")) & (F.col("b.booked_on") <= F.col("l.as_of"))
    return lines.alias("l").join(F.broadcast(booked.alias("b")), known, "left").groupBy("as_of", "line_no").agg(money_sum("cost").alias("cost"))


def payback_report_as_known(daily: DataFrame, costs: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The report lines of each date from what was known then, and how far later loads moved their totals.

    ``daily`` rows carry ``known_on``, the first report date that knows them;
    rows without it are always known.  ``costs`` are those of each date.
    ``total_now`` counts every row up to the report date, whenever it was
    loaded, and ``restated`` is its difference from the total known then.
    """
    catalog = _line_catalog(daily.sparkSession)
    as_of, biz_date = F.col("as_of"), F.col("biz_date")
    undated = F.col("known_on").isNull()
    known = undated | (F.col("known_on") <= as_of)
    measures = {
        "total": known,
        "day_income": known & (biz_date == as_of),
        "month_income": known & in_report_month(biz_date, as_of, "month_of_year"),
        "total_now": undated | (biz_date <= as_of),
    }
    lines = _line_measures(catalog, daily, _report_dates(first, last), measures)
    lines = lines.join(F.broadcast(_line_costs(catalog, costs)), ["as_of", "line_no"], "left")
    restated = (F.col("total_now") - F.col("total")).cast(MONEY).alias("restated")
    return _with_ratios(lines, "total_now", restated)


def break_even_dates(
    daily: DataFrame,
    costs: DataFrame,
    start: _dt.date = _dt.date(2018, 1, 1),
    end: _dt.date = _dt.date(2019, 3, 31),
) -> DataFrame:
    """First date in [start, end] on which a line's accumulated dated revenue covers its cost."""
    spark = daily.sparkSession
    catalog = _line_catalog(spark)
    parts = catalog.select("line_no", "line", F.explode("revenue_parts").alias("_part"))
    dated = daily.filter(F.col("biz_date").isNotNull() & (F.col("biz_date") <= lit_date(end)))
    rows = parts.join(dated.withColumnRenamed("line_no", "_part"), "_part").groupBy("line_no", "biz_date").agg(
        F.sum("amount").alias("amount")
    )
    # Lines hold one row per date of a bounded date range, so this window is small.
    w = Window.partitionBy("line_no").orderBy("biz_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = rows.withColumn("cum", F.sum(F.coalesce("amount", F.lit(0))).over(w))
    costed = cum.join(F.broadcast(_line_costs(catalog, costs)), "line_no")
    s = lit_date(start)
    reached = (F.col("cost") > 0) & (F.col("cum") >= F.col("cost"))
    per_line = costed.groupBy("line_no").agg(
        F.max(F.when(F.col("biz_date") <= s, F.struct("biz_date", "cum"))).alias("_at_start"),
        F.min(F.when(reached & (F.col("biz_date") > s), F.col("biz_date"))).alias("_first_after"),
        F.max(F.struct("biz_date", "cum")).alias("_last"),
    )
    all_lines = catalog.select("line_no", "line").join(F.broadcast(_line_costs(catalog, costs)), "line_no", "left")
    j = all_lines.join(per_line, "line_no", "left")
    start_ok = (F.col("cost") > 0) & (F.col("_at_start.cum") >= F.col("cost"))
    be = F.when(start_ok, s).otherwise(F.col("_first_after"))
    be = F.when((F.col("line_no") != 5) & (F.col("cost") > 0), be)
    return j.select(
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "cost",
        F.coalesce(F.col("_last.cum"), F.lit(0)).cast(MONEY).alias("revenue_to_date"),
        be.cast("date").alias("break_even_date"),
    ).orderBy("line_no")


def channel_ledger(novel: DataFrame, ads: DataFrame, dispatch: DataFrame, commercial: DataFrame) -> DataFrame:
    """(channel, biz_date, amount) rows of the four revenue channels."""
    return (
        novel.select(F.lit("novel").alias("channel"), "biz_date", "amount")
        .unionByName(ads.select(F.lit("ads").alias("channel"), "biz_date", F.col("total_income").alias("amount")))
        .unionByName(dispatch.select(F.lit("dispatch").alias("channel"), "biz_date", "amount"))
        .unionByName(commercial.select(F.lit("commercial").alias("channel"), "biz_date", "amount"))
    )


def channel_daily_revenue(channels: DataFrame) -> DataFrame:
    return (
        channels.filter(F.col("biz_date").isNotNull())
        .groupBy("channel", "biz_date")
        .agg(F.count(F.lit(1)).alias("row_count"), money_sum("amount").alias("revenue"))
    )


def channel_monthly_revenue(channels: DataFrame) -> DataFrame:
    return (
        channels.filter(F.col("biz_date").isNotNull())
        .groupBy("channel", month_start("biz_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("biz_date").alias("active_days"),
            money_sum("amount").alias("revenue"),
        )
    )


def channel_all_time_revenue(channels: DataFrame) -> DataFrame:
    return channels.groupBy("channel").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum("amount").alias("total"),
        money_sum(F.when(F.col("biz_date").isNull(), F.col("amount"))).alias("undated_total"),
        F.min("biz_date").alias("first_date"),
        F.max("biz_date").alias("last_date"),
    )


def account_daily_revenue(novel: DataFrame, ads: DataFrame, accounts: DataFrame, commercial: DataFrame) -> DataFrame:
    """Revenue per alias and day across novel, ads and post-upgrade commercial income."""
    from revdesk.functions.cells import alias_key

    keys = accounts.select("account_id", alias_key("alias").alias("alias")).filter(F.col("alias").isNotNull())
    ad_rows = ads.join(keys, "account_id").select("alias", "biz_date", F.col("total_income").alias("amount"))
    rows = (
        novel.select("alias", "biz_date", "amount", F.lit("novel").alias("channel"))
        .unionByName(ad_rows.withColumn("channel", F.lit("ads")))
        .unionByName(commercial.select("alias", "biz_date", "amount", F.lit("commercial").alias("channel")))
        .filter(F.col("alias").isNotNull() & F.col("biz_date").isNotNull())
    )
    out = rows.groupBy("alias", "biz_date").agg(
        *[money_sum(F.when(F.col("channel") == ch, F.col("amount"))).alias(ch) for ch in ("novel", "ads", "commercial")]
    )
    return out.withColumn("total", (F.col("novel") + F.col("ads") + F.col("commercial")).cast(MONEY))


def account_monthly_revenue(daily: DataFrame) -> DataFrame:
    out = daily.groupBy("alias", month_start("biz_date").alias("month")).agg(
        F.count(F.lit(1)).alias("active_days"),
        *[money_sum(c).alias(c) for c in ("novel", "ads", "commercial", "total")],
    )
    return out


def novel_batch_daily(novel: DataFrame) -> DataFrame:
    tag = F.col("source_tag")
    return (
        novel.filter(F.col("biz_date").isNotNull())
        .groupBy("biz_date")
        .agg(
            money_sum("amount").alias("novel"),
            money_sum(F.when(tag.contains(L.BATCH1_MARKER), F.col("amount"))).alias("batch1"),
            money_sum(F.when(tag.contains(L.BATCH2_MARKER), F.col("amount"))).alias("batch2"),
        )
    )


def dispatch_by_channel_monthly(dispatch: DataFrame) -> DataFrame:
    return (
        dispatch.filter(F.col("biz_date").isNotNull())
        .groupBy("dispatch_channel", month_start("biz_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
            money_sum("amount").alias("amount"),
        )
    )
