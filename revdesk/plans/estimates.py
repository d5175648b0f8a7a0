"""Approximate aggregates, anomaly flags and forecasts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna sketches (``percentile_approx``); both merge partial sketches
map-side, so their cost is one pass with a fixed-size state per group.  The
anomaly baseline and the forecasts work on per-account daily totals, which are
bounded by the length of the calendar rather than by the data volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revdesk import labels as L
from revdesk.functions.dates import lit_date, month_start
from revdesk.functions.money import cents_to_money
from revdesk.session import shared_dir

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error bound sits at five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_active_ad_accounts_monthly(ad_stats: DataFrame) -> DataFrame:
    """Estimated distinct accounts with positive ad income per month."""
    return (
        ad_stats.filter(F.col("income") > 0)
        .groupBy(month_start("ref_date").alias("month"))
        .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("approx_accounts"))
    )


def approx_deal_aliases_monthly(ledger: DataFrame) -> DataFrame:
    """Estimated distinct aliases with dated deals per month."""
    return (
        ledger.filter(F.col("alias").isNotNull() & F.col("biz_date").isNotNull())
        .groupBy(month_start("biz_date").alias("month"))
        .agg(F.approx_count_distinct("alias", DISTINCT_RSD).cast("double").alias("approx_aliases"))
    )


def _with_quantiles(grouped, value: Column, probs: list[float]) -> DataFrame:
    names = [f"p{int(round(p * 100))}" for p in probs]
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value.cast("double"), probs, QUANTILE_ACCURACY).alias("_q"),
    )
    keys = [c for c in out.columns if c not in ("n", "_q")]
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_deal_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile deal amounts per month."""
    rows = ledger.filter(F.col("amount").isNotNull() & F.col("biz_date").isNotNull())
    return _with_quantiles(rows.groupBy(month_start("biz_date").alias("month")), F.col("amount"), [0.5, 0.9, 0.99])


def approx_daily_ad_income_quantiles(latest: DataFrame) -> DataFrame:
    """Approximate distribution of per-account daily income of the two main slots."""
    rows = latest.filter(
        F.col("pos_type").isin(L.SLOT_BOTTOM, L.SLOT_IN_ARTICLE) & F.col("income").isNotNull()
    )
    return _with_quantiles(rows.groupBy("pos_type"), cents_to_money("income"), [0.5, 0.9, 0.99])


def approx_follower_quantiles(follower_latest: DataFrame, on: _dt.date) -> DataFrame:
    """Approximate quantiles of account size (followers) on one date."""
    rows = follower_latest.filter((F.col("ref_date") == lit_date(on)) & F.col("cumulate_user").isNotNull())
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("cumulate_user").cast("double"), [0.1, 0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select("n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90", "p99"])])


def _median(sorted_arr: Column) -> Column:
    """Median of an ascending array: the middle value, or the mean of the two middle values."""
    n = F.size(sorted_arr)
    lo = F.try_element_at(sorted_arr, F.greatest(F.floor((n + 1) / 2).cast("int"), F.lit(1)))
    hi = F.try_element_at(sorted_arr, F.greatest(F.floor(n / 2 + 1).cast("int"), F.lit(1)))
    return F.when(n > 0, F.when(n % 2 == 1, lo).otherwise((lo + hi) / 2))


def ad_income_anomalies(
    daily: DataFrame, window_days: int = 28, min_points: int = 7, threshold: float = 5.0
) -> DataFrame:
    """Account-days whose income departs sharply from the account's recent level.

    Robust z-score against the previous ``window_days`` days of the same account:
    ``(x - median) / (1.4826 * MAD)``.  An account has at most one value per
    day, so its baseline is a window of bounded size over its days, and each
    daily value is shuffled once.
    """
    day = F.datediff("biz_date", F.lit("1970-01-01"))
    earlier = Window.partitionBy("account_id").orderBy(day).rangeBetween(-window_days, -1)
    keys = ["account_id", "biz_date"]
    window = daily.select(*keys, "income", F.collect_list(F.col("income").cast("double")).over(earlier).alias("_values"))
    window = window.filter(F.col("income").isNotNull() & (F.size("_values") >= min_points))
    # Sorted behind a shuffle-free barrier: inlined, the array would be sorted again for every element.
    window = window.select(*keys, "income", F.explode(F.array(F.array_sort("_values"))).alias("_sorted"))
    median = _median(F.col("_sorted"))
    deviations = F.array_sort(F.transform("_sorted", lambda v: F.abs(v - median)))
    base = window.select(*keys, "income", median.alias("baseline_median"), _median(deviations).alias("mad"))
    score = (F.col("income").cast("double") - F.col("baseline_median")) / (F.lit(1.4826) * F.col("mad"))
    return (
        base.filter(F.col("mad") > 0)
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
        .select("account_id", "biz_date", "income", "baseline_median", "mad", "score")
    )


def ad_income_forecast(
    daily: DataFrame,
    fit_end: _dt.date,
    horizon_end: _dt.date,
    history_days: int = 28,
    min_active_days: int = 20,
    median_weight: float = 0.5,
    dow_shrink: float = 8.0,
) -> DataFrame:
    """Daily ad income forecast per active account for the dates after ``fit_end``.

    The level blends the account's median and mean daily income over the last
    ``history_days`` days (the median resists spikes, the mean keeps the
    scale), and is scaled by the account's day-of-week profile over the same
    days: each weekday's median relative to the overall median, shrunk toward 1
    by ``n / (n + dow_shrink)`` for a weekday seen n times.  Active accounts
    have income on at least ``min_active_days`` of those days.  Forecasts are
    never negative.
    """
    start = fit_end - _dt.timedelta(days=history_days - 1)
    hist = daily.filter(F.col("biz_date").between(lit_date(start), lit_date(fit_end))).withColumn(
        "x", F.col("income").cast("double")
    )
    level = (
        hist.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("active_days"), F.median("x").alias("median"), F.avg("x").alias("mean"))
        .filter(F.col("active_days") >= min_active_days)
        .withColumn("level", F.lit(median_weight) * F.col("median") + F.lit(1 - median_weight) * F.col("mean"))
    )
    dow = hist.groupBy("account_id", F.dayofweek("biz_date").alias("dow")).agg(
        F.median("x").alias("dow_median"), F.count(F.lit(1)).alias("dow_n")
    )
    days = (horizon_end - fit_end).days
    future = level.select(
        "account_id",
        "level",
        "median",
        F.explode(F.sequence(lit_date(fit_end + _dt.timedelta(days=1)), lit_date(fit_end + _dt.timedelta(days=days)), F.expr("interval 1 day"))).alias("biz_date"),
    ).withColumn("dow", F.dayofweek("biz_date"))
    j = future.join(dow, ["account_id", "dow"], "left")
    ratio = F.when(F.col("median") > 0, F.col("dow_median") / F.col("median"))
    weight = F.coalesce(F.col("dow_n"), F.lit(0)) / (F.coalesce(F.col("dow_n"), F.lit(0)) + F.lit(dow_shrink))
    factor = F.coalesce(F.lit(1.0) + weight * (ratio - F.lit(1.0)), F.lit(1.0))
    predicted = F.greatest(F.lit(0.0), F.coalesce(F.col("level") * factor, F.lit(0.0)))
    return j.select("account_id", F.col("biz_date").cast("date").alias("biz_date"), predicted.alias("predicted"))


def month_end_revenue_forecast(daily_lines: DataFrame, lines: list[tuple[int, str, list[int], list[int]]], as_of: _dt.date) -> DataFrame:
    """Full-month revenue forecast of every report line from month-to-date figures.

    ``lines`` are (number, name, numbers of the lines whose revenue it sums,
    ...); a subtotal is the sum of its parts, and a line without revenue is 0.
    Run-rate projection: month-to-date revenue divided by days elapsed, times
    the days of the month; the same month of the previous year is shown beside
    it when the ledger reaches back that far.
    """
    first = as_of.replace(day=1)
    nxt = (first + _dt.timedelta(days=32)).replace(day=1)
    days_in_month = (nxt - first).days
    prev_first = first.replace(year=first.year - 1)
    prev_next = nxt.replace(year=nxt.year - 1)
    d = F.col("biz_date")
    parts = daily_lines.groupBy(F.col("line_no").cast("int").alias("part")).agg(
        F.sum(F.when(d.between(lit_date(first), lit_date(as_of)), F.col("amount"))).alias("mtd"),
        F.sum(F.when((d >= lit_date(prev_first)) & (d < lit_date(prev_next)), F.col("amount"))).alias("prior_year_month"),
    )
    catalog = daily_lines.sparkSession.createDataFrame(
        [(no, name, revenue) for no, name, revenue, *_ in lines], "line_no int, line string, parts array<int>"
    )
    catalog = catalog.select("line_no", "line", F.explode_outer("parts").alias("part"))
    agg = catalog.join(parts, "part", "left").groupBy("line_no", "line").agg(
        F.coalesce(F.sum("mtd"), F.lit(0)).alias("mtd"), F.sum("prior_year_month").alias("prior_year_month")
    )
    projected = F.col("mtd").cast("double") / F.lit(float(as_of.day)) * F.lit(float(days_in_month))
    return agg.select(
        lit_date(as_of).alias("as_of"),
        "line_no",
        "line",
        F.col("mtd").cast("decimal(18,2)").alias("month_to_date"),
        F.lit(as_of.day).alias("days_elapsed"),
        F.lit(days_in_month).alias("days_in_month"),
        projected.alias("projected_month"),
        F.col("prior_year_month").cast("decimal(18,2)").alias("prior_year_month"),
    )


def follower_churn_forecast(
    follower_latest: DataFrame, ad_daily: DataFrame, notices: DataFrame, as_of: _dt.date, weeks: int = 8, horizon_weeks: int = 4
) -> DataFrame:
    """Accounts expected to lose more followers than they gain over the next weeks.

    Per account, weekly net follower change over the last ``weeks`` weeks is fit
    with a least-squares line (closed form from grouped sums, so it is one
    aggregate), and the line is summed over the next ``horizon_weeks`` weeks.
    Ad income trend and upgrade notices are reported beside it as context.
    """
    start = as_of - _dt.timedelta(days=7 * weeks - 1)
    f = follower_latest.filter(F.col("ref_date").between(lit_date(start), lit_date(as_of)))
    week = F.floor(F.datediff("ref_date", lit_date(start)) / 7).cast("int")
    weekly = f.groupBy("account_id", week.alias("w")).agg(
        (F.coalesce(F.sum("new_user"), F.lit(0)) - F.coalesce(F.sum("cancel_user"), F.lit(0))).cast("double").alias("net")
    )
    fit = weekly.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("sx"),
        F.sum("net").alias("sy"),
        F.sum(F.col("w") * F.col("w")).alias("sxx"),
        F.sum(F.col("w") * F.col("net")).alias("sxy"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    future_w = [weeks + k for k in range(horizon_weeks)]
    predicted = sum((F.col("intercept") + F.col("slope") * F.lit(float(w)) for w in future_w), F.lit(0.0))
    ads = ad_daily.filter(F.col("biz_date").between(lit_date(start), lit_date(as_of))).groupBy("account_id").agg(
        F.sum("income").cast("decimal(18,2)").alias("ad_income_recent")
    )
    upg = notices.groupBy("account_id").agg(F.count(F.lit(1)).alias("upgrade_notices"))
    out = fit.select(
        "account_id",
        F.col("n").alias("weeks_observed"),
        (F.col("sy") / F.col("n")).alias("avg_weekly_net"),
        F.col("slope").alias("weekly_trend"),
        predicted.alias("predicted_net_next"),
    )
    out = out.join(ads, "account_id", "left").join(upg, "account_id", "left")
    return out.select(
        lit_date(as_of).alias("as_of"),
        "account_id",
        "weeks_observed",
        "avg_weekly_net",
        "weekly_trend",
        "predicted_net_next",
        (F.col("predicted_net_next") < 0).alias("churn_risk"),
        "ad_income_recent",
        F.coalesce("upgrade_notices", F.lit(0)).cast("bigint").alias("upgrade_notices"),
    )


def account_income_clusters(monthly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster aliases by the shape of their monthly income across channels.

    Features per alias: each channel's share of its income (novel, ads,
    commercial), the month-to-month variability of its total (coefficient of
    variation), the share of its income earned in its latest three active
    months, and its number of active months, standardised; clustered with
    distributed k-means.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    totals = monthly.groupBy("alias").agg(
        F.sum("novel").cast("double").alias("novel"),
        F.sum("ads").cast("double").alias("ads"),
        F.sum("commercial").cast("double").alias("commercial"),
        F.sum("total").cast("double").alias("total"),
        F.avg(F.col("total").cast("double")).alias("mean_month"),
        F.stddev_pop(F.col("total").cast("double")).alias("sd_month"),
        F.count(F.lit(1)).alias("months"),
    )
    recent_w = Window.partitionBy("alias").orderBy(F.col("month").desc())
    recent = (
        monthly.withColumn("_r", F.row_number().over(recent_w))
        .filter(F.col("_r") <= 3)
        .groupBy("alias")
        .agg(F.sum("total").cast("double").alias("recent"))
    )
    feats = totals.join(recent, "alias", "left")
    denom = F.when(F.col("total") != 0, F.col("total"))
    feats = feats.select(
        "alias",
        "months",
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total_income"),
        F.coalesce(F.col("novel") / denom, F.lit(0.0)).alias("novel_share"),
        F.coalesce(F.col("ads") / denom, F.lit(0.0)).alias("ads_share"),
        F.coalesce(F.col("commercial") / denom, F.lit(0.0)).alias("commercial_share"),
        F.coalesce(F.col("sd_month") / F.when(F.col("mean_month") != 0, F.abs("mean_month")), F.lit(0.0)).alias("variability"),
        F.coalesce(F.col("recent") / denom, F.lit(0.0)).alias("recent_share"),
    )
    cols = ["novel_share", "ads_share", "commercial_share", "variability", "recent_share", "months"]
    # k-means iterates over its input; cut the lineage once in the shared
    # checkpoint folder so each iteration reads the features, not the ledgers.
    shared_dir(monthly.sparkSession)
    feats = feats.withColumn("months", F.col("months").cast("double")).checkpoint()
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=30, initSteps=2).fit(scaled)
    return model.transform(scaled).select(
        "alias", F.col("cluster").cast("int"), "total_income", *cols[:-1], F.col("months").cast("bigint")
    )
