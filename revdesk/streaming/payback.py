"""The payback report kept current while follower and ad statistics are loaded.

One query reads both tables, so a batch is a fixed set of rows of either.  A
batch is reduced to one row per account and day: how many follower rows it
brought, and the distinct figures of the two reported slots.  These rows are
stored; merged over all batches they give a day's income exactly as a full run
would, in whatever order the rows came.  Of the stored rows only the dates that
the batch touches are read, the income of its account-days is worked out before
and after, and the difference moves the stored total per date, from which the
eight report lines follow.

Everything a batch writes goes to folders with its number and depends on
earlier batches only.  A batch that is run again after a stop therefore writes
the same again: no row is lost or counted twice.  Every ``MERGE_EVERY`` batches
the stored rows are merged into one, and what the same run wrote before is
removed, so the number of folders stays bounded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revdesk import labels as L
from revdesk.functions.dates import lit_date
from revdesk.functions.money import cents_to_money
from revdesk.plans.report import ADS_LINE, payback_lines
from revdesk.session import read_parquet_or_none, remove_folder
from revdesk.streaming.curated import run_available, table_stream

#: Batches after which the stored rows are merged; finished reports and totals are kept as long for their readers.
MERGE_EVERY = 20

KEYS = ["account_id", "ref_date"]
_FIGURES = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("view_count", "click_count", "income")]))
_DAYS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("bottom", _FIGURES),
        T.StructField("inside", _FIGURES),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("ref_date", T.DateType()),
    ]
)
_TOTALS = T.StructType([T.StructField("biz_date", T.DateType()), T.StructField("cents", T.DecimalType(38, 0))])


def _source_rows(followers: DataFrame, ads: DataFrame) -> DataFrame:
    """Both tables' rows with the same columns: a follower row counts 1, an ad row brings one slot's figures."""
    none = F.array().cast(_FIGURES)
    figures = F.array(F.struct("view_count", "click_count", "income")).cast(_FIGURES)

    def slot(number: int) -> Column:
        return F.when(F.col("pos_type") == number, figures).otherwise(none)

    # A slot without income never completes a day's total.
    reported = ads.where(F.col("pos_type").isin(L.SLOT_BOTTOM, L.SLOT_IN_ARTICLE) & F.col("income").isNotNull())
    return followers.select(*KEYS, F.lit(1).cast("long").alias("followers"), none.alias("bottom"), none.alias("inside")).unionByName(
        reported.select(*KEYS, F.lit(0).cast("long").alias("followers"), slot(L.SLOT_BOTTOM).alias("bottom"), slot(L.SLOT_IN_ARTICLE).alias("inside"))
    )


def _merged(when: Column) -> list[Column]:
    """Aggregates that merge rows of one account-day for which ``when`` holds."""
    sets = [F.array_distinct(F.flatten(F.collect_list(F.when(when, F.col(c))))).alias(c) for c in ("bottom", "inside")]
    return [F.coalesce(F.sum(F.when(when, F.col("followers"))), F.lit(0)).alias("followers"), *sets]


def _income(day: str) -> Column:
    """Cents of an account-day: every follower row with every pair of figures of the two slots."""

    def total(slot: str) -> Column:
        return F.aggregate(f"{day}.{slot}", F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x["income"]).cast("decimal(38,0)"))

    pairs = F.size(f"{day}.inside") * total("bottom") + F.size(f"{day}.bottom") * total("inside")
    return (F.col(f"{day}.followers") * pairs).cast("decimal(38,0)")


def _changed_totals(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """(biz_date, cents): by how much ``new`` rows change each date's income."""
    rows = earlier.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    days = rows.groupBy(*KEYS).agg(F.struct(*_merged(~F.col("is_new"))).alias("before"), F.struct(*_merged(F.lit(True))).alias("after"))
    return days.groupBy(F.col("ref_date").alias("biz_date")).agg(F.sum(_income("after") - _income("before")).cast("decimal(38,0)").alias("cents"))


def payback_report_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    members: DataFrame,
    other_revenue: DataFrame,
    costs: DataFrame,
    as_of: _dt.date,
    since: _dt.date,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Store the payback report for ``as_of`` after every batch of statistics; see :func:`read_report`.

    ``members`` holds the ``account_id`` of the accounts that count,
    ``other_revenue`` the daily revenue per report line from complete sources.
    """
    made: list[str] = []

    def write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        made.append(path)

    def drop(path: str) -> None:
        if path in made:
            made.remove(path)
            remove_folder(spark, path)

    def handle(batch: DataFrame, epoch: int) -> None:
        base = max(epoch - 1, 0) // MERGE_EVERY * MERGE_EVERY
        days = f"{target}/days/base={base}"
        counted = batch.where(F.col("ref_date") >= lit_date(since)).join(members, "account_id", "left_semi")
        write(counted.groupBy(*KEYS).agg(*_merged(F.lit(True))).hint("rebalance", "ref_date"), f"{days}/epoch={epoch}", "ref_date")

        stored = spark.read.schema(_DAYS).parquet(days)
        new, earlier = stored.where(F.col("epoch") == epoch), stored.where(F.col("epoch") < epoch)
        # One value per calendar date; as literals they select the folders to read.
        dates = [r[0] for r in new.select("ref_date").distinct().collect()]
        earlier = earlier.where(F.col("ref_date").isin(dates)).join(new.select(*KEYS), KEYS, "left_semi")
        totals = _changed_totals(earlier.drop("epoch"), new.drop("epoch"))
        known = read_parquet_or_none(spark, f"{target}/totals/epoch={epoch - 1}", _TOTALS) if epoch else None
        if known is not None:
            totals = totals.unionByName(known).groupBy("biz_date").agg(F.sum("cents").cast("decimal(38,0)").alias("cents"))
        write(totals.coalesce(1), f"{target}/totals/epoch={epoch}")

        ads = spark.read.schema(_TOTALS).parquet(f"{target}/totals/epoch={epoch}")
        ads = ads.select(F.lit(ADS_LINE).alias("line_no"), "biz_date", cents_to_money("cents").alias("amount"))
        write(payback_lines(other_revenue.unionByName(ads), costs, [as_of]).coalesce(1), f"{target}/report/epoch={epoch}")

        if epoch and epoch % MERGE_EVERY == 0:
            every = stored.where(F.col("epoch") <= epoch).groupBy(*KEYS).agg(*_merged(F.lit(True)))
            write(every.hint("rebalance", "ref_date"), f"{target}/days/base={epoch}/epoch={epoch}", "ref_date")
        # The batches merged into this base are final, so nothing reads their rows again.
        if epoch == base + 1:
            for old in range(max(base - 2 * MERGE_EVERY, 0), base + 1):
                drop(f"{target}/days/base={base - MERGE_EVERY}/epoch={old}")
        drop(f"{target}/totals/epoch={epoch - MERGE_EVERY}")
        drop(f"{target}/report/epoch={epoch - MERGE_EVERY}")

    followers, ads = [table_stream(spark, folder, name, max_files, glob and glob.format(name=name)) for name in ("follower_daily", "ad_stats")]
    return run_available(_source_rows(followers, ads), handle, checkpoint)


def read_report(spark: SparkSession, target: str) -> DataFrame | None:
    """The report after the last finished batch; ``None`` before the first."""
    reports = read_parquet_or_none(spark, f"{target}/report")
    if reports is None:
        return None
    last = reports.agg(F.max("epoch")).first()[0]
    return reports.where(F.col("epoch") == last).drop("epoch")
