"""Streams that keep curated statistics current as database rows arrive.

Each stream reads new Parquet files of a source table with its declared
schema, and every micro-batch is upserted into a curated table with
``foreachBatch``.  The upserts are idempotent per batch, so a batch replayed
after a failure (Spark re-runs the last uncommitted batch from the checkpoint)
writes the same rows again rather than new ones: nothing is lost or counted
twice.  Late revisions are merged by ``fetched_at``, never dropped for
lateness, so no watermark is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revdesk import schemas
from revdesk.functions.money import cents_to_money, money_sum
from revdesk.operators.merge import append_distinct, read_current, replace_partitions, upsert_latest
from revdesk.plans.curated import AD_KEYS, AD_MEASURES, FOLLOWER_COUNTS, FOLLOWER_KEYS

#: A landed file is read whatever its age: the default of a week would skip late ones after a restart.
MAX_FILE_AGE = "36500d"


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream of the Parquet files of table ``name`` landing in ``folder``.

    By default that is ``<name>.parquet`` of a desk data folder, one file or a
    folder of part files; a landing folder of many files passes a ``glob`` that
    matches their names, e.g. ``*.parquet``.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # As a pattern the path may be a file, and may appear after the stream has started.
    return reader.parquet(f"{folder}/{name}[.]parquet")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def curate_ad_batch(batch: DataFrame, target: str, quarantine: str | None = None) -> None:
    """Upsert one batch of ad rows into the curated table; rows without a slot go to quarantine."""
    if quarantine is not None:
        append_distinct(batch.filter(F.col("pos_type").isNull()), quarantine, "ref_date")
    upsert_latest(batch.filter(F.col("pos_type").isNotNull()), target, AD_KEYS, "fetched_at", AD_MEASURES, "ref_date")


def curate_follower_batch(batch: DataFrame, target: str) -> None:
    """Upsert one batch of follower rows into the curated table."""
    upsert_latest(batch, target, FOLLOWER_KEYS, "fetched_at", FOLLOWER_COUNTS, "ref_date")


def ad_stats_latest_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    quarantine: str | None = None,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Keep ``target`` at the latest ad row per account, day and slot."""
    return run_available(
        table_stream(spark, folder, "ad_stats", max_files, glob),
        lambda df, _epoch: curate_ad_batch(df, target, quarantine),
        checkpoint,
    )


def follower_daily_latest_stream(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files: int | None = None, glob: str | None = None
) -> StreamingQuery:
    """Keep ``target`` at the latest follower row per account and day."""
    return run_available(
        table_stream(spark, folder, "follower_daily", max_files, glob),
        lambda df, _epoch: curate_follower_batch(df, target),
        checkpoint,
    )


DAILY_COLUMNS = ["biz_date", "accounts", "slot1_income", "slot4_income", "all_income"]


def daily_income_of(latest: DataFrame) -> DataFrame:
    """All-account ad income per day from curated ad rows."""
    pos = F.col("pos_type")
    return latest.groupBy(F.col("ref_date").alias("biz_date")).agg(
        F.count_distinct("account_id").alias("accounts"),
        money_sum(F.when(pos == 1, cents_to_money("income"))).alias("slot1_income"),
        money_sum(F.when(pos == 4, cents_to_money("income"))).alias("slot4_income"),
        money_sum(cents_to_money("income")).alias("all_income"),
    )


def ad_income_daily_stream(
    spark: SparkSession,
    folder: str,
    latest: str,
    daily: str,
    checkpoint: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Keep ``daily`` at the all-account ad income per day.

    Each batch first updates the curated latest rows, then recomputes the days
    it touched from them and replaces those days' rows, so a revision replaces
    the earlier version's contribution.
    """

    def handle(batch: DataFrame, _epoch: int) -> None:
        slotted = batch.filter(F.col("pos_type").isNotNull())
        upsert_latest(slotted, latest, AD_KEYS, "fetched_at", AD_MEASURES, "ref_date")
        days = slotted.select("ref_date").distinct()
        current = read_current(spark, latest)
        if current is None:
            return
        touched = current.join(days, "ref_date", "left_semi")
        replace_partitions(daily_income_of(touched).select(*DAILY_COLUMNS), daily, "biz_date")

    return run_available(table_stream(spark, folder, "ad_stats", max_files, glob), handle, checkpoint)
