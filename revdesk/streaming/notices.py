"""Stream of platform notices: each account's first upgrade and its notice count.

A streaming aggregation keyed by account holds the state (earliest notice and
count) in Spark's state store, checkpointed with the query, with no lateness
cut-off: a late notice with an earlier time still replaces the first one.  Each
micro-batch emits only the accounts it changed (update mode) and stores them
under its own number, so a replayed batch replaces itself; readers take each
account's last row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revdesk import labels as L
from revdesk.streaming.curated import run_available, table_stream

COLUMNS = ["account_id", "first_time", "first_msg_id", "notice_count"]


def first_notice_state(notices: DataFrame) -> DataFrame:
    """Per account: earliest non-NULL time, its message id (smallest on ties), count."""
    upgrades = notices.filter((F.col("title") == L.UPGRADE_TITLE) & F.col("account_id").isNotNull())
    first = F.min(F.struct(F.col("update_time").isNull().alias("_no_time"), "update_time", "msg_id"))
    return upgrades.groupBy("account_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("notice_count")).select(
        "account_id",
        F.col("_first.update_time").alias("first_time"),
        F.col("_first.msg_id").alias("first_msg_id"),
        "notice_count",
    )


def upgrade_notice_stream(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files: int | None = None, glob: str | None = None
) -> StreamingQuery:
    """Keep the first upgrade notice and notice count per account; see :func:`read_first_notices`."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.select(*COLUMNS).write.mode("overwrite").parquet(f"{target}/epoch={epoch}")

    state = first_notice_state(table_stream(spark, folder, "notifications", max_files, glob))
    return run_available(state, handle, checkpoint, output_mode="update")


def read_first_notices(spark: SparkSession, target: str) -> DataFrame:
    """One row per account: the state that the last batch with the account stored."""
    rows = spark.read.parquet(target)
    last = F.max_by(F.struct(*COLUMNS[1:]), F.col("epoch").cast("long")).alias("last")
    return rows.groupBy("account_id").agg(last).select("account_id", "last.*")
