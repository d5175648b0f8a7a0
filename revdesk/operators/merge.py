"""Upserts into curated Parquet tables that a stop can't damage.

A curated table is partitioned by one column.  An upsert reads only the
partitions that the incoming rows touch, keeps one row per key, and writes the
result as a new version beside the old ones; a small commit file then names
the version of each partition it replaces.  Readers take the last committed
version of every partition, so a write that was stopped half way is never
seen, and its replay loses and repeats nothing.

A version all of whose partitions were replaced is removed by the run that
wrote it, ``KEEP_COMMITS`` commits later, so that readers which started before
can finish.  What earlier runs wrote is left alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk.operators.latest import latest_per_key
from revdesk.session import read_parquet_or_none, remove_folder

COMMIT_SCHEMA = "column string, part string, sequence long, version string"

#: Commits for which a replaced version stays readable.
KEEP_COMMITS = 10

#: Versions that this process has written, by table.
_written: dict[str, set[str]] = {}


def _commits(spark: SparkSession, target: str, until: int | None = None) -> DataFrame | None:
    """Each partition's last commit, of those up to number ``until``; ``None`` before the first.

    A commit file that is removed meanwhile names replaced versions only, so it may be missing.
    """
    commits = read_parquet_or_none(spark, f"{target}/commits", COMMIT_SCHEMA, recursiveFileLookup=True, ignoreMissingFiles=True)
    if commits is None:
        return None
    if until is not None:
        commits = commits.where(F.col("sequence") <= until)
    last = F.max(F.struct("sequence", "version", "column")).alias("last")
    return commits.groupBy("part").agg(last).select("part", "last.*")


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The committed rows of a curated table; ``None`` before the first commit."""
    commits = _commits(spark, target)
    # One row per partition of the table, read at once: later commits don't change what this reader sees.
    last = [] if commits is None else commits.select("part", "version", "column").collect()
    if not last:
        return None
    paths = sorted({f"{target}/versions/version={r.version}" for r in last})
    rows = spark.read.option("basePath", f"{target}/versions").parquet(*paths)
    current = spark.createDataFrame([(r.part, r.version) for r in last], "part string, version string")
    same = (rows["version"] == current["version"]) & rows[last[0].column].cast("string").eqNullSafe(current["part"])
    return rows.join(current, same, "left_semi").drop("version")


def replace_partitions(df: DataFrame, target: str, partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    spark = df.sparkSession
    commits = _commits(spark, target)
    sequence = 1 + ((commits.agg(F.max("sequence")).first()[0] or 0) if commits is not None else 0)
    version = f"v{sequence}-{uuid.uuid4().hex[:12]}"
    path = f"{target}/versions/version={version}"
    # Rebalancing keeps a date's rows in few files however many tasks held some.
    df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    written = read_parquet_or_none(spark, path)
    if written is not None:
        parts = written.select(F.lit(partition_by).alias("column"), F.col(partition_by).cast("string").alias("part")).distinct()
        parts = parts.select("column", "part", F.lit(sequence).cast("long").alias("sequence"), F.lit(version).alias("version"))
        parts.coalesce(1).write.parquet(f"{target}/commits/{version}")
    _written.setdefault(target, set()).add(version)
    if sequence % KEEP_COMMITS == 0:
        _remove_replaced(spark, target, sequence - KEEP_COMMITS)


def _remove_replaced(spark: SparkSession, target: str, until: int) -> None:
    """Remove this run's versions that no partition used any more at commit ``until``."""
    used = {r.version for r in _commits(spark, target, until).select("version").distinct().collect()}
    for version in sorted(_written[target] - used):
        if int(version[1:].split("-")[0]) <= until:
            remove_folder(spark, f"{target}/versions/version={version}")
            remove_folder(spark, f"{target}/commits/{version}")
            _written[target].remove(version)


def _with_stored(batch: DataFrame, target: str, partition_by: str) -> DataFrame:
    """``batch`` and the stored rows of the partitions it touches."""
    stored = read_current(batch.sparkSession, target)
    if stored is None:
        return batch
    touched = stored.join(batch.select(partition_by).distinct(), partition_by, "left_semi")
    return touched.select(*batch.columns).unionByName(batch)


def upsert_latest(
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    order_by: str,
    values: Sequence[str],
    partition_by: str,
) -> None:
    """Merge ``batch`` into ``target``: per key the row with the largest ``order_by`` wins.

    ``partition_by`` must be one of ``keys``, so every key lives in one
    partition and a partition can be rewritten on its own.
    """
    if partition_by not in keys:
        raise ValueError("the partition column must be part of the key")
    columns = [*keys, *values, order_by]
    combined = _with_stored(batch.select(*columns), target, partition_by)
    replace_partitions(latest_per_key(combined, keys, order_by, values).select(*columns), target, partition_by)


def append_distinct(batch: DataFrame, target: str, partition_by: str) -> None:
    """Add rows to a table keeping each distinct row once, so replays add nothing."""
    replace_partitions(_with_stored(batch, target, partition_by).distinct(), target, partition_by)
