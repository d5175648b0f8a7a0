"""Spark session settings and the shared working folder.

Jobs that cut lineage or keep state (curated merges, streams, the incremental
extract, the scheduled report run) write into the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only a local session without one gets a private folder, so a
machine-local temporary directory is never used on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "revdesk") -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI).

    ``shuffle_partitions`` defaults to 8 for a local session; on a cluster the
    cluster's own setting is kept (size it to the data, for example a few
    thousand for tens of terabytes) and AQE coalesces small partitions at run
    time and splits skewed join partitions.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also registered for ``checkpoint()``.

    A local session without the setting gets a fresh private folder; a cluster
    session without it is an error, because executors could not share a
    machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="revdesk-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_parquet_or_none(spark: SparkSession, path: str, schema=None, **options):
    """The Parquet table at ``path``, or ``None`` when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    reader = spark.read.options(**options)
    reader = reader.schema(schema) if schema is not None else reader
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever file system holds it; for folders that the calling run made itself."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
