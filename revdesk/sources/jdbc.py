"""Reading the operational database's tables over JDBC as parallel range reads.

The statistics tables are read in ``num_partitions`` slices of a range column
(``ref_date`` for the daily tables, ``msg_id`` for notices), so a large table
is fetched by many executors at once instead of through one connection.
Filters and column selections written on the result are pushed into the
database query by Spark.  Rows are cast to the declared schemas at the edge,
so the jobs see the same types as from the Parquet copies.

Connection details (URL, user, password, driver class) are always inputs of
the caller; none is stored here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk import schemas
from revdesk.sources.tables import table_path

# Range column used to split each database table into parallel reads.
RANGE_COLUMNS = {
    "follower_daily": "ref_date",
    "ad_stats": "ref_date",
    "notifications": "msg_id",
}


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10_000,
    range_column: str | None = None,
    bounds: tuple | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for one table; a range column needs its bounds and a partition count.

    Date-times are read without a zone, so they don't shift between the zones
    of the machine and the session.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), "preferTimestampNTZ": "true"}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if range_column is not None:
        if bounds is None or num_partitions is None:
            raise ValueError("a range column needs bounds and num_partitions")
        lower, upper = bounds
        opts.update(
            partitionColumn=range_column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(num_partitions),
        )
    return opts


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` cast to the declared schema of table ``name``, in its column order."""
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def range_bounds(spark: SparkSession, url: str, table: str, column: str, **connection) -> tuple:
    """(min, max) of ``column``, computed by the database as one aggregate row."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**jdbc_options(url, query, **connection)).load().first()
    return row["lo"], row["hi"]


def _read_split(spark: SparkSession, url: str, name: str, source: str, num_partitions: int, **connection) -> DataFrame:
    """``source`` (a table or a parenthesised query) read in range slices, cast to ``name``'s schema."""
    column = RANGE_COLUMNS.get(name)
    opts = jdbc_options(url, source, **connection)
    if column is not None and num_partitions > 1:
        lo, hi = range_bounds(spark, url, source, column, **connection)
        if lo is not None and hi is not None and lo != hi:
            opts = jdbc_options(url, source, range_column=column, bounds=(lo, hi), num_partitions=num_partitions, **connection)
    return conform(spark.read.format("jdbc").options(**opts).load(), name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    num_partitions: int = 64,
    db_table: str | None = None,
    **connection,
) -> DataFrame:
    """One desk table from the database, split on its range column when it has one."""
    return _read_split(spark, url, name, db_table or name, num_partitions, **connection)


def load_window_query(table: str, low: _dt.datetime | None, high: _dt.datetime, column: str = "fetched_at") -> str:
    """A subquery selecting the rows of ``table`` loaded in ``(low, high]``."""
    cond = [f"{column} <= '{high.isoformat(sep=' ')}'"]
    if low is not None:
        cond.insert(0, f"{column} > '{low.isoformat(sep=' ')}'")
    return f"(SELECT * FROM {table} WHERE {' AND '.join(cond)}) increment"


def read_jdbc_increment(
    spark: SparkSession,
    url: str,
    name: str,
    low: _dt.datetime | None,
    high: _dt.datetime,
    num_partitions: int = 64,
    db_table: str | None = None,
    **connection,
) -> DataFrame:
    """Rows of ``name`` loaded in ``(low, high]``, selected by the database itself.

    The load-time window is part of the query sent to the database, so only
    the new rows leave it, whatever casts follow on the Spark side.
    """
    return _read_split(spark, url, name, load_window_query(db_table or name, low, high), num_partitions, **connection)


def snapshot_database(
    spark: SparkSession,
    url: str,
    data_dir: str,
    names: tuple[str, ...] = ("accounts", "follower_daily", "ad_stats", "notifications"),
    num_partitions: int = 64,
    **connection,
) -> None:
    """Copy the database tables into ``data_dir`` as Parquet, replacing earlier copies."""
    for name in names:
        df = read_jdbc_table(spark, url, name, num_partitions, **connection)
        df.write.mode("overwrite").parquet(table_path(data_dir, name))
