"""Database reads: options for range-split reads and conforming rows to the declared schemas.

No database runs in the tests, so the reads themselves are not exercised here.
"""

import datetime as dt

import pytest

from revdesk.schemas import TABLES
from revdesk.sources.jdbc import conform, jdbc_options, load_window_query


def test_plain_and_range_options():
    # Connection details made up for the test; nothing connects to them.
    plain = jdbc_options("jdbc:mysql://db.example/desk", "accounts", user="reader", password="made-up-for-test")
    assert plain == {"url": "jdbc:mysql://db.example/desk", "dbtable": "accounts", "fetchsize": "10000", "preferTimestampNTZ": "true",
                     "user": "reader", "password": "made-up-for-test"}
    split = jdbc_options("jdbc:mysql://db.example/desk", "ad_stats", range_column="ref_date",
                         bounds=(dt.date(2018, 9, 1), dt.date(2019, 3, 10)), num_partitions=32)
    assert split["partitionColumn"] == "ref_date"
    assert (split["lowerBound"], split["upperBound"], split["numPartitions"]) == ("2018-09-01", "2019-03-10", "32")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "ad_stats", range_column="ref_date")


def test_conform_casts_to_declared_schema(spark):
    raw = spark.createDataFrame(
        [("7", "2019-03-01", "1", "10", "2", "1234", "2019-03-02 08:00:00", "extra")],
        "account_id string, ref_date string, pos_type string, view_count string, click_count string, "
        "income string, fetched_at string, other string",
    )
    out = conform(raw, "ad_stats")
    assert out.schema == TABLES["ad_stats"]
    row = out.first()
    assert (row.ref_date, row.pos_type, row.income) == (dt.date(2019, 3, 1), 1, 1234)


def test_increment_window_is_sent_to_the_database():
    first = load_window_query("ad_stats", None, dt.datetime(2019, 1, 1))
    assert first == "(SELECT * FROM ad_stats WHERE fetched_at <= '2019-01-01 00:00:00') increment"
    later = load_window_query("ad_stats", dt.datetime(2019, 1, 1), dt.datetime(2019, 4, 1, 6, 30))
    assert "fetched_at > '2019-01-01 00:00:00' AND fetched_at <= '2019-04-01 06:30:00'" in later


def test_extract_accepts_a_window_function(spark, sf001, scratch):
    from revdesk.plans.runs import extract_increment, read_lake
    from revdesk.sources.tables import read_table

    table = read_table(spark, sf001, "ad_stats")
    seen = []

    def window(low, high):
        seen.append((low, high))
        rows = table.filter(table.fetched_at <= high)
        return rows if low is None else rows.filter(table.fetched_at > low)

    lake, state = f"{scratch}/lake", f"{scratch}/marks"
    cut1, cut2 = dt.datetime(2018, 12, 1), dt.datetime(2100, 1, 1)
    extract_increment(spark, window, "ad_stats", lake, state, cut1)
    extract_increment(spark, window, "ad_stats", lake, state, cut2)
    assert extract_increment(spark, window, "ad_stats", lake, state, cut2) is None
    assert seen == [(None, cut1), (cut1, cut2)]
    assert read_lake(spark, lake, state, "ad_stats", TABLES["ad_stats"]).count() == table.count()
