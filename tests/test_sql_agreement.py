"""Every job against its independent DuckDB statement, on real and on odd tables."""

import inspect

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from revdesk import jobs
from revdesk.plans import duckdb_sql

# Every statement is named <query>_SQL after the job it restates.
NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(duckdb_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": duck_connection(sf001), "odd": duck_connection(odd)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, connections, sf001, odd, name, which):
    data_dir = sf001 if which == "sf0.01" else odd
    job = getattr(jobs, name)
    dated = {"as_of": "2019-03-10"} if "as_of" in inspect.signature(job).parameters else {}
    got = spark_rows(job(spark, data_dir, **dated))
    want = duck_rows(connections[which], getattr(duckdb_sql, f"{name.upper()}_SQL"))
    assert got == want, diff(got, want)
