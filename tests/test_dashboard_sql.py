import datetime as dt
import math

import duckdb
import pytest

from logsentry.operators.dashboards_sql import DASHBOARD_SQL
from logsentry.plans import jobs
from logsentry.session import scratch_path


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(spark, small_dir):
    path = scratch_path(spark, "enriched-for-sql")
    jobs.enriched(spark, small_dir).write.mode("overwrite").parquet(path)
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    c.execute(f"CREATE VIEW enriched_logs AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(DASHBOARD_SQL))
def test_dashboard_equals_reference_sql(spark, small_dir, con, name):
    exp = [tuple(_norm(v) for v in r) for r in con.execute(DASHBOARD_SQL[name]).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, small_dir).collect()]
    assert got == exp
