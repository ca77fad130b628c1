import math

import duckdb
import pytest

from logsentry.operators.outbox_sql import REFERENCE_SQL
from logsentry.plans import jobs

TABLES = ("alert_records", "anomaly_records")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, small_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    exp = [tuple(_norm(v) for v in r) for r in con.execute(REFERENCE_SQL[name]).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, small_dir).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, exp))
