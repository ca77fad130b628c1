"""Tables that a stream corrects."""

import datetime as dt

from pyspark.sql import functions as F

from logsentry.session import scratch_path
from logsentry.streaming.versioned import read_latest, write_version


def test_a_recomputed_window_can_become_empty(spark):
    at = lambda minute: dt.datetime(2026, 6, 1, 10, minute)
    bound = lambda minute: F.lit(f"2026-06-01 10:{minute:02}:00").cast("timestamp")
    rows = lambda *found: spark.createDataFrame([(at(m), x) for m, x in found], "seen timestamp, x string")
    path = scratch_path(spark, "versions")
    current = lambda: sorted(r["x"] for r in read_latest(spark, path).collect())
    write_version(rows((1, "a"), (7, "b"), (12, "c")), "seen", path, 0, bound(0), bound(15))
    for _ in range(2):  # replaying a batch changes nothing
        write_version(rows((8, "outside"), (10, "d")), "seen", path, 1, bound(10), bound(20))
        assert current() == ["a", "b", "d"]
    write_version(rows(), "seen", path, 2, bound(5), bound(10))
    assert current() == ["a", "d"]
    none = F.lit(None).cast("timestamp")
    write_version(rows((1, "unbounded")), "seen", path, 3, none, none)
    assert current() == ["a", "d"] and [r["x"] for r in read_latest(spark, path, bound(10), bound(15)).collect()] == ["d"]
