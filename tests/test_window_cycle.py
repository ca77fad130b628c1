"""Scheduled runs over one output folder: each replaces its own windows only."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from logsentry.plans.pipeline import run_window_cycle
from logsentry.schemas import INPUT_SCHEMAS, RAW_COLUMNS, SIGNAL_COLUMNS
from logsentry.operators.scoring import _fixed
from logsentry.session import scratch_path
from logsentry.sources.lookups import load_lookups
from logsentry.sources.tables import WINDOW, read_windows

SIGNALS = ", ".join(f"{c} {'timestamp' if c in ('created_at', 'window_start', 'window_end') else 'string'}" for c in SIGNAL_COLUMNS)


def test_rounding_follows_the_binary_value(spark):
    values = [(1 / 80, 3), (3 / 80, 3), (2.675, 2), (0.125, 2), (0.375, 2), (12.0, 2), (0.0, 3)]
    got = spark.range(1).select(*[_fixed(F.lit(x), n).alias(f"c{i}") for i, (x, n) in enumerate(values)]).first()
    assert list(got) == [f"{x:.{n}f}" for x, n in values]


@pytest.fixture
def cycle(spark):
    """Runs cycles over made-up logs, without lookups and stored alerts."""
    lookups = load_lookups(spark, scratch_path(spark, "no-lookups"))
    stored, alerts = (spark.createDataFrame([], INPUT_SCHEMAS[name]) for name in ("anomaly_records", "alert_records"))

    def run(rows, out, start=None, end=None):
        raw = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'timestamp' else 'string'}" for c in RAW_COLUMNS))
        day = lambda t: t and f"2026-06-01 {t}:00"
        return {r["stage"]: r["rows"] for r in run_window_cycle(raw, lookups, [], stored, alerts, out, day(start), day(end)).collect()}

    return run


def made_up(at: dt.datetime, i: int, severity: str = "ERROR", **payload):
    return (at, "p", "c", "ns", f"svc-{i % 2}", f"pod-{i % 3}", severity, "", "m", f"10.0.0.{i % 5}", "res",
            json.dumps({"message": f"made-up event {'abc'[i % 3]}", **payload}))


START = dt.datetime(2026, 6, 1, 10)


def test_later_windows_leave_earlier_ones(spark, cycle):
    rows = [made_up(START + dt.timedelta(seconds=40 * i), i) for i in range(15)]
    out = scratch_path(spark, "cycles")

    def run(a, b):
        counts = cycle(rows, out, f"10:{a:02}", f"10:{b:02}")
        return counts, spark.read.parquet(f"{out}/normalized_logs").count(), spark.read.parquet(f"{out}/features").count()

    first = run(0, 5)
    assert first[0]["normalized_logs"] == first[1] == 8
    second = run(5, 10)
    assert second[0]["normalized_logs"] == 7 and second[1:] == (15, first[2] + second[0]["features"])
    assert run(5, 10) == second


def test_a_late_success_cancels_a_signal(spark, cycle):
    rows = [made_up(START + dt.timedelta(seconds=i), 0) for i in range(5)]
    out = scratch_path(spark, "cycles")
    stuck = lambda: read_windows(spark, f"{out}/anomaly_signals", SIGNALS, "window_start", START, START + WINDOW).filter(
        "signal_type = 'repeated_failure_no_success'").count()
    cycle(rows, out, "10:00", "10:05")
    assert stuck() == 1
    cycle(rows + [made_up(START, 0, "INFO", status=200)], out, "10:00", "10:05")
    assert stuck() == 0
    # Without its logs, the window loses all rows, and so it does in every table.
    assert set(cycle(rows[:0] + [made_up(START - WINDOW, 0)], out, "10:00", "10:05").values()) == {0}


def test_runs_from_stored_counts_equal_one_run_over_all_logs(spark, cycle):
    rng = random.Random(8)
    rows = []
    for window in range(16):
        burst = 12 if window in (4, 13) else 1
        for i in range(rng.randrange(2, 6) * burst):
            bad = rng.random() < (0.9 if burst > 1 else 0.3)
            rows.append(made_up(START + window * WINDOW + dt.timedelta(seconds=rng.randrange(300)), rng.randrange(1 if burst > 1 else 6),
                                "ERROR" if bad else "INFO", status=500 if bad else 200))
    # The first run finds no counts and takes them from the logs before it; the second one sees its own logs only.
    whole, parts = scratch_path(spark, "cycles"), scratch_path(spark, "cycles")
    cycle(rows, whole)
    cycle([r for r in rows if r[0] < START + 14 * WINDOW], parts, "11:05", "11:10")
    cycle([r for r in rows if r[0] >= START + 14 * WINDOW], parts, "11:10", "11:20")
    first, end = START + 13 * WINDOW, START + 16 * WINDOW
    for name, time in (("enriched_logs", "timestamp"), ("features", "window_start"), ("anomaly_signals", "window_start"), ("anomalies", "window")):
        schema = spark.read.parquet(f"{whole}/{name}").drop("event_date", "event_window", "written_by").schema
        want, got = (sorted(map(str, read_windows(spark, f"{out}/{name}", schema, time, first, end).collect())) for out in (whole, parts))
        assert want and got == want, name
