"""Stored tables that repeated runs write to."""

import datetime as dt

from pyspark.sql import functions as F

from logsentry.sources import dated
from logsentry.operators.incidents import summarize_incidents
from logsentry.plans import jobs, stages
from logsentry.session import scratch_path
from logsentry.sources.dated import expire_dates, read_dates, replace_dates, tables_dir

LOGS = "timestamp timestamp, x string"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 6, day, hour)


def test_a_repeated_run_replaces_its_dates_only(spark):
    path = scratch_path(spark, "dated")
    make = lambda *rows: spark.createDataFrame(list(rows), LOGS)
    schema = make().schema
    now = lambda: sorted(r["x"] for r in read_dates(spark, path, schema).collect())
    assert now() == []
    first = replace_dates(make((at(1), "a"), (at(1), "a"), (at(2), "b"), (None, "timeless")), path, "timestamp", "cloud")
    replace_dates(make((at(1), "pod")), path, "timestamp", "pods")
    assert now() == ["a", "a", "b", "pod", "timeless"]
    for _ in range(2):
        replace_dates(make((at(2), "c"), (at(3), "d"), (None, "new")), path, "timestamp", "cloud")
        assert now() == ["a", "a", "c", "d", "new", "pod"]
    replace_dates(make(), path, "timestamp", "cloud")
    assert len(now()) == 6
    # What an earlier run returned can still be read.
    assert sorted(r["x"] for r in first.collect()) == ["a", "a", "b", "timeless"]


def test_expired_rows_leave_the_table(spark):
    path = scratch_path(spark, "dated")
    rows = [(at(day, hour), f"{day}-{hour}") for day in (1, 2, 3) for hour in (6, 18)] + [(None, "timeless")]
    logs = spark.createDataFrame(rows, LOGS)
    replace_dates(logs, path, "timestamp", "cloud")
    replace_dates(logs.filter("x = '1-6'"), path, "timestamp", "pods")
    names = lambda df: sorted(r["x"] for r in df.collect())
    for _ in range(2):
        # Raw logs are kept for 30 days.
        left = expire_dates(spark, path, logs.schema, "raw_logs", at(2, 18) + dt.timedelta(days=30))
        assert names(left) == ["2-18", "3-18", "3-6"]
    assert names(expire_dates(spark, path, logs.schema, "raw_logs", at(9) + dt.timedelta(days=30))) == []


def test_jobs_run_again_leave_the_same_stored_rows(spark, small_dir):
    folder = tables_dir(spark, small_dir)

    def run():
        stages.clear(spark)
        found = {}
        for name, job in (("raw_logs", jobs.raw_logs), ("normalized_logs", jobs.normalize_logs), ("features", jobs.build_window_features),
                          ("alerts", jobs.raise_window_alerts), ("summarized_anomalies", jobs.merge_summaries)):
            returned = job(spark, small_dir)
            stored = read_dates(spark, f"{folder}/{name}", returned.schema)
            sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in (returned, stored)]
            assert sums[0] == sums[1] and sums[0][0] > 0, name
            found[name] = sums[0]
        return found

    assert run() == run()


def test_new_answers_are_stored_in_the_cache(spark):
    # Prompts and answers are made up for the test.
    contexts = spark.createDataFrame([(at(1), "p", "c", "n", f"s{i}", i, f"prompt {i % 3}") for i in range(4)],
                                     "window timestamp, project string, cluster string, namespace string, service string, rank int, prompt string")
    store = scratch_path(spark, "answers")
    ask = lambda rows, prefix: sorted((r["rank"], r["response"], r["cached"]) for r in summarize_incidents(
        rows, None, lambda prompts: prefix + prompts, store=store).collect())
    assert ask(contexts.filter("rank < 2"), "old ") == [(0, "old prompt 0", False), (1, "old prompt 1", False)]
    assert ask(contexts, "new ") == [(0, "old prompt 0", True), (1, "old prompt 1", True), (2, "new prompt 2", False),
                                     (3, "old prompt 0", True)]


def test_tasks_that_sort_rows_by_date_read_little(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dated, "READ_SIZE", "20k")
    rows = spark.range(0, 20_000, 1, 1).selectExpr("timestamp'2026-06-01 12:00:00' as timestamp", "sha2(cast(id as string), 256) as payload")
    rows.write.option("parquet.block.size", 10_000).parquet(f"{tmp_path}/one-file")
    stored = dated.replace_dates(spark.read.parquet(f"{tmp_path}/one-file"), f"{tmp_path}/table", "timestamp")
    assert stored.count() == 20_000 and len(stored.inputFiles()) > 4
