"""Rows of one frequent key or window are dealt to several tasks."""

import datetime as dt

from pyspark.sql import functions as F

from logsentry.operators import enrich as E
from logsentry.plans import jobs, stages
from logsentry.schemas import NORMALIZED_COLUMNS
from logsentry.session import scratch_path, setting
from logsentry.sources import tables as TB
from logsentry.sources.lookups import load_lookups

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _wide_rows(spark, n):
    """Rows of 2 KB that don't compress, made up for these tests."""
    noise = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(16)), lambda i: F.sha2((F.col("id") * 16 + i).cast("string"), 512)), "")
    return spark.range(0, n, 1, 16).select("id", noise.alias("payload"))


def _most_rows_in_a_file(spark, path):
    return spark.read.parquet(path).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_rows_without_address_are_split_over_tasks(spark, small_dir):
    n = 45_000
    columns = {c: F.lit("") for c in NORMALIZED_COLUMNS if c != "payload"} | {"timestamp": F.lit(START)}
    rows = _wide_rows(spark, n).withColumns(columns).select(*NORMALIZED_COLUMNS)
    path = scratch_path(spark, "placed")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        E.geo_enrich(rows, load_lookups(spark, small_dir)).write.parquet(path)
    assert spark.read.parquet(path).count() == n
    assert _most_rows_in_a_file(spark, path) < n


def test_threat_tags_split_frequent_keys_over_tasks(spark):
    n = 45_000
    columns = {c: F.lit("") for c in NORMALIZED_COLUMNS if c != "payload"} | {"timestamp": F.lit(START)}
    rows = _wide_rows(spark, n).withColumns(columns).select(*NORMALIZED_COLUMNS)
    rows = E.stored_dim(rows, "rows")  # so that Spark can't see that the keys are constant
    # Made-up indicators, one of each kind, that no row matches.
    indicators = spark.createDataFrame([("ip", "203.0.113.9", "scan"), ("user", "mallory", "leak"), ("service", "miner", "mine")],
                                       "indicator_type string, indicator string, tag string")
    path = scratch_path(spark, "tagged")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        E.tag_threats(rows, indicators).write.parquet(path)
    assert spark.read.parquet(path).count() == n
    assert _most_rows_in_a_file(spark, path) < n


def test_a_large_window_is_split_over_tasks(spark):
    n = 15_000
    rows = _wide_rows(spark, n).withColumn("at", F.lit(START))
    path = scratch_path(spark, "windows")
    span = (START, START + dt.timedelta(hours=1))
    TB.write_windows(rows, path, "at", *span)
    assert TB.read_windows(spark, path, rows.schema, "at", *span).distinct().count() == n
    assert _most_rows_in_a_file(spark, path) < n


def test_error_rates_derive_no_other_fields(spark, small_dir, monkeypatch):
    expected = E.error_rate_5m(jobs.normalized(spark, small_dir)).collect()
    monkeypatch.setattr(stages, "_STAGES", {})
    assert sorted(jobs.error_rate_5m(spark, small_dir).collect()) == sorted(expected)
    assert not {"raw_fields", "normalized"} & {key[2] for key in stages._STAGES}
