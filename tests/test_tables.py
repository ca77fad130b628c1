import datetime as dt

from pyspark.sql import functions as F

from logsentry.operators import dashboards as D
from logsentry.plans import jobs
from logsentry.session import scratch_path
from logsentry.sources import tables as TB


def test_approximate_distinct_sources(spark, small_dir):
    e = jobs.enriched(spark, small_dir)
    exact = D.kpi_stats(e).first()
    approx = D.kpi_stats(e, approximate=True).first()
    assert approx.total_events == exact.total_events and approx.attack_sources == exact.attack_sources
    if exact.unique_sources < 1000:
        assert approx.unique_sources == exact.unique_sources
    # Many distinct values: the estimate stays within 2 percent.
    wide = spark.range(200_000).select(F.col("id").cast("string").alias("ip"), F.lit("x").alias("method"),
                                       F.lit("s").alias("service"), F.lit("INFO").alias("severity"),
                                       F.lit("").alias("message"), F.lit(0).alias("status_code"),
                                       F.lit(20).alias("severity_num"), F.lit("UNKNOWN").alias("geo_country"),
                                       F.lit(dt.datetime(2026, 6, 1)).alias("timestamp"))
    est = D.kpi_stats(wide, approximate=True).first().unique_sources
    assert abs(est - 200_000) / 200_000 < 0.02


def test_retention_rewrite_keeps_rows_after_cut(spark, small_dir):
    raw = jobs.raw_logs(spark, small_dir)
    path = scratch_path(spark, "retention-src")
    TB.write_partitioned_logs(raw, path)
    _lo, hi = raw.agg(F.min("timestamp"), F.max("timestamp")).first()
    as_of = hi + dt.timedelta(days=30) - dt.timedelta(hours=12)
    kept = TB.expire_partitions(spark, path, "raw_logs", as_of.replace(tzinfo=dt.timezone.utc),
                                scratch_path(spark, "retention-out"))
    expected = TB.apply_retention(raw, "raw_logs", as_of.replace(tzinfo=dt.timezone.utc)).count()
    assert sum(r.rows for r in kept.collect()) == expected
    assert 0 < expected < raw.count()
