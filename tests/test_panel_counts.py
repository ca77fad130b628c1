"""Panels answered from stored counts equal those answered from the logs."""

import pytest
from pyspark.sql import functions as F

from logsentry.operators import dashboards as D
from logsentry.plans import jobs
from logsentry.plans.pipeline import soc_dashboard

RANGE = {"start": "2026-06-01T06:00:00", "end": "2026-06-02T11:35:00"}
PANELS = [D.security_timeline, D.top_attack_sources, D.traffic_stats, D.attack_heatmap, D.kpi_stats, D.log_volume_5m, D.top_services]


@pytest.mark.parametrize("panel", PANELS, ids=lambda f: f.__name__)
def test_stored_counts_give_the_same_panel(spark, small_dir, panel):
    logs, counts = jobs.enriched(spark, small_dir), jobs.panel_counts(spark, small_dir)
    want = panel(logs, **RANGE)
    got = panel(counts, **RANGE)
    assert got.collect() == want.collect() and got.dtypes == want.dtypes


def test_dashboard_reads_logs_for_ranges_within_five_minutes(spark, small_dir):
    logs, counts, stored = jobs.enriched(spark, small_dir), jobs.panel_counts(spark, small_dir), jobs.stored_anomalies(spark, small_dir)
    inner = {"start": "2026-06-01T06:01:00", "end": "2026-06-01T06:09:00"}
    total = lambda df: df.filter("panel = 'kpi'").first()["rows"]
    assert total(soc_dashboard(logs, stored, counts=counts, **inner)) == total(soc_dashboard(logs, stored, **inner))


@pytest.mark.parametrize("addresses", [0, 1, 999, 30_000, 200_000])
def test_estimated_addresses(spark, small_dir, addresses):
    log = jobs.enriched(spark, small_dir).limit(1).withColumns({"method": F.lit("m"), "ip": F.lit("")})
    ips = spark.range(addresses).select(F.when(F.col("id") > 0, F.col("id").cast("string")).otherwise("").alias("ip"))
    found = D.kpi_stats(log.drop("ip").crossJoin(ips), approximate=True).first()["unique_sources"]
    assert found == addresses if addresses < 1000 else abs(found - addresses) <= 0.02 * addresses
