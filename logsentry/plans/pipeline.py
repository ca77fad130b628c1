"""Whole-pipeline plans: the scheduled window cycle and the dashboard response."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.operators import alerts as A
from logsentry.operators import dashboards as D
from logsentry.operators import enrich as E
from logsentry.operators import features as FT
from logsentry.operators import incidents as L
from logsentry.operators import rules as R
from logsentry.operators import scoring as SC
from logsentry.operators import signals as G
from logsentry.operators.lookbacks import WINDOW_COUNTS, count_windows
from logsentry.operators.normalize import normalize
from logsentry.plans.stages import expression_codegen, materialize
from logsentry.schemas import ALERT_COLUMNS, K
from logsentry.sources.lookups import Lookups
from logsentry.sources.tables import WINDOW, read_windows, to_utc, write_windows


STAGES = ("normalized_logs", "enriched_logs", "features", "anomalies", "anomaly_signals", "rule_matches", "alerts")
SINCE = "since"  # a row of window counts that says from when on the windows before it have been counted


def run_window_cycle(raw: DataFrame, lookups: Lookups, rules: list, stored_anomalies: DataFrame,
                     stored_alerts: DataFrame, out_dir: str, start=None, end=None,
                     history_days: int = 7) -> DataFrame:
    """Every stage for the five-minute windows in [start, end); returns one row per stage with its row count.

    Writes the tables of ``STAGES`` and ``window_counts`` under ``out_dir``, to be read with
    ``read_windows``.  A run replaces all rows of its windows, also by nothing.  Stages that look back
    read the features, counts and alerts that earlier runs have stored, so a run costs as much as its
    own logs.  Only if no run has stored the window before ``start``, the logs of ``history_days``
    before it are counted first.

    When late logs come in, run their windows again, and then those whose lookbacks reach them.
    Without ``start`` and ``end``, all windows that have logs are run.  Summaries are a side branch:
    they read anomalies and never block alerts.
    """
    spark = raw.sparkSession
    if start is None or end is None:
        window = F.unix_millis(E.window_start(F.col("timestamp")))
        low, high = raw.agg(F.min(window), F.max(window) + 300_000).first()
        start, end = start if start is not None else low or 0, end if end is not None else high or 300_000
        history_days = 0 if start == low else history_days
    start, end = to_utc(start), to_utc(end)

    def between(a, b) -> DataFrame:
        return raw.filter((F.col("timestamp") >= F.lit(a)) & (F.col("timestamp") < F.lit(b)))

    def path(name: str) -> str:
        return f"{out_dir}/{name}"

    def save(df: DataFrame, name: str, time_col: str, delay: dt.timedelta = dt.timedelta(0), first=start) -> DataFrame:
        until = end if first == start else start
        write_windows(df, path(name), time_col, first, until, delay)
        return read_windows(spark, path(name), df.schema, time_col, first, until, delay)

    def before(name: str, schema, time_col: str, lookback: dt.timedelta, delay: dt.timedelta = dt.timedelta(0)) -> DataFrame:
        return read_windows(spark, path(name), schema, time_col, start - lookback, start, delay)

    counted = before("window_counts", WINDOW_COUNTS, "window_start", WINDOW).filter(F.col("kind") == SINCE).first()
    since = counted["last"] if counted else start - dt.timedelta(days=history_days)
    if not counted and history_days:
        older = materialize(normalize(between(since, start)), "cycle-history", whole_stage=False)
        older = materialize(E.enrich(older, lookups), "cycle-history-enriched")
        save(count_windows(older), "window_counts", "window_start", first=since)
        save(FT.build_window_features(older), "features", "window_start", first=since)

    with expression_codegen(spark):
        norm = save(normalize(between(start, end)), "normalized_logs", "timestamp")
    windows = F.explode(F.sequence(F.lit(start), F.lit(end - WINDOW), F.lit(WINDOW)))
    marks = spark.range(1).select(windows.alias("window_start"), *[F.lit("").alias(c) for c in K], F.lit(SINCE).alias("kind"),
                                  F.lit("").alias("name"), F.lit(0).cast("long").alias("n"), F.lit(since).alias("last"))
    save(count_windows(norm).unionByName(marks), "window_counts", "window_start")

    counts = before("window_counts", WINDOW_COUNTS, "window_start", dt.timedelta(days=7))
    hour = F.col("window_start") >= F.lit(start - dt.timedelta(hours=1))
    rates = counts.filter(hour & F.col("kind").isin("logs", "errors")).groupBy("window_start", *K).agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"{name}_logs")
          for kind, name in (("logs", "total"), ("errors", "error"))])
    enr = save(E.enrich(norm, lookups, rates), "enriched_logs", "timestamp")
    feats = save(FT.build_window_features(enr), "features", "window_start")
    recent = before("features", feats.schema, "window_start", dt.timedelta(days=1)).unionByName(feats)
    anoms = save(SC.detect_anomalies(recent, first=int(start.timestamp())), "anomalies", "window")
    sigs = save(G.detect_anomaly_signals(enr, recent, earlier=counts), "anomaly_signals", "window_start")
    matches = save(R.apply_rules(feats, enr, rules), "rule_matches", "window")
    summaries = L.summarize_incidents(L.incident_context(anoms, matches, enr))

    # Stored rows of a window and service that this run has scored anew don't count again.
    scored = ["window", "project", "cluster", "namespace", "service", "model"]
    in_range = (F.col("window") >= F.lit(start)) & (F.col("window") < F.lit(end))
    earlier = stored_anomalies.filter(in_range).join(anoms.select(*scored).distinct(), scored, "left_anti")
    digests = materialize(A.alert_digests(anoms.unionByName(earlier), matches), "cycle-digests")
    # An alert is raised at the end of its window.
    sent = stored_alerts.select(*ALERT_COLUMNS).unionByName(
        before("alerts", stored_alerts.select(*ALERT_COLUMNS).schema, "created_at", dt.timedelta(hours=1), WINDOW))
    outbox = save(A.raise_window_alerts(digests, sent), "alerts", "created_at", WINDOW)
    stages = [*zip(STAGES, (norm, enr, feats, anoms, sigs, matches, outbox)), ("summaries", summaries)]
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages])


def soc_dashboard(enriched: DataFrame, anomalies: DataFrame, start=None, end=None, service=None,
                  namespace=None, as_of=None, counts: DataFrame | None = None) -> DataFrame:
    """One dashboard response: (panel, rows as a JSON array) for every panel.

    With stored ``counts`` (``dashboards.panel_counts``), the counting panels don't read the logs,
    unless the range starts or ends within five minutes.
    """
    whole = all(t is None or to_utc(t).timestamp() % WINDOW.total_seconds() == 0 for t in (start, end))
    counts = counts if counts is not None and whole else enriched
    rng = dict(start=start, end=end, service=service, namespace=namespace)
    ranked = D.ranked_anomalies(anomalies, **rng)
    flows = D.network_flows(enriched, **rng)
    panels = {
        "kpi": D.kpi_stats(counts, **rng),
        "security_timeline": D.security_timeline(counts, **rng),
        "threat_distribution": D.threat_distribution(anomalies, **rng),
        "top_attack_sources": D.top_attack_sources(counts, **rng),
        "ranked_anomalies": ranked,
        "attributed_anomalies": D.attribute_anomalies(ranked, enriched),
        "network_flows": flows,
        "flow_graph": D.flow_graph(flows),
        "security_posture": D.security_posture(enriched, anomalies, as_of=as_of, **rng),
        "recent_iam_changes": D.recent_iam_changes(enriched, **rng),
        "traffic_stats": D.traffic_stats(counts, **rng),
        "attack_heatmap": D.attack_heatmap(counts, **rng),
        "typed_recent_logs": D.typed_recent_logs(enriched, **rng),
    }
    out = None
    for name, df in panels.items():
        part = df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("rows")).select(
            F.lit(name).alias("panel"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
