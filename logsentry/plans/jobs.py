"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``.  Upstream stages shared by
several jobs come from ``plans.stages`` so each is computed once per application.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators import alerts as A
from logsentry.operators import dashboards as D
from logsentry.operators import enrich as E
from logsentry.operators import features as FT
from logsentry.operators import host_rules as H
from logsentry.operators import incidents as L
from logsentry.operators import investigations as I
from logsentry.operators import normalize as N
from logsentry.operators import rules as R
from logsentry.operators import scoring as SC
from logsentry.operators import signals as G
from logsentry.plans import pipeline as P
from logsentry.plans.stages import stage
from logsentry.schemas import RAW_COLUMNS
from logsentry.session import scratch_path
from logsentry.sources import cloud_entries as CE
from logsentry.sources import pod_inventory as PI
from logsentry.sources import pod_logs as PL
from logsentry.sources import tables as TB
from logsentry.sources.dated import expire_dates, replace_dates, tables_dir
from logsentry.sources.lookups import RANGE_COLUMNS, invalid_range_count, load_lookups

from logsentry.sources.tables import read_table

log = logging.getLogger("logsentry")


# ---------------------------------------------------------------- sources

def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_entries")


def cluster_projects(spark, data_dir):
    return stage(spark, data_dir, "cluster_projects", lambda: PI.cluster_projects(entries(spark, data_dir)))


def pod_services(spark, data_dir):
    return stage(spark, data_dir, "pod_services",
                 lambda: PI.pod_services(read_table(spark, data_dir, "pod_snapshots")))


def split_lines(spark, data_dir):
    return PL.split_pod_logs(read_table(spark, data_dir, "pod_log_chunks"))


def cloud_raw(spark, data_dir):
    return CE.cloud_entries_to_raw(CE.select_log_entries(entries(spark, data_dir)))


def pod_log_raw(spark, data_dir):
    lines = split_lines(spark, data_dir)
    svc, proj = pod_services(spark, data_dir), cluster_projects(spark, data_dir)
    return PL.parse_k8s_logs(lines, svc, proj).unionByName(PL.parse_aks_logs(lines, svc, proj))


def inventory_raw(spark, data_dir):
    return PI.pod_inventory(read_table(spark, data_dir, "pod_snapshots"), cluster_projects(spark, data_dir))


def _ingest(spark, data_dir, source: str, build) -> DataFrame:
    """The rows of one source, stored as its part of the raw log table."""
    return stage(spark, data_dir, f"raw-{source}", lambda: TB.stored_logs_for_write(build(spark, data_dir)).select(*RAW_COLUMNS),
                 time_col="timestamp", table="raw_logs", part=source)


def raw_logs(spark, data_dir) -> DataFrame:
    """Union of the three ingest jobs, timestamps at whole seconds."""
    return reduce(DataFrame.unionByName, [_ingest(spark, data_dir, source, build) for source, build in (
        ("cloud", cloud_raw), ("pods", pod_log_raw), ("inventory", inventory_raw))])


def lookups(spark, data_dir):
    return load_lookups(spark, data_dir)


def raw_fields(spark, data_dir) -> DataFrame:
    """Raw rows with every derived field; per-row queries and normalization project from it."""
    return stage(spark, data_dir, "raw_fields", lambda: N.raw_with_fields(raw_logs(spark, data_dir)), whole_stage=False)


def normalized(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "normalized", lambda: N.normalize_fields(raw_fields(spark, data_dir)),
                 time_col="timestamp", table="normalized_logs")


def enriched(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "enriched", lambda: E.enrich(normalized(spark, data_dir), lookups(spark, data_dir)),
                 time_col="timestamp", table="enriched_logs")


# ---------------------------------------------------------------- query jobs: sources

def select_log_entries(spark, data_dir):
    return CE.select_log_entries(entries(spark, data_dir))


def cloud_entries_to_raw(spark, data_dir):
    return cloud_raw(spark, data_dir)


def split_pod_logs(spark, data_dir):
    return split_lines(spark, data_dir)


def parse_access_logs(spark, data_dir):
    return PL.parse_access_logs(split_lines(spark, data_dir))


def parse_k8s_logs(spark, data_dir):
    return PL.parse_k8s_logs(split_lines(spark, data_dir), pod_services(spark, data_dir),
                             cluster_projects(spark, data_dir))


def parse_aks_logs(spark, data_dir):
    return PL.parse_aks_logs(split_lines(spark, data_dir), pod_services(spark, data_dir),
                             cluster_projects(spark, data_dir))


def select_pods(spark, data_dir):
    return PI.select_pods(read_table(spark, data_dir, "pod_snapshots"))


def pod_inventory(spark, data_dir):
    return inventory_raw(spark, data_dir)


# ---------------------------------------------------------------- query jobs: normalization

def canonical_entities(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "service_c", "pod_c")


def canonical_ips(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "ip_c")


def rank_severity(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "severity_u", "severity_num")


def extract_identity(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "identity", "request_id")


def extract_message(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "msg")


def classify_outcome(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "status_code", "is_success")


def error_signatures(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "error_signature")


def display_messages(spark, data_dir):
    return raw_fields(spark, data_dir).select(*RAW_COLUMNS, "message")


def normalize_logs(spark, data_dir):
    return normalized(spark, data_dir)


# ---------------------------------------------------------------- query jobs: enrichment

def classify_ips(spark, data_dir):
    return E.classify_ips(normalized(spark, data_dir))


def geo_enrich(spark, data_dir):
    return E.geo_enrich(normalized(spark, data_dir), lookups(spark, data_dir))


def assign_owner(spark, data_dir):
    return E.assign_owner(normalized(spark, data_dir), lookups(spark, data_dir).owners)


def tag_threats(spark, data_dir):
    return E.tag_threats(normalized(spark, data_dir), lookups(spark, data_dir).indicators)


def extract_iam_roles(spark, data_dir):
    return E.extract_iam_roles(normalized(spark, data_dir))


def baseline_error_rate(spark, data_dir):
    return E.baseline_error_rate(normalized(spark, data_dir))


def enrich_logs(spark, data_dir):
    return enriched(spark, data_dir)


def error_rate_5m(spark, data_dir):
    """The five-minute rollup, persisted as a stage table.

    It normalizes the raw rows itself, so that Spark derives only the fields it counts by.
    """
    return stage(spark, data_dir, "error_rate_5m", lambda: E.error_rate_5m(N.normalize(raw_logs(spark, data_dir))),
                 time_col="window_start")


def load_lookups_job(spark, data_dir):
    """Usable address ranges; rows whose range text does not parse are skipped and counted in the log."""
    bad = invalid_range_count(read_table(spark, data_dir, "geo_cidrs")).first()[0]
    log.info("address ranges skipped as invalid: %d", bad)
    return lookups(spark, data_dir).ranges.select(*RANGE_COLUMNS)


# ---------------------------------------------------------------- features, signals, rules, scoring


def features(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "features", lambda: FT.build_window_features(enriched(spark, data_dir)),
                 time_col="window_start", table="features")


def baselines(spark, data_dir) -> DataFrame:
    return FT.service_baselines(features(spark, data_dir))


def volume_features(spark, data_dir):
    return FT.volume_features(enriched(spark, data_dir))


def security_counters(spark, data_dir):
    return FT.security_counters(enriched(spark, data_dir))


def ip_entropy(spark, data_dir):
    return FT.ip_entropy(enriched(spark, data_dir))


def api_abuse_rate(spark, data_dir):
    return features(spark, data_dir).select("window_start", "window_end", *FT.K, "api_abuse_rate")


def pod_restart_rate(spark, data_dir):
    return features(spark, data_dir).select("window_start", "window_end", *FT.K, "pod_restart_rate")


def build_window_features(spark, data_dir):
    return features(spark, data_dir)


def service_baselines(spark, data_dir):
    return baselines(spark, data_dir)


def new_error_signature(spark, data_dir):
    return G.new_error_signature(enriched(spark, data_dir))


def error_burst(spark, data_dir):
    return G.error_burst(enriched(spark, data_dir), baselines(spark, data_dir))


def service_behavior_deviation(spark, data_dir):
    return G.service_behavior_deviation(enriched(spark, data_dir), baselines(spark, data_dir))


def repeated_failure_no_success(spark, data_dir):
    return G.repeated_failure_no_success(enriched(spark, data_dir))


def cross_pod_error_correlation(spark, data_dir):
    return G.cross_pod_error_correlation(enriched(spark, data_dir))


def log_volume_spike(spark, data_dir):
    return G.log_volume_spike(enriched(spark, data_dir))


def pod_specific_anomaly(spark, data_dir):
    return G.pod_specific_anomaly(enriched(spark, data_dir))


def signals(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "signals",
                 lambda: G.detect_anomaly_signals(enriched(spark, data_dir), features(spark, data_dir)),
                 time_col="window_start", table="anomaly_signals")


def detect_anomaly_signals(spark, data_dir):
    return signals(spark, data_dir)


def rules(spark, data_dir):
    return R.load_rules(read_table(spark, data_dir, "detection_rules"))


def threshold_rule_matches(spark, data_dir):
    return R.threshold_rule_matches(features(spark, data_dir), rules(spark, data_dir))


def log_rule_matches(spark, data_dir):
    return R.log_rule_matches(enriched(spark, data_dir), rules(spark, data_dir))


def rule_matches(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "rule_matches",
                 lambda: R.apply_rules(features(spark, data_dir), enriched(spark, data_dir), rules(spark, data_dir)),
                 time_col="window", table="rule_matches")


def apply_detection_rules(spark, data_dir):
    return rule_matches(spark, data_dir)


def training_sets(spark, data_dir):
    return SC.training_sets(features(spark, data_dir))


def zscores(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "zscores", lambda: SC.zscore_scores(features(spark, data_dir)))


def zscore_scores(spark, data_dir):
    return zscores(spark, data_dir)


def model_scores(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "model_scores", lambda: SC.model_scores(features(spark, data_dir)))


def isolation_forest_scores(spark, data_dir):
    return model_scores(spark, data_dir).select(*SC.WK, "iso_raw")


def autoencoder_scores(spark, data_dir):
    return model_scores(spark, data_dir).select(*SC.WK, "ae_raw")


def ensemble_scores(spark, data_dir):
    return SC.ensemble_scores(zscores(spark, data_dir).join(model_scores(spark, data_dir), SC.WK))


def explain_anomalies(spark, data_dir):
    return SC.explain_anomalies(features(spark, data_dir), zscores(spark, data_dir))


def size_models(spark, data_dir):
    return SC.size_models(features(spark, data_dir))


def anomalies(spark, data_dir) -> DataFrame:
    def build():
        ens = ensemble_scores(spark, data_dir)
        reasons = explain_anomalies(spark, data_dir)
        out = ens.join(reasons, SC.WK)
        return out.select((F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("created_at"),
                          F.col("window_start").alias("window"), *FT.K, "score", "confidence",
                          F.lit(SC.MODEL_NAME).alias("model"), "risk_level", "reason", F.lit("").alias("llm_summary"))
    return stage(spark, data_dir, "anomalies", build, time_col="window", table="anomalies")


def detect_anomalies(spark, data_dir):
    return anomalies(spark, data_dir)


# ---------------------------------------------------------------- alerts, dashboards, incidents, hosts


def stored_anomalies(spark, data_dir):
    return read_table(spark, data_dir, "anomaly_records")


def stored_alerts(spark, data_dir):
    return read_table(spark, data_dir, "alert_records")


def host_events(spark, data_dir):
    return read_table(spark, data_dir, "host_events")


def list_alerts(spark, data_dir):
    return A.list_alerts(stored_alerts(spark, data_dir))


def alert_stats(spark, data_dir):
    return A.alert_stats(stored_alerts(spark, data_dir))


def find_alert(spark, data_dir):
    return A.find_alert(stored_alerts(spark, data_dir))


def dedup_alerts(spark, data_dir):
    return A.dedup_alerts(stored_alerts(spark, data_dir))


def route_alerts(spark, data_dir):
    return A.route_alerts(stored_alerts(spark, data_dir))


def alert_digests(spark, data_dir):
    return A.alert_digests(stored_anomalies(spark, data_dir), rule_matches(spark, data_dir))


def raise_window_alerts(spark, data_dir):
    """Adds the alerts of all windows to the outbox; a repeated run puts them in place of its earlier ones."""
    digests = stage(spark, data_dir, "digests", lambda: alert_digests(spark, data_dir))
    return replace_dates(A.raise_window_alerts(digests, stored_alerts(spark, data_dir)),
                         f"{tables_dir(spark, data_dir)}/alerts", "created_at")


def panel_counts(spark, data_dir) -> DataFrame:
    """The stored counts that all counting panels are answered from."""
    return stage(spark, data_dir, "panel_counts", lambda: D.panel_counts(enriched(spark, data_dir)), time_col="timestamp")


def security_timeline(spark, data_dir):
    return D.security_timeline(panel_counts(spark, data_dir))


def threat_distribution(spark, data_dir):
    return D.threat_distribution(stored_anomalies(spark, data_dir))


def top_attack_sources(spark, data_dir):
    return D.top_attack_sources(panel_counts(spark, data_dir))


def ranked_anomalies(spark, data_dir):
    return D.ranked_anomalies(stored_anomalies(spark, data_dir))


def attribute_anomalies(spark, data_dir):
    return D.attribute_anomalies(ranked_anomalies(spark, data_dir), enriched(spark, data_dir))


def network_flows(spark, data_dir):
    return D.network_flows(enriched(spark, data_dir))


def flow_graph(spark, data_dir):
    return D.flow_graph(network_flows(spark, data_dir))


def security_posture(spark, data_dir):
    return D.security_posture(enriched(spark, data_dir), stored_anomalies(spark, data_dir))


def recent_iam_changes(spark, data_dir):
    return D.recent_iam_changes(enriched(spark, data_dir))


def traffic_stats(spark, data_dir):
    return D.traffic_stats(panel_counts(spark, data_dir))


def attack_heatmap(spark, data_dir):
    return D.attack_heatmap(panel_counts(spark, data_dir))


def kpi_stats(spark, data_dir):
    return D.kpi_stats(panel_counts(spark, data_dir))


def kpi_stats_approx(spark, data_dir):
    return D.kpi_stats(panel_counts(spark, data_dir), approximate=True)


def typed_recent_logs(spark, data_dir):
    return D.typed_recent_logs(enriched(spark, data_dir))


def log_feed(spark, data_dir):
    return D.log_feed(enriched(spark, data_dir))


def top_ip_flow_graph(spark, data_dir):
    return D.top_ip_flow_graph(enriched(spark, data_dir))


def rule_match_feed(spark, data_dir, prefix: str = "iam."):
    return D.rule_match_feed(rule_matches(spark, data_dir), prefix=prefix)


def anomaly_feed(spark, data_dir):
    return D.anomaly_feed(stored_anomalies(spark, data_dir))


def signal_feed(spark, data_dir):
    return D.signal_feed(signals(spark, data_dir))


def stage_counts(spark, data_dir):
    return D.stage_counts(raw_logs(spark, data_dir), stored_anomalies(spark, data_dir), rule_matches(spark, data_dir),
                          signals(spark, data_dir))


def log_volume_5m(spark, data_dir):
    return D.log_volume_5m(panel_counts(spark, data_dir))


def detections_timeline(spark, data_dir):
    return D.detections_timeline(stored_anomalies(spark, data_dir), signals(spark, data_dir))


def live_logs(spark, data_dir):
    return D.live_logs(enriched(spark, data_dir))


def top_services(spark, data_dir):
    return D.top_services(panel_counts(spark, data_dir))


def latest_anomalies(spark, data_dir):
    return D.latest_anomalies(stored_anomalies(spark, data_dir))


def soc_dashboard(spark, data_dir):
    return P.soc_dashboard(enriched(spark, data_dir), stored_anomalies(spark, data_dir), counts=panel_counts(spark, data_dir))


def incident_context(spark, data_dir):
    return L.incident_context(stored_anomalies(spark, data_dir), rule_matches(spark, data_dir),
                              enriched(spark, data_dir))


def stored_prompts(spark, data_dir):
    """Prompts as the context stage has stored them, repeated rows once."""
    return read_table(spark, data_dir, "incident_prompts").dropDuplicates(["incident_id"])


def summary_cache_misses(spark, data_dir):
    return L.summary_cache_misses(stored_prompts(spark, data_dir), read_table(spark, data_dir, "summary_cache"))


def summarize_incidents(spark, data_dir):
    """Answers each stored prompt; what the model answers now, later runs take from the cache."""
    return L.summarize_incidents(stored_prompts(spark, data_dir), read_table(spark, data_dir, "summary_cache"),
                                 store=f"{tables_dir(spark, data_dir)}/summary_cache")


def merge_summaries(spark, data_dir):
    """Stores the anomalies with their summaries, in place of the rows of the same dates."""
    return replace_dates(L.merge_summaries(stored_anomalies(spark, data_dir)),
                         f"{tables_dir(spark, data_dir)}/summarized_anomalies", "window")


def host_pattern_matches(spark, data_dir):
    return H.host_pattern_matches(host_events(spark, data_dir), lookups(spark, data_dir).ranges)


def host_count_matches(spark, data_dir):
    return H.host_count_matches(host_events(spark, data_dir))


def host_distinct_matches(spark, data_dir):
    return H.host_distinct_matches(host_events(spark, data_dir))


def login_after_failures(spark, data_dir):
    return H.login_after_failures(host_events(spark, data_dir))


def impossible_travel(spark, data_dir):
    return H.impossible_travel(host_events(spark, data_dir), lookups(spark, data_dir).ranges)


def host_rule_matches(spark, data_dir):
    return H.host_rule_matches(host_events(spark, data_dir), lookups(spark, data_dir).ranges)


# ---------------------------------------------------------------- investigations

def active_iam_grants(spark, data_dir, as_of=None):
    changes = stage(spark, data_dir, "iam_changes", lambda: I.iam_changes(entries(spark, data_dir)))
    return I.active_iam_grants(changes, as_of)


def audit_pod_exposure(spark, data_dir, as_of=None):
    return I.audit_pod_exposure(read_table(spark, data_dir, "pod_snapshots"), lookups(spark, data_dir).owners, as_of)


def correlate_incidents(spark, data_dir):
    return I.correlate_incidents(stored_anomalies(spark, data_dir), rule_matches(spark, data_dir),
                                 signals(spark, data_dir))


def hunt_indicators(spark, data_dir):
    hosts = [host_events(spark, data_dir), read_table(spark, data_dir, "host_audit_events")]
    return I.hunt_indicators(normalized(spark, data_dir), hosts, lookups(spark, data_dir).indicators)


def ingest_lag(spark, data_dir):
    return I.ingest_lag(entries(spark, data_dir))


# ---------------------------------------------------------------- stored tables

def _with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_date", F.to_date("timestamp"))


def ingest_cloud_entries(spark, data_dir):
    """Read entries with their schema, select, convert and store raw rows by date.

    Entries whose json_payload or proto_payload is not valid JSON are written without that part
    and counted in the log.
    """
    bad = CE.count_invalid_payloads(entries(spark, data_dir)).first()[0]
    log.info("cloud entries with invalid JSON payloads: %d", bad)
    return _with_date(_ingest(spark, data_dir, "cloud", cloud_raw))


def ingest_pod_logs(spark, data_dir):
    return _with_date(_ingest(spark, data_dir, "pods", pod_log_raw))


def ingest_pod_inventory(spark, data_dir):
    return _with_date(_ingest(spark, data_dir, "inventory", inventory_raw))


def write_partitioned_logs(spark, data_dir):
    return TB.write_partitioned_logs(raw_logs(spark, data_dir), scratch_path(spark, "raw-logs"))


def apply_retention(spark, data_dir, as_of: str = "2026-06-04T00:00:00+00:00"):
    """Takes expired rows out of the stored raw log table and returns the others."""
    schema = raw_logs(spark, data_dir).schema
    return expire_dates(spark, f"{tables_dir(spark, data_dir)}/raw_logs", schema, "raw_logs", as_of)


def conform_schema(spark, data_dir):
    return TB.conform_schema(normalized(spark, data_dir))


def scan_range(spark, data_dir):
    return TB.scan_range(enriched(spark, data_dir))


def run_window_cycle(spark, data_dir):
    return P.run_window_cycle(raw_logs(spark, data_dir), lookups(spark, data_dir), rules(spark, data_dir),
                              stored_anomalies(spark, data_dir), stored_alerts(spark, data_dir),
                              scratch_path(spark, "cycle"))
