"""Declared schemas of the input tables and the stage tables."""

from __future__ import annotations

RESOURCE = ("struct<type:string,labels:struct<project_id:string,location:string,cluster_name:string,"
            "namespace_name:string,pod_name:string,container_name:string,email_id:string>>")

INPUT_SCHEMAS = {
    "log_entries": (
        f"insert_id string, timestamp timestamp, receive_timestamp timestamp, severity string, "
        f"log_name string, resource {RESOURCE}, text_payload string, json_payload string, "
        f"proto_payload string, trace string, span_id string"),
    "pod_log_chunks": (
        "chunk_id string, fetched_at timestamp, cluster string, namespace string, pod string, "
        "container string, source string, text string"),
    "pod_snapshots": (
        "snapshot_at timestamp, cluster string, namespace string, pod_name string, pod_uid string, "
        "labels map<string,string>, node_name string, phase string, host_pid boolean, "
        "host_network boolean, host_ipc boolean, volumes array<struct<name:string,host_path:string>>, "
        "containers array<struct<name:string,image:string,privileged:boolean,run_as_user:bigint>>, "
        "container_statuses array<struct<name:string,restart_count:int,ready:boolean>>"),
    "host_events": (
        "event_id bigint, ts timestamp, host string, program string, pid int, severity string, "
        "identity string, src_ip string, dst_ip string, dst_port int, bytes_out bigint, "
        "file_path string, message string"),
    "host_audit_events": (
        "event_id bigint, ts timestamp, host string, program string, pid int, severity string, "
        "identity string, src_ip string, file_path string, message string"),
    "incident_prompts": (
        "incident_id bigint, window timestamp, project string, cluster string, namespace string, "
        "service string, rank int, model string, prompt string"),
    "summary_cache": "k string, model string, created_at timestamp, response string",
    "anomaly_records": (
        "created_at timestamp, window timestamp, project string, cluster string, namespace string, "
        "service string, score double, confidence double, model string, risk_level string, "
        "reason string, llm_summary string"),
    "alert_records": (
        "id string, created_at timestamp, fingerprint string, channel string, risk_level string, "
        "title string, message string, payload string, sent int"),
    "geo_cidrs": (
        "ordinal int, cidr string, country string, region string, city string, as_org string, "
        "asn bigint, latitude double, longitude double"),
    "threat_indicators": "indicator_type string, indicator string, tag string, confidence double",
    "service_owners": "service string, team string",
    "detection_rules": (
        "rule_id string, name string, category string, severity string, description string, "
        "rule_type string, spec string"),
}

K = ["project", "cluster", "namespace", "service"]

RAW_COLUMNS = ["timestamp", "project", "cluster", "namespace", "service", "pod", "severity", "user",
               "method", "ip", "resource", "payload"]

NORMALIZED_COLUMNS = ["timestamp", "project", "cluster", "namespace", "service", "pod", "pod_instance",
                      "severity", "severity_num", "identity", "method", "ip", "resource", "request_id",
                      "message", "status_code", "is_success", "error_signature", "payload"]

ENRICHED_COLUMNS = NORMALIZED_COLUMNS + ["ip_is_public", "geo_country", "geo_region", "geo_city", "asn",
                                         "as_org", "iam_roles", "owner_team", "threat_tags",
                                         "baseline_error_rate"]

FEATURE_NAMES = ["total_logs", "error_rate", "iam_change_count", "failed_logins", "privilege_escalations",
                 "new_service_accounts", "api_abuse_rate", "ip_entropy", "pod_restart_rate",
                 "container_escape_signals"]

FEATURE_COLUMNS = ["window_start", "window_end"] + K + FEATURE_NAMES

ANOMALY_COLUMNS = ["created_at", "window", "project", "cluster", "namespace", "service", "score",
                   "confidence", "model", "risk_level", "reason", "llm_summary"]

RULE_MATCH_COLUMNS = ["created_at", "window", "project", "cluster", "namespace", "service", "identity",
                      "rule_id", "rule_name", "severity", "description", "evidence"]

SIGNAL_COLUMNS = ["created_at", "window_start", "window_end", "project", "cluster", "namespace", "service",
                  "signal_type", "subject", "severity", "pod", "data"]

ALERT_COLUMNS = ["id", "created_at", "fingerprint", "channel", "risk_level", "title", "message", "payload",
                 "sent"]

# Retention in days per stored table, and the time column it is measured on.
RETENTION = {
    "raw_logs": (30, "timestamp"),
    "normalized_logs": (45, "timestamp"),
    "enriched_logs": (60, "timestamp"),
    "features": (180, "window_start"),
    "anomalies": (365, "window"),
    "anomaly_signals": (365, "window_start"),
    "rule_matches": (365, "window"),
    "alerts": (365, "created_at"),
}
