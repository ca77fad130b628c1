"""Reference SQL (DuckDB dialect) for dashboard queries over the enriched log table.

Each constant computes the rows of the Spark dashboard query of the same name with default
parameters (whole table, no filters), over a view ``enriched_logs``; tests compare the two.
"""

SECURITY_TIMELINE_SQL = """
SELECT date_trunc('hour', timestamp) AS hour,
       count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS critical_events,
       count(*) FILTER (WHERE severity = 'WARNING') AS warnings,
       count(*) FILTER (WHERE contains(lower(message), 'login') OR contains(lower(message), 'auth')) AS failed_logins,
       count(*) FILTER (WHERE contains(lower(message), 'iam') OR contains(lower(method), 'iam')) AS iam_changes
FROM enriched_logs WHERE method <> 'k8s.inventory'
GROUP BY 1 ORDER BY 1
"""

TOP_ATTACK_SOURCES_SQL = """
WITH g AS (
  SELECT ip, geo_country, count(DISTINCT service) AS services_targeted,
         count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS attack_count,
         coalesce(max(severity_num) FILTER (WHERE severity_num > 0), 0) AS max_severity
  FROM enriched_logs
  WHERE ip NOT IN ('', '127.0.0.1', '0.0.0.0', '::1')
    AND (severity IN ('ERROR', 'CRITICAL', 'WARNING') OR status_code >= 400)
  GROUP BY ip, geo_country HAVING count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) >= 3)
SELECT CAST(row_number() OVER (ORDER BY attack_count DESC, max_severity DESC, ip, geo_country) AS INTEGER) AS rank,
       ip AS source_ip, CASE WHEN geo_country = 'UNKNOWN' THEN 'Unknown' ELSE geo_country END AS country,
       services_targeted, attack_count, CAST(max_severity AS INTEGER) AS max_severity,
       CASE WHEN attack_count > 50 THEN 'critical' WHEN attack_count > 20 THEN 'high' ELSE 'medium' END AS label
FROM g QUALIFY rank <= 20 ORDER BY rank
"""

NETWORK_FLOWS_SQL = """
WITH f AS (
  SELECT ip AS source_ip, geo_country AS country,
         CASE WHEN contains(lower(method), 'istio') THEN 'istio-gateway'
              WHEN contains(service, 'gateway') THEN 'api-gateway'
              WHEN contains(service, 'proxy') THEN 'proxy' ELSE service END AS device_type,
         CASE WHEN severity IN ('ERROR', 'CRITICAL') THEN 'security-logs'
              WHEN contains(lower(message), 'audit') THEN 'audit-logs' ELSE 'access-logs' END AS telemetry_type
  FROM enriched_logs WHERE method <> 'k8s.inventory' AND ip NOT IN ('', '127.0.0.1', '0.0.0.0')),
g AS (SELECT *, count(*) AS flow_count FROM f GROUP BY ALL HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY flow_count DESC, source_ip, country, device_type, telemetry_type) AS INTEGER)
       AS rank, source_ip, country, device_type, telemetry_type, flow_count
FROM g QUALIFY rank <= 100 ORDER BY rank
"""

RECENT_IAM_CHANGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, service, identity, method, resource) AS INTEGER) AS rank,
       timestamp, identity AS changed_by, method AS action, resource, service
FROM enriched_logs
WHERE contains(lower(method), 'iam') OR contains(lower(service), 'iam') OR contains(lower(message), 'iam')
   OR contains(lower(message), 'role') OR contains(lower(message), 'policy')
QUALIFY rank <= 20 ORDER BY rank
"""

TRAFFIC_STATS_SQL = """
SELECT count(*) FILTER (WHERE status_code < 400) AS inbound,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS outbound,
       count(*) FILTER (WHERE status_code >= 400) AS blocked
FROM enriched_logs WHERE status_code > 0
"""

ATTACK_HEATMAP_SQL = """
WITH cells AS (
  SELECT isodow(timestamp) AS iso_weekday, hour(timestamp) AS hour, count(*) AS attack_count
  FROM enriched_logs WHERE severity IN ('ERROR', 'CRITICAL') OR status_code >= 400 GROUP BY 1, 2),
grid AS (
  SELECT d AS iso_weekday, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][d] AS day_label, h AS hour
  FROM range(1, 8) t(d), range(0, 24) u(h)),
full_grid AS (
  SELECT g.iso_weekday, g.day_label, g.hour, coalesce(c.attack_count, 0) AS attack_count
  FROM grid g LEFT JOIN cells c USING (iso_weekday, hour))
SELECT CAST(iso_weekday AS INTEGER) AS iso_weekday, day_label, CAST(hour AS INTEGER) AS hour, attack_count,
       max(attack_count) OVER () AS max_value
FROM full_grid ORDER BY iso_weekday, hour
"""

KPI_STATS_SQL = """
WITH n AS (SELECT * FROM enriched_logs WHERE method <> 'k8s.inventory'),
k AS (
  SELECT count(*) AS total_events,
         count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS critical_threats,
         count(*) FILTER (WHERE contains(lower(message), 'login') OR contains(lower(message), 'auth')) AS login_mentions,
         count(*) FILTER (WHERE contains(lower(method), 'iam') OR contains(lower(service), 'iam')) AS iam_changes,
         count(DISTINCT ip) AS unique_sources
  FROM n),
s AS (
  SELECT count(*) AS attack_sources FROM (
    SELECT ip FROM enriched_logs
    WHERE ip NOT IN ('', '127.0.0.1', '0.0.0.0', '::1')
      AND (severity IN ('ERROR', 'CRITICAL', 'WARNING') OR status_code >= 400)
    GROUP BY ip, geo_country HAVING count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) >= 3
    LIMIT 20))
SELECT total_events, critical_threats, login_mentions, iam_changes, unique_sources,
       round(100.0 * critical_threats / greatest(total_events, 1), 1) AS severe_pct,
       CAST(attack_sources AS INTEGER) AS attack_sources
FROM k, s
"""

LIVE_LOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, service, pod, ip, message) AS INTEGER) AS rank,
       strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS time_text, severity, service, namespace, ip AS source_ip,
       identity, method, status_code, left(message, 120) AS message
FROM enriched_logs WHERE method <> 'k8s.inventory'
QUALIFY rank <= 100 ORDER BY rank
"""

TOP_SERVICES_SQL = """
WITH g AS (
  SELECT service, namespace, count(*) AS total_logs, count(*) FILTER (WHERE severity = 'ERROR') AS errors
  FROM enriched_logs WHERE method <> 'k8s.inventory' AND service <> '' GROUP BY service, namespace)
SELECT CAST(row_number() OVER (ORDER BY total_logs DESC, service, namespace) AS INTEGER) AS rank,
       service, namespace, total_logs, errors, round(100.0 * errors / total_logs, 2) AS error_pct
FROM g QUALIFY rank <= 10 ORDER BY rank
"""

LOG_VOLUME_5M_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS time, count(*) AS total_logs,
       count(*) FILTER (WHERE severity = 'ERROR') AS errors, count(*) FILTER (WHERE severity = 'WARNING') AS warnings,
       count(*) FILTER (WHERE severity = 'INFO') AS info
FROM enriched_logs WHERE method <> 'k8s.inventory' GROUP BY 1 ORDER BY 1
"""

DASHBOARD_SQL = {
    "security_timeline": SECURITY_TIMELINE_SQL,
    "top_attack_sources": TOP_ATTACK_SOURCES_SQL,
    "network_flows": NETWORK_FLOWS_SQL,
    "recent_iam_changes": RECENT_IAM_CHANGES_SQL,
    "traffic_stats": TRAFFIC_STATS_SQL,
    "attack_heatmap": ATTACK_HEATMAP_SQL,
    "kpi_stats": KPI_STATS_SQL,
    "live_logs": LIVE_LOGS_SQL,
    "top_services": TOP_SERVICES_SQL,
    "log_volume_5m": LOG_VOLUME_5M_SQL,
}
