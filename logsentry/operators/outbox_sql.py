"""Reference SQL (DuckDB dialect) for the queries that read the stored alert and anomaly tables.

Each constant computes the same rows as the Spark query of the same name with default
parameters, over views named after the tables; tests compare the two.
"""

LIST_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS position,
       id, created_at, fingerprint, channel, risk_level, title, message, payload, sent,
       (SELECT count(*) FROM alert_records) AS total
FROM alert_records
ORDER BY position
LIMIT 50
"""

ALERT_STATS_SQL = """
SELECT 'total' AS dimension, '' AS value, count(*) AS count FROM alert_records
UNION ALL SELECT 'sent', '', count(*) FILTER (WHERE sent = 1) FROM alert_records
UNION ALL SELECT 'unsent', '', count(*) FILTER (WHERE sent <> 1) FROM alert_records
UNION ALL SELECT 'risk', risk_level, count(*) FROM alert_records GROUP BY risk_level
UNION ALL SELECT 'channel', channel, count(*) FROM alert_records GROUP BY channel
UNION ALL SELECT 'hour', strftime(date_trunc('hour', created_at AT TIME ZONE 'UTC'), '%Y-%m-%d %H:00'), count(*)
          FROM alert_records GROUP BY 2
"""

FIND_ALERT_SQL = """
SELECT id, created_at, fingerprint, channel, risk_level, title, message, payload, sent
FROM alert_records ORDER BY created_at DESC, id DESC LIMIT 1
"""

THREAT_DISTRIBUTION_SQL = """
SELECT l.risk_level, coalesce(c.n, 0) AS count
FROM (VALUES ('critical', 0), ('high', 1), ('medium', 2), ('low', 3)) AS l(risk_level, o)
LEFT JOIN (SELECT risk_level, count(*) AS n FROM anomaly_records GROUP BY risk_level) AS c USING (risk_level)
ORDER BY l.o
"""

RANKED_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CASE risk_level WHEN 'critical' THEN 0 WHEN 'high' THEN 1
                                        WHEN 'medium' THEN 2 ELSE 3 END,
                                   created_at DESC, project, cluster, namespace, service, score DESC,
                                   model, reason, llm_summary, confidence) AS INTEGER) AS rank,
       created_at, risk_level, reason, service, namespace, llm_summary, confidence, model
FROM anomaly_records
QUALIFY rank <= 50
ORDER BY rank
"""

ANOMALY_FEED_SQL = """
WITH top AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, project, cluster, namespace, service, score DESC,
                                        model, reason, llm_summary, confidence) AS r
  FROM anomaly_records QUALIFY r <= 200)
SELECT CAST((SELECT count(*) FROM top) + 1 - r AS INTEGER) AS position, created_at, "window", project, cluster,
       namespace, service, risk_level, score, confidence, model,
       left(CASE WHEN llm_summary <> '' THEN llm_summary ELSE reason END, 1200) AS summary,
       llm_summary <> '' AS llm_present
FROM top ORDER BY position
"""

LATEST_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, project, cluster, namespace, service, score DESC,
                                        model, reason, llm_summary, confidence) AS INTEGER) AS rank,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_text, risk_level, service, model,
       left(CASE WHEN reason <> '' THEN reason ELSE llm_summary END, 80) AS description
FROM anomaly_records
QUALIFY rank <= 500
ORDER BY rank
"""

REFERENCE_SQL = {
    "list_alerts": LIST_ALERTS_SQL,
    "alert_stats": ALERT_STATS_SQL,
    "find_alert": FIND_ALERT_SQL,
    "threat_distribution": THREAT_DISTRIBUTION_SQL,
    "ranked_anomalies": RANKED_ANOMALIES_SQL,
    "anomaly_feed": ANOMALY_FEED_SQL,
    "latest_anomalies": LATEST_ANOMALIES_SQL,
}
