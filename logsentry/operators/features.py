"""Per-service five-minute feature windows and their trailing-hour baselines.

All counters of one window come from a single hash aggregation (partial aggregation on the
map side, so a hot service does not pile up in one task).  The two counters that need a
second grouping level, address entropy and the top identity, aggregate per (window, scope,
address) and (window, scope, identity) first and are then joined on (window, scope).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions import json as J
from logsentry.functions.severity import FAILURE_RANK
from logsentry.operators.enrich import window_start
from logsentry.schemas import FEATURE_COLUMNS, K

WK = ["window_start", *K]
INVENTORY_METHOD = "k8s.inventory"
# Roles whose grant counts as a privilege escalation.
ESCALATION_ROLES = ("roles/owner", "roles/editor")


def _k8s_fields(df: DataFrame) -> DataFrame:
    """Adds the payload.k8s flags the counters read (payloads without "k8s" are not parsed)."""
    pv = F.when(F.col("payload").contains('"k8s"'), J.parse(F.col("payload")))
    return df.select(
        "*",
        F.coalesce(J.as_bool(J.at(pv, "$.k8s.inventory")), F.lit(False)).alias("_inv_flag"),
        J.as_json_int(J.at(pv, "$.k8s.restartCount")).alias("_restart"),
        (F.coalesce(J.as_bool(J.at(pv, "$.k8s.pod_security.privileged")), F.lit(False))
         | F.coalesce(J.as_bool(J.at(pv, "$.k8s.pod_security.hostMount")), F.lit(False))).alias("_escape"),
    )


def _base(enriched: DataFrame) -> DataFrame:
    df = _k8s_fields(enriched.withColumn("window_start", window_start(F.col("timestamp"))))
    return df.withColumn("_inventory", (F.col("method") == INVENTORY_METHOD) | F.col("_inv_flag"))


def _counters(df: DataFrame) -> DataFrame:
    m = F.col("method")
    non_inv = ~F.col("_inventory")
    escalation = F.exists(F.col("iam_roles"), lambda r: r.isin(*ESCALATION_ROLES))
    return df.groupBy(*WK).agg(
        F.count_if(non_inv).alias("total_logs"),
        F.count_if(non_inv & (F.col("severity_num") >= FAILURE_RANK)).alias("_errors"),
        F.count_if(m.contains("iam.") | m.startswith("google.iam")
                   | F.col("service").contains("iam.googleapis.com")).alias("iam_change_count"),
        F.count_if(m.contains("CreateServiceAccount")).alias("new_service_accounts"),
        F.count_if(escalation).alias("privilege_escalations"),
        F.count_if((m == "app/login") & F.col("status_code").isin(401, 403)).alias("failed_logins"),
        F.count_if(F.col("_escape")).alias("container_escape_signals"),
        F.count_if(m.isin("app/token", "app/login")).alias("_auth_calls"),
        F.avg("_restart").alias("_restart_avg"),
    )


def _entropy(df: DataFrame) -> DataFrame:
    per_ip = df.filter(F.col("ip") != "").groupBy(*WK, "ip").agg(F.count(F.lit(1)).alias("c"))
    agg = per_ip.groupBy(*WK).agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.log2(F.col("c"))).alias("s"))
    return agg.select(*WK, (F.log2(F.col("n")) - F.col("s") / F.col("n")).alias("ip_entropy"))


def _top_identity(df: DataFrame) -> DataFrame:
    per_id = df.filter(F.col("identity") != "").groupBy(*WK, "identity").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy(*WK).agg(F.max("c").alias("_top"))


def _finish(c: DataFrame, ent: DataFrame, top: DataFrame) -> DataFrame:
    df = c.join(ent, WK, "left").join(top, WK, "left")
    total = F.col("total_logs")
    rate = F.when(total > 0, F.col("_auth_calls") / total).otherwise(F.lit(0.0))
    dominated = (total >= 50) & (F.coalesce(F.col("_top"), F.lit(0)) / F.greatest(total, F.lit(1)) >= 0.7)
    abuse = F.when(dominated, F.least(F.lit(1.0), rate + 0.25)).otherwise(rate)
    return df.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"), *K,
        total.alias("total_logs"),
        F.when(total > 0, F.col("_errors") / total).otherwise(F.lit(0.0)).cast("double").alias("error_rate"),
        "iam_change_count", "failed_logins", "privilege_escalations", "new_service_accounts",
        abuse.cast("double").alias("api_abuse_rate"),
        F.coalesce(F.col("ip_entropy"), F.lit(0.0)).cast("double").alias("ip_entropy"),
        F.coalesce(F.col("_restart_avg"), F.lit(0.0)).cast("double").alias("pod_restart_rate"),
        "container_escape_signals",
    )


def build_window_features(enriched: DataFrame) -> DataFrame:
    """The ten-number feature vector of each (window, scope) having rows."""
    df = _base(enriched)
    return _finish(_counters(df), _entropy(df), _top_identity(df)).select(*FEATURE_COLUMNS)


def volume_features(enriched: DataFrame) -> DataFrame:
    f = _counters(_base(enriched))
    total = F.col("total_logs")
    return f.select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"), *K,
                    "total_logs",
                    F.when(total > 0, F.col("_errors") / total).otherwise(F.lit(0.0)).cast("double").alias("error_rate"))


def _wk_end(df: DataFrame, *cols) -> DataFrame:
    return df.select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"), *K,
                     *cols)


def security_counters(enriched: DataFrame) -> DataFrame:
    return _wk_end(_counters(_base(enriched)), "iam_change_count", "new_service_accounts", "privilege_escalations",
                   "failed_logins", "container_escape_signals")


def ip_entropy(enriched: DataFrame) -> DataFrame:
    df = _base(enriched)
    keys = df.select(*WK).distinct()
    e = keys.join(_entropy(df), WK, "left")
    return _wk_end(e, F.coalesce(F.col("ip_entropy"), F.lit(0.0)).cast("double").alias("ip_entropy"))


def api_abuse_rate(enriched: DataFrame) -> DataFrame:
    return build_window_features(enriched).select("window_start", "window_end", *K, "api_abuse_rate")


def pod_restart_rate(enriched: DataFrame) -> DataFrame:
    return build_window_features(enriched).select("window_start", "window_end", *K, "pod_restart_rate")


def trailing(seconds_before: int, partition: list[str], order: Column | None = None):
    """Range frame over the windows of the previous ``seconds_before`` seconds (current excluded)."""
    o = F.unix_seconds(F.col("window_start")) if order is None else order
    return Window.partitionBy(*partition).orderBy(o).rangeBetween(-seconds_before, -1)


def service_baselines(features: DataFrame) -> DataFrame:
    """Mean volume and mean error count of the scope over the previous hour of existing windows."""
    w = trailing(3600, K)
    return features.select(
        "window_start", *K,
        F.coalesce(F.avg("total_logs").over(w), F.lit(0.0)).cast("double").alias("log_volume_baseline_avg"),
        F.coalesce(F.avg(F.col("total_logs") * F.col("error_rate")).over(w), F.lit(0.0)).cast("double")
        .alias("error_count_baseline_avg"),
    )
