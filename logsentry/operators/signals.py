"""Anomaly signal detectors over every five-minute window at once.

Each detector aggregates non-inventory rows per window and scope (or per pod, method or
signature), and compares with trailing history through range frames on epoch seconds of
the window start, so missing windows are handled exactly and no per-window loop runs.

Detectors that look back take ``earlier``: counts of windows whose logs are not among the rows, as
``lookbacks.count_windows`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions.severity import FAILURE_RANK
from logsentry.operators.enrich import window_start
from logsentry.operators.lookbacks import of_kind
from logsentry.schemas import K, SIGNAL_COLUMNS

WK = ["window_start", *K]
INVENTORY_METHOD = "k8s.inventory"
# Severity levels whose shares the behaviour detector compares.
DISTRIBUTION_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")
SEVEN_DAYS = 7 * 86400


def signal_rows(enriched: DataFrame, pod_col: str = "pod") -> DataFrame:
    """Non-inventory rows with their window, failure flag and chosen pod column."""
    failure = (F.col("severity_num") >= FAILURE_RANK) | (F.col("status_code") >= 400)
    return (enriched.filter(F.col("method") != INVENTORY_METHOD)
            .select(window_start(F.col("timestamp")).alias("window_start"), *K, "timestamp",
                    F.col(pod_col).alias("pod"), "severity", "method", "error_signature", "is_success",
                    failure.alias("failure")))


def _end(c: str = "window_start") -> Column:
    return (F.col(c) + F.expr("INTERVAL 5 MINUTES")).alias("window_end")


def _secs(c: str = "window_start") -> Column:
    return F.unix_seconds(F.col(c))


def new_error_signature(enriched: DataFrame, pod_col: str = "pod", earlier: DataFrame | None = None) -> DataFrame:
    """Failure signatures a scope shows in a window and not in the seven days before it."""
    rows = signal_rows(enriched, pod_col).filter(F.col("failure") & (F.col("error_signature") != ""))
    current = rows.groupBy(*WK, "error_signature").agg(
        F.count(F.lit(1)).alias("current_window_occurrence_count"),
        F.min(F.struct("timestamp", "pod")).alias("first"))
    # Any enriched row of the scope with the signature counts as history.
    seen = (enriched.filter(F.col("error_signature") != "")
            .select(window_start(F.col("timestamp")).alias("window_start"), *K, "error_signature")
            .distinct())
    if earlier is not None:
        seen = seen.unionByName(of_kind(earlier, "signature", error_signature="name"))
    prev = Window.partitionBy(*K, "error_signature").orderBy("window_start")
    history = seen.withColumn("prev_window", F.lag("window_start").over(prev))
    df = current.join(history, [*WK, "error_signature"], "left")
    fresh = F.col("prev_window").isNull() | (_secs("prev_window") < _secs() - SEVEN_DAYS)
    return df.filter(fresh).select(
        "window_start", _end(), *K, "error_signature", F.lit("ERROR").alias("severity"),
        F.col("first.pod").alias("pod_name"), F.col("first.timestamp").alias("first_seen_timestamp"),
        F.lit(0).cast("bigint").alias("historical_occurrence_count"), "current_window_occurrence_count")


def error_burst(enriched: DataFrame, baselines: DataFrame, pod_col: str = "pod",
                min_errors: int = 10, min_ratio: float = 3.0) -> DataFrame:
    """Windows whose failures reach ``min_errors`` and ``min_ratio`` times the scope's baseline."""
    cur = signal_rows(enriched, pod_col).groupBy(*WK).agg(F.count_if("failure").alias("error_count_current_window"))
    df = cur.join(baselines.select(*WK, "error_count_baseline_avg"), WK, "left") \
        .fillna({"error_count_baseline_avg": 0.0})
    ratio = F.col("error_count_current_window") / F.greatest(F.col("error_count_baseline_avg"), F.lit(1.0))
    return df.withColumn("error_spike_ratio", ratio.cast("double")).filter(
        (F.col("error_count_current_window") >= min_errors) & (F.col("error_spike_ratio") >= min_ratio)).select(
        "window_start", _end(), *K, F.lit("ERROR").alias("severity"), F.lit(300).alias("time_window_seconds"),
        "error_count_current_window", "error_count_baseline_avg", "error_spike_ratio")


def service_behavior_deviation(enriched: DataFrame, baselines: DataFrame, pod_col: str = "pod",
                               volume_floor: int = 50, volume_factor: float = 2.0,
                               share_floor: int = 20, share_shift: float = 0.20,
                               earlier: DataFrame | None = None) -> DataFrame:
    rows = signal_rows(enriched, pod_col)
    counts = [F.count_if(F.col("severity") == lv).alias(f"c_{lv}") for lv in DISTRIBUTION_LEVELS]
    cur = rows.groupBy(*WK).agg(F.count(F.lit(1)).alias("log_volume_current"), *counts)
    if earlier is not None:
        before = of_kind(earlier, "level", level="name", n="n").groupBy(*WK).agg(
            F.lit(0).alias("log_volume_current"),
            *[F.sum(F.when(F.col("level") == lv, F.col("n")).otherwise(0)).alias(f"c_{lv}") for lv in DISTRIBUTION_LEVELS])
        cur = cur.unionByName(before)
    hour = Window.partitionBy(*K).orderBy(_secs()).rangeBetween(-3600, -1)
    for lv in DISTRIBUTION_LEVELS:
        cur = cur.withColumn(f"b_{lv}", F.coalesce(F.sum(f"c_{lv}").over(hour), F.lit(0)).cast("bigint"))

    def share(prefix: str) -> Column:
        total = sum(F.col(f"{prefix}_{lv}") for lv in DISTRIBUTION_LEVELS)
        return F.col(f"{prefix}_ERROR") / F.greatest(total, F.lit(1))

    df = cur.join(baselines.select(*WK, "log_volume_baseline_avg"), WK, "left") \
        .fillna({"log_volume_baseline_avg": 0.0})
    vol = F.col("log_volume_current")
    fire = (((vol >= volume_floor) & (vol >= volume_factor * F.col("log_volume_baseline_avg")))
            | ((vol >= share_floor) & (F.abs(share("c") - share("b")) >= share_shift)))

    def dist(prefix: str) -> Column:
        return F.create_map(*[x for lv in DISTRIBUTION_LEVELS for x in (F.lit(lv), F.col(f"{prefix}_{lv}"))])

    return df.filter(fire).select(
        "window_start", _end(), *K, F.lit("WARNING").alias("severity"), "log_volume_current",
        "log_volume_baseline_avg", dist("c").alias("severity_distribution_current"),
        dist("b").alias("severity_distribution_baseline"))


def repeated_failure_no_success(enriched: DataFrame, pod_col: str = "pod", min_failures: int = 3,
                                quiet_seconds: int = 1800, lookback_seconds: int = 86400,
                                earlier: DataFrame | None = None) -> DataFrame:
    """Workflows failing repeatedly with one signature and no success for ``quiet_seconds``.

    The last success is an as-of lookup: per (scope, method), the latest success time of the
    windows in [window_start - lookback, window_start] comes from a range frame over the
    union of failure candidates and per-window success maxima.
    """
    rows = signal_rows(enriched, pod_col).filter(F.col("method") != "")
    fails = (rows.filter(F.col("failure") & (F.col("error_signature") != ""))
             .groupBy(*WK, "method", "error_signature").agg(F.count(F.lit(1)).alias("failure_count"))
             .filter(F.col("failure_count") >= min_failures))
    succ = (rows.filter(F.col("is_success") == 1).groupBy(*WK, "method")
            .agg(F.max("timestamp").alias("succ_ts")))
    if earlier is not None:
        succ = succ.unionByName(of_kind(earlier, "success", method="name", succ_ts="last"))
    keys = fails.select(*WK, "method").distinct()
    both = keys.join(succ, [*WK, "method"], "full")
    frame = Window.partitionBy(*K, "method").orderBy(_secs()).rangeBetween(-lookback_seconds, 0)
    last = both.withColumn("last_success_timestamp", F.max("succ_ts").over(frame)).select(
        *WK, "method", "last_success_timestamp")
    df = fails.join(last, [*WK, "method"], "left")
    end = F.col("window_start") + F.expr("INTERVAL 5 MINUTES")
    since = F.when(F.col("last_success_timestamp").isNull(), F.lit(86400)).otherwise(
        F.floor((F.unix_micros(end) - F.unix_micros(F.col("last_success_timestamp"))) / 1_000_000)).cast("bigint")
    return df.withColumn("time_since_last_success_seconds", since).filter(
        F.col("time_since_last_success_seconds") >= quiet_seconds).select(
        "window_start", _end(), *K, F.col("method").alias("workflow_name"),
        F.col("error_signature").alias("failure_signature"), F.lit("CRITICAL").alias("severity"),
        "failure_count", "last_success_timestamp", "time_since_last_success_seconds")


def cross_pod_error_correlation(enriched: DataFrame, pod_col: str = "pod", min_pods: int = 3,
                                min_ratio: float = 0.5) -> DataFrame:
    rows = signal_rows(enriched, pod_col)
    pods = (rows.filter(F.col("pod") != "").groupBy(*WK).agg(F.countDistinct("pod").alias("pods")))
    scopes = rows.select(*WK).distinct().join(pods, WK, "left").select(
        *WK, F.greatest(F.coalesce(F.col("pods"), F.lit(0)), F.lit(1)).alias("total_pod_count"))
    affected = (rows.filter(F.col("failure") & (F.col("error_signature") != "") & (F.col("pod") != ""))
                .groupBy(*WK, "error_signature").agg(F.countDistinct("pod").alias("affected_pod_count")))
    df = affected.join(scopes, WK).withColumn(
        "correlation_ratio", (F.col("affected_pod_count") / F.col("total_pod_count")).cast("double"))
    return df.filter((F.col("affected_pod_count") >= min_pods) & (F.col("correlation_ratio") >= min_ratio)).select(
        "window_start", _end(), *K, "error_signature", F.lit("ERROR").alias("severity"), "affected_pod_count",
        F.col("total_pod_count").cast("bigint").alias("total_pod_count"), "correlation_ratio")


def log_volume_spike(enriched: DataFrame, pod_col: str = "pod", min_logs: int = 50,
                     min_multiplier: float = 3.0, earlier: DataFrame | None = None) -> DataFrame:
    rows = signal_rows(enriched, pod_col).filter(F.col("pod") != "")
    cur = rows.groupBy(*WK, "pod").agg(F.count(F.lit(1)).alias("log_count_current_window"))
    if earlier is not None:
        cur = cur.unionByName(of_kind(earlier, "pod", pod="name", log_count_current_window="n"))
    hour = Window.partitionBy(*K, "pod").orderBy(_secs()).rangeBetween(-3600, -1)
    df = cur.withColumn("log_count_baseline_avg",
                        (F.coalesce(F.sum("log_count_current_window").over(hour), F.lit(0)) / 12.0).cast("double"))
    df = df.withColumn("spike_multiplier", (F.col("log_count_current_window")
                                            / F.greatest(F.col("log_count_baseline_avg"), F.lit(1.0))).cast("double"))
    return df.filter((F.col("log_count_current_window") >= min_logs) & (F.col("spike_multiplier") >= min_multiplier)) \
        .select("window_start", _end(), *K, F.col("pod").alias("pod_name"), F.lit("WARNING").alias("severity"),
                "log_count_current_window", "log_count_baseline_avg", "spike_multiplier")


def pod_specific_anomaly(enriched: DataFrame, pod_col: str = "pod", min_errors: int = 5,
                         min_ratio: float = 3.0) -> DataFrame:
    rows = signal_rows(enriched, pod_col).filter(F.col("failure") & (F.col("pod") != ""))
    per_pod = rows.groupBy(*WK, "pod").agg(F.count(F.lit(1)).alias("error_count_pod"))
    scope = Window.partitionBy(*WK)
    df = per_pod.withColumn("_sum", F.sum("error_count_pod").over(scope)) \
        .withColumn("_n", F.count(F.lit(1)).over(scope))
    peer = (F.col("_sum") - F.col("error_count_pod")) / F.greatest(F.col("_n") - 1, F.lit(1))
    df = df.withColumn("error_count_peer_avg", peer.cast("double")).withColumn(
        "deviation_ratio", (F.col("error_count_pod") / F.greatest(F.col("error_count_peer_avg"), F.lit(1.0)))
        .cast("double"))
    return df.filter((F.col("error_count_pod") >= min_errors) & (F.col("deviation_ratio") >= min_ratio)).select(
        "window_start", _end(), *K, F.col("pod").alias("pod_name"), F.lit("ERROR").alias("severity"),
        "error_count_pod", "error_count_peer_avg", "deviation_ratio")


def _as_signal(df: DataFrame, signal_type: str, subject: Column, pod: Column, fields: list[str]) -> DataFrame:
    data = F.to_json(F.struct(F.lit(signal_type).alias("signal_type"), F.col("service").alias("service_name"),
                              *[F.col(f) for f in fields]))
    return df.select(
        F.col("window_end").alias("created_at"), "window_start", "window_end", *K,
        F.lit(signal_type).alias("signal_type"), subject.alias("subject"), "severity", pod.alias("pod"),
        data.alias("data"))


def detect_anomaly_signals(enriched: DataFrame, features: DataFrame, pod_col: str = "pod",
                           earlier: DataFrame | None = None) -> DataFrame:
    """All seven detectors in one table with a JSON ``data`` column.

    With ``earlier`` counts, signals of their windows may come out, too; they lack what lies before.
    """
    from logsentry.operators.features import service_baselines
    base = service_baselines(features)
    g1 = new_error_signature(enriched, pod_col, earlier)
    g2 = error_burst(enriched, base, pod_col)
    g3 = service_behavior_deviation(enriched, base, pod_col, earlier=earlier)
    g4 = repeated_failure_no_success(enriched, pod_col, earlier=earlier)
    g5 = cross_pod_error_correlation(enriched, pod_col)
    g6 = log_volume_spike(enriched, pod_col, earlier=earlier)
    g7 = pod_specific_anomaly(enriched, pod_col)
    e = F.lit("")
    parts = [
        _as_signal(g1, "new_error_signature", F.col("error_signature"), F.col("pod_name"),
                   ["cluster", "namespace", "pod_name", "severity", "error_signature", "first_seen_timestamp",
                    "historical_occurrence_count", "current_window_occurrence_count"]),
        _as_signal(g2, "error_burst", e, e, ["cluster", "namespace", "time_window_seconds",
                                             "error_count_current_window", "error_count_baseline_avg",
                                             "error_spike_ratio"]),
        _as_signal(g3, "service_behavior_deviation", e, e,
                   ["severity_distribution_current", "severity_distribution_baseline", "log_volume_current",
                    "log_volume_baseline_avg"]),
        _as_signal(g4, "repeated_failure_no_success",
                   F.concat(F.col("workflow_name"), F.lit(" | "), F.col("failure_signature")), e,
                   ["workflow_name", "failure_signature", "failure_count", "last_success_timestamp",
                    "time_since_last_success_seconds"]),
        _as_signal(g5, "cross_pod_error_correlation", F.col("error_signature"), e,
                   ["error_signature", "affected_pod_count", "total_pod_count", "correlation_ratio"]),
        _as_signal(g6, "log_volume_spike", F.col("pod_name"), F.col("pod_name"),
                   ["pod_name", "log_count_current_window", "log_count_baseline_avg", "spike_multiplier"]),
        _as_signal(g7, "pod_specific_anomaly", F.col("pod_name"), F.col("pod_name"),
                   ["pod_name", "error_count_pod", "error_count_peer_avg", "deviation_ratio"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SIGNAL_COLUMNS)
