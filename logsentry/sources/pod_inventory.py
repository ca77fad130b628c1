"""Pod specs as listed at a point in time: service names and one inventory log row per listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.functions.json import strip
from logsentry.schemas import RAW_COLUMNS

# Pod labels that name the service, in priority order.
SERVICE_LABELS = ("app.kubernetes.io/name", "app", "k8s-app")


def service_from_name(pod_name: Column) -> Column:
    """Service guessed from a pod name: the text before its first '-', lower-cased."""
    return F.lower(strip(F.substring_index(F.coalesce(pod_name, F.lit("")), "-", 1)))


def pod_service(labels: Column, pod_name: Column) -> Column:
    """First present, non-empty service label; else the pod name up to its first '-'."""
    cands = [F.try_element_at(labels, F.lit(k)) for k in SERVICE_LABELS]
    chosen = F.coalesce(*[F.when(c != "", c) for c in cands],
                        F.substring_index(F.coalesce(pod_name, F.lit("")), "-", 1))
    return F.lower(strip(chosen))


def select_pods(pods: DataFrame, allowlist: Sequence[str] | None = None, max_pods: int | None = None) -> DataFrame:
    """Snapshots of pods whose service is allowed, optionally only the first ``max_pods`` pods."""
    df = pods.withColumn("service", pod_service(F.col("labels"), F.col("pod_name")))
    if allowlist:
        df = df.filter(F.col("service").isin(*[a.lower() for a in allowlist]))
    if max_pods is not None:
        firsts = (df.groupBy("pod_uid").agg(F.min(F.struct("namespace", "pod_name")).alias("k"))
                  .orderBy("k.namespace", "k.pod_name", "pod_uid").limit(max_pods).select("pod_uid"))
        df = df.join(firsts, "pod_uid", "left_semi")
    return df.select("snapshot_at", "cluster", "namespace", "pod_name", "pod_uid", "service")


def cluster_projects(entries: DataFrame) -> DataFrame:
    """(cluster, project): the most frequent project id among entries of each cluster."""
    counts = (entries.select(F.col("resource.labels.cluster_name").alias("cluster"),
                             F.col("resource.labels.project_id").alias("project"))
              .filter(F.col("cluster").isNotNull() & F.col("project").isNotNull())
              .groupBy("cluster", "project").count())
    return counts.groupBy("cluster").agg(
        F.max_by("project", F.struct(F.col("count"), F.col("project"))).alias("project"))


def pod_services(pods: DataFrame) -> DataFrame:
    """(cluster, namespace, pod, service) from each pod's latest snapshot."""
    return (pods.withColumn("service", pod_service(F.col("labels"), F.col("pod_name")))
            .groupBy("cluster", "namespace", F.col("pod_name").alias("pod"))
            .agg(F.max_by("service", F.struct("snapshot_at", "service")).alias("service")))


def _any_true(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def security_flags() -> dict[str, Column]:
    """What a pod spec may do on its node; unknown counts as false."""
    return {
        "privileged": _any_true(F.col("containers"), lambda c: F.coalesce(c["privileged"], F.lit(False))),
        "runAsRoot": _any_true(F.col("containers"), lambda c: F.coalesce(c["run_as_user"] == 0, F.lit(False))),
        "hostMount": _any_true(F.col("volumes"), lambda v: v["host_path"].isNotNull()),
        "hostPID": F.coalesce(F.col("host_pid"), F.lit(False)),
        "hostNetwork": F.coalesce(F.col("host_network"), F.lit(False)),
        "hostIPC": F.coalesce(F.col("host_ipc"), F.lit(False)),
    }


def restart_count() -> Column:
    """Restarts of all containers of a pod together."""
    return F.aggregate(F.coalesce(F.col("container_statuses"), F.array()), F.lit(0).cast("bigint"),
                       lambda acc, s: acc + F.coalesce(s["restart_count"], F.lit(0)).cast("bigint"))


def pod_inventory(pods: DataFrame, projects: DataFrame) -> DataFrame:
    """One INFO ``k8s.inventory`` row per snapshot, carrying restarts, phase, node and security flags."""
    security = F.struct(*[on.alias(name) for name, on in security_flags().items()])
    k8s = F.struct(
        F.lit(True).alias("inventory"),
        restart_count().alias("restartCount"),
        F.col("phase").alias("phase"),
        F.coalesce(F.col("node_name"), F.lit("")).alias("node"),
        F.col("labels").alias("labels"),
        security.alias("pod_security"),
    )
    df = pods.join(projects, "cluster", "left")
    return df.select(
        F.date_trunc("second", F.col("snapshot_at")).alias("timestamp"),
        F.coalesce(F.col("project"), F.lit("")).alias("project"),
        F.col("cluster"),
        F.col("namespace"),
        pod_service(F.col("labels"), F.col("pod_name")).alias("service"),
        F.col("pod_name").alias("pod"),
        F.lit("INFO").alias("severity"),
        F.lit("").alias("user"),
        F.lit("k8s.inventory").alias("method"),
        F.lit("").alias("ip"),
        F.concat(F.lit("pods/"), F.col("namespace"), F.lit("/"), F.col("pod_name")).alias("resource"),
        F.to_json(F.struct(k8s.alias("k8s"))).alias("payload"),
    ).select(*RAW_COLUMNS)
