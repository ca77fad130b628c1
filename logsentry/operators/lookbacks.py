"""Small per-window counts that stand for earlier logs wherever a stage looks back.

One row says how often something was seen in one window of a service scope, and when last.  A
scheduled run keeps these rows for its own windows and reads those of the hours and days before
instead of the logs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.functions.severity import FAILURE_RANK
from logsentry.operators.enrich import window_start
from logsentry.schemas import K

WINDOW_COUNTS = ("window_start timestamp, project string, cluster string, namespace string, service string, "
                 "kind string, name string, n long, last timestamp")
INVENTORY_METHOD = "k8s.inventory"


def count_windows(logs: DataFrame, pod_col: str = "pod") -> DataFrame:
    """``WINDOW_COUNTS`` of normalized or enriched rows, in one pass and one shuffle.

    The kinds: ``logs`` and ``errors`` count all rows and failing ones; ``signature`` counts rows by
    error signature.  Without inventory rows, ``level`` counts by severity, ``pod`` by pod, and
    ``success`` counts successful calls by method.
    """
    event = F.col("method") != INVENTORY_METHOD

    def seen(kind: str, name, when):
        return F.when(when, F.struct(F.lit(kind).alias("kind"), name.alias("name")))

    nothing = F.lit("")
    found = F.array_compact(F.array(
        seen("logs", nothing, F.lit(True)),
        seen("errors", nothing, F.col("severity_num") >= FAILURE_RANK),
        seen("signature", F.col("error_signature"), F.col("error_signature") != ""),
        seen("level", F.col("severity"), event),
        seen("pod", F.col(pod_col), event & (F.col(pod_col) != "")),
        seen("success", F.col("method"), event & (F.col("method") != "") & (F.col("is_success") == 1))))
    rows = logs.select(window_start(F.col("timestamp")).alias("window_start"), *K, "timestamp", F.explode(found).alias("seen"))
    return rows.groupBy("window_start", *K, "seen.kind", "seen.name").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"))


def of_kind(counts: DataFrame, kind: str, **columns: str) -> DataFrame:
    """The rows of one kind by window and scope; ``columns`` gives new names to ``name``, ``n`` or ``last``."""
    return counts.filter(F.col("kind") == kind).select("window_start", *K, *[F.col(old).alias(new) for new, old in columns.items()])
