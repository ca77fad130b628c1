"""Exported cloud log entries: selection of Kubernetes and audit entries, conversion to raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.functions import json as J
from logsentry.schemas import RAW_COLUMNS

KUBERNETES_TYPES = ("k8s_container", "k8s_cluster")
# jsonPayload keys that may hold the entry's message, in priority order.
ENTRY_MESSAGE_KEYS = ("message", "msg", "error", "reason", "description")


def _nn(c: Column) -> Column:
    """A null-safe boolean: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def select_log_entries(entries: DataFrame, start=None, end=None, cluster: str | None = None,
                       location: str | None = None, services: Sequence[str] | None = None,
                       extra: Column | None = None) -> DataFrame:
    """Kubernetes or audit entries inside ``[start, end)``, optionally narrowed.

    Kubernetes entries may be narrowed to a cluster, a location and a service list (container
    name equal to, or pod name containing, a listed service).  Audit entries are recognised by
    their log name or by an IAM service name in the audit record.
    """
    labels = F.col("resource.labels")
    k8s = F.col("resource.type").isin(*KUBERNETES_TYPES)
    if cluster is not None:
        k8s = k8s & _nn(labels["cluster_name"] == cluster)
    if location is not None:
        k8s = k8s & _nn(labels["location"] == location)
    if services:
        svc = F.lit(False)
        for s in services:
            svc = svc | _nn(labels["container_name"] == s) | _nn(labels["pod_name"].contains(s))
        k8s = k8s & svc
    proto_service = F.get_json_object(F.col("proto_payload"), "$.serviceName")
    audit = (_nn(F.col("log_name").contains("cloudaudit.googleapis.com"))
             | _nn(F.col("log_name").contains("activity"))
             | _nn(proto_service.contains("iam.googleapis.com")))
    cond = _nn(k8s) | audit
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(end).cast("timestamp"))
    if extra is not None:
        cond = cond & _nn(extra)
    return entries.filter(cond)


def _first_nonempty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols], F.lit(""))


def acting_principal(pv: Column) -> Column:
    """Who made the call of an audit record, '' if it names nobody."""
    return F.coalesce(*[J.nonempty_string(J.at(pv, f"$.authenticationInfo.{k}")) for k in
                        ("principalEmail", "principalSubject")], F.lit(""))


def audited_resource(pv: Column) -> Column:
    """What an audit record's call was about, '' if it names nothing."""
    return F.coalesce(*[J.nonempty_string(J.at(pv, f"$.{k}")) for k in
                        ("request.name", "request.resource", "resourceName")], F.lit(""))


def cloud_entries_to_raw(entries: DataFrame) -> DataFrame:
    """One raw log row per entry; payload keeps the entry's JSON parts and a canonical message."""
    # Parse each JSON part once; the next projection reads the variants many times.
    parsed = entries.select(
        "timestamp", "severity", "resource", "text_payload", "json_payload", "proto_payload",
        F.when(F.ltrim(F.col("json_payload")).startswith("{"), J.parse(F.col("json_payload"))).alias("_jv"),
        F.when(F.ltrim(F.col("proto_payload")).startswith("{"), J.parse(F.col("proto_payload"))).alias("_pv"),
    )
    labels = F.col("resource.labels")
    jv, pv = F.col("_jv"), F.col("_pv")
    jp_ok, pp_ok = jv.isNotNull(), pv.isNotNull()

    def ps(path: str) -> Column:
        return J.nonempty_string(J.at(pv, path))

    text = F.col("text_payload")
    json_msg = F.coalesce(*[J.nonblank_string(J.at(jv, f"$.{k}")) for k in ENTRY_MESSAGE_KEYS])
    status_msg = J.nonblank_string(J.at(pv, "$.status.message"))
    message = F.coalesce(F.nullif(J.strip(text), F.lit("")), json_msg, status_msg)

    payload = F.concat(
        F.lit('{"resource_type":'),
        J.quote(F.coalesce(F.col("resource.type"), F.lit(""))),
        F.lit(',"labels":'), F.coalesce(F.to_json(labels), F.lit("{}")),  # to_json drops null labels
        F.when(jp_ok, F.concat(F.lit(',"jsonPayload":'), F.col("json_payload"))).otherwise(F.lit("")),
        F.when(text.isNotNull() & (text != ""), F.concat(F.lit(',"textPayload":'), J.quote(text))).otherwise(F.lit("")),
        F.when(pp_ok, F.concat(F.lit(',"protoPayload":'), F.col("proto_payload"))).otherwise(F.lit("")),
        F.when(message.isNotNull(), F.concat(F.lit(',"message":'), J.quote(message))).otherwise(F.lit("")),
        F.lit("}"),
    )
    out = parsed.select(
        F.date_trunc("second", F.col("timestamp")).alias("timestamp"),
        F.coalesce(labels["project_id"], F.lit("")).alias("project"),
        _first_nonempty(labels["cluster_name"], labels["location"]).alias("cluster"),
        F.coalesce(labels["namespace_name"], F.lit("")).alias("namespace"),
        _first_nonempty(ps("$.serviceName"), labels["container_name"], F.col("resource.type")).alias("service"),
        F.coalesce(labels["pod_name"], F.lit("")).alias("pod"),
        F.coalesce(F.col("severity"), F.lit("DEFAULT")).alias("severity"),
        acting_principal(pv).alias("user"),
        F.coalesce(ps("$.methodName"), F.lit("")).alias("method"),
        F.coalesce(ps("$.requestMetadata.callerIp"), ps("$.requestMetadata.requestAttributes.remoteIp"),
                   F.lit("")).alias("ip"),
        audited_resource(pv).alias("resource"),
        payload.alias("payload"),
    )
    return out.select(*RAW_COLUMNS)


def invalid_payload_flag(entries: DataFrame) -> Column:
    """True for entries whose json_payload or proto_payload is present but not valid JSON."""
    bad_json = F.col("json_payload").isNotNull() & J.parse(F.col("json_payload")).isNull()
    bad_proto = F.col("proto_payload").isNotNull() & J.parse(F.col("proto_payload")).isNull()
    return bad_json | bad_proto


def count_invalid_payloads(entries: DataFrame) -> DataFrame:
    """One row: how many selected entries carry a payload that is not valid JSON."""
    return select_log_entries(entries).agg(
        F.count_if(invalid_payload_flag(entries)).alias("invalid_payload_entries"))
