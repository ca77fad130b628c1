"""Normalization of raw log rows into the canonical schema, one row out per row in.

Every derived column is a JVM expression over the row itself; the payload is parsed once
into a VARIANT and read by path.  The only Python on this path is the IPv6 text helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.functions import json as J
from logsentry.functions.ipaddr import canonical_ip
from logsentry.functions.severity import FAILURE_RANK, severity_rank, upper_severity
from logsentry.functions.text import canonical_pod, canonical_service, display_message, error_signature, pod_instance
from logsentry.schemas import NORMALIZED_COLUMNS, RAW_COLUMNS

# Payload keys that may hold the message, in priority order.
MESSAGE_KEYS = ("message", "msg", "error", "exception", "detail", "reason", "description", "summary",
                "error_message", "errorMessage", "error_detail", "failure_reason")
# Payload keys that may hold a status code, in priority order.
STATUS_KEYS = ("status", "status_code", "http_status")

_PV = "_pv"


def _with_payload(raw: DataFrame) -> DataFrame:
    return raw if _PV in raw.columns else raw.withColumn(_PV, J.parse(F.col("payload")))


def _pv() -> Column:
    return F.col(_PV)




def message_expr(pv: Column) -> Column:
    """First usable message among the payload keys, textPayload and the audit status.

    Most keys are missing from most payloads, so each is looked up once before its value is tried.
    """
    def key_candidates(prefix: str):
        out = []
        for k in MESSAGE_KEYS:
            v = J.at(pv, f"{prefix}.{k}")
            nested = F.coalesce(J.nonblank_string(J.at(v, "$.message")), J.nonblank_string(J.at(v, "$.msg")))
            out.append(F.when(v.isNotNull(), F.coalesce(J.nonblank_string(v), nested)))
        return out

    details0 = J.at(pv, "$.protoPayload.status.details[0]")
    return F.coalesce(
        *key_candidates("$"),
        F.when(J.at(pv, "$.jsonPayload").isNotNull(), F.coalesce(*key_candidates("$.jsonPayload"))),
        J.nonblank_string(J.at(pv, "$.textPayload")),
        J.nonblank_string(J.at(pv, "$.protoPayload.status.message")),
        J.nonblank_string(J.at(details0, "$.message")),
        J.nonblank_string(J.at(details0, "$.detail")),
        J.nonblank_string(J.at(details0, "$.reason")),
        F.lit(""),
    )


def status_expr(pv: Column) -> Column:
    def status(path: str) -> Column:
        v = J.at(pv, path)
        # A number that no int can hold is no status, and the search goes on.
        return F.when(v.isNotNull(), J.as_int(v).try_cast("int"))

    in_json = [status(f"$.jsonPayload.{k}") for k in (*STATUS_KEYS, "http.status")]
    return F.coalesce(*[status(f"$.{k}") for k in STATUS_KEYS],
                      F.when(J.at(pv, "$.jsonPayload").isNotNull(), F.coalesce(*in_json)),
                      status("$.protoPayload.status.code"), F.lit(0))


def identity_expr(user: Column, pv: Column) -> Column:
    proto = J.at(pv, "$.protoPayload")
    from_proto = F.coalesce(J.truthy_text(J.at(proto, "$.authenticationInfo.principalEmail")),
                            J.truthy_text(J.at(proto, "$.authenticationInfo.principalSubject")), F.lit(""))
    from_json = F.coalesce(J.truthy_text(J.at(pv, "$.jsonPayload.user")),
                           J.truthy_text(J.at(pv, "$.jsonPayload.principal")), F.lit(""))
    u = F.coalesce(user, F.lit(""))
    return F.when(u != "", u).when(J.is_object(proto), from_proto).otherwise(from_json)


def request_id_expr(pv: Column) -> Column:
    return F.coalesce(J.truthy_text(J.at(pv, "$.jsonPayload.request_id")),
                      J.truthy_text(J.at(pv, "$.protoPayload.requestMetadata.requestAttributes.id")), F.lit(""))


def canonical_entities(raw: DataFrame) -> DataFrame:
    return raw.select(*RAW_COLUMNS, canonical_service(F.col("service")).alias("service_c"),
                      canonical_pod(F.col("pod")).alias("pod_c"))


def canonical_ips(raw: DataFrame) -> DataFrame:
    return raw.select(*RAW_COLUMNS, canonical_ip(F.col("ip")).alias("ip_c"))


def rank_severity(raw: DataFrame) -> DataFrame:
    sev_u = upper_severity(F.col("severity"))
    return raw.select(*RAW_COLUMNS, sev_u.alias("severity_u"), severity_rank(sev_u).alias("severity_num"))


def extract_identity(raw: DataFrame) -> DataFrame:
    df = _with_payload(raw)
    return df.select(*RAW_COLUMNS, identity_expr(F.col("user"), _pv()).alias("identity"),
                     request_id_expr(_pv()).alias("request_id"))


def extract_message(raw: DataFrame) -> DataFrame:
    df = _with_payload(raw)
    return df.select(*RAW_COLUMNS, message_expr(_pv()).alias("msg"))


def classify_outcome(raw: DataFrame) -> DataFrame:
    df = _with_payload(raw)
    status = status_expr(_pv())
    rank = severity_rank(upper_severity(F.col("severity")))
    df = df.select(*RAW_COLUMNS, status.alias("status_code"), rank.alias("_rank"))
    return df.select(*RAW_COLUMNS, "status_code",
                     F.when((F.col("_rank") >= FAILURE_RANK) | (F.col("status_code") >= 400), 0).otherwise(1)
                     .cast("int").alias("is_success"))


def error_signatures(raw: DataFrame) -> DataFrame:
    df = _with_payload(raw)
    df = df.select(*RAW_COLUMNS, message_expr(_pv()).alias("_msg"),
                   status_expr(_pv()).alias("_status"),
                   severity_rank(upper_severity(F.col("severity"))).alias("_rank"))
    failure = (F.col("_rank") >= FAILURE_RANK) | (F.col("_status") >= 400)
    return df.select(*RAW_COLUMNS, error_signature(F.col("_msg"), failure).alias("error_signature"))


def display_messages(raw: DataFrame) -> DataFrame:
    df = _with_payload(raw)
    df = df.select(*RAW_COLUMNS,
                   message_expr(_pv()).alias("_msg"),
                   status_expr(_pv()).alias("_status"),
                   identity_expr(F.col("user"), _pv()).alias("_identity"),
                   upper_severity(F.col("severity")).alias("_sev"),
                   canonical_service(F.col("service")).alias("_svc"),
                   canonical_ip(F.col("ip")).alias("_ip"))
    line = display_message(F.col("_sev"), F.col("_svc"), F.coalesce(F.col("method"), F.lit("")),
                           F.col("_status"), F.col("_msg"), F.col("_identity"), F.col("_ip"))
    return df.select(*RAW_COLUMNS, line.alias("message"))


def normalize(raw: DataFrame) -> DataFrame:
    """All canonical fields of each raw row; no column is NULL."""
    pv = J.parse(F.col("payload"))
    sev_u = upper_severity(F.col("severity"))
    stage1 = raw.select(
        F.col("timestamp"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("project", "cluster", "namespace", "method", "resource")],
        canonical_service(F.col("service")).alias("service"),
        canonical_pod(F.col("pod")).alias("pod"),
        pod_instance(F.col("pod")).alias("pod_instance"),
        sev_u.alias("severity"),
        canonical_ip(F.col("ip")).alias("ip"),
        F.col("user"),
        F.coalesce(F.col("payload"), F.lit("")).alias("payload"),
        pv.alias(_PV),
    )
    stage2 = stage1.select(
        "*",
        severity_rank(F.col("severity")).alias("severity_num"),
        identity_expr(F.col("user"), _pv()).alias("identity"),
        request_id_expr(_pv()).alias("request_id"),
        message_expr(_pv()).alias("_msg"),
        status_expr(_pv()).alias("status_code"),
    )
    failure = (F.col("severity_num") >= FAILURE_RANK) | (F.col("status_code") >= 400)
    stage3 = stage2.select(
        "*",
        F.when(failure, 0).otherwise(1).cast("int").alias("is_success"),
        error_signature(F.col("_msg"), failure).alias("error_signature"),
        display_message(F.col("severity"), F.col("service"), F.col("method"), F.col("status_code"),
                        F.col("_msg"), F.col("identity"), F.col("ip")).alias("message"),
    )
    return stage3.select(*NORMALIZED_COLUMNS)


# Every derived field of a raw row, next to the raw columns.
FIELD_COLUMNS = ["service_c", "pod_c", "pod_instance", "ip_c", "severity_u", "severity_num", "identity", "request_id",
                 "msg", "status_code", "is_success", "error_signature", "message"]


def raw_with_fields(raw: DataFrame) -> DataFrame:
    """Raw columns plus every derived field, computed once (one row out per row in)."""
    stage1 = raw.select(
        *RAW_COLUMNS,
        J.parse(F.col("payload")).alias(_PV),
        upper_severity(F.col("severity")).alias("severity_u"),
        canonical_service(F.col("service")).alias("service_c"),
        canonical_pod(F.col("pod")).alias("pod_c"),
        pod_instance(F.col("pod")).alias("pod_instance"),
        canonical_ip(F.col("ip")).alias("ip_c"),
    )
    stage2 = stage1.select(
        "*",
        severity_rank(F.col("severity_u")).alias("severity_num"),
        identity_expr(F.col("user"), _pv()).alias("identity"),
        request_id_expr(_pv()).alias("request_id"),
        message_expr(_pv()).alias("msg"),
        status_expr(_pv()).alias("status_code"),
    )
    failure = (F.col("severity_num") >= FAILURE_RANK) | (F.col("status_code") >= 400)
    stage3 = stage2.select(
        "*",
        F.when(failure, 0).otherwise(1).cast("int").alias("is_success"),
        error_signature(F.col("msg"), failure).alias("error_signature"),
        display_message(F.col("severity_u"), F.col("service_c"), F.coalesce(F.col("method"), F.lit("")),
                        F.col("status_code"), F.col("msg"), F.col("identity"), F.col("ip_c")).alias("message"),
    )
    return stage3.select(*RAW_COLUMNS, *FIELD_COLUMNS)


def normalize_fields(fields: DataFrame) -> DataFrame:
    """The normalized schema from ``raw_with_fields`` output."""
    return fields.select(
        F.col("timestamp"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("project", "cluster", "namespace")],
        F.col("service_c").alias("service"),
        F.col("pod_c").alias("pod"),
        "pod_instance",
        F.col("severity_u").alias("severity"),
        "severity_num", "identity",
        F.coalesce(F.col("method"), F.lit("")).alias("method"),
        F.col("ip_c").alias("ip"),
        F.coalesce(F.col("resource"), F.lit("")).alias("resource"),
        "request_id", "message", "status_code", "is_success", "error_signature",
        F.coalesce(F.col("payload"), F.lit("")).alias("payload"),
    )
