"""Text canonicalization: service and pod names, error signatures, display lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsentry.functions.json import strip

# Trailing replica suffixes of pod names: an optional 8-10 hex segment, then an optional
# 5-character alphanumeric segment.
POD_SUFFIX = r"(-[a-f0-9]{8,10})?(-[a-z0-9]{5})?$"

# Masks applied, in order, to lower-cased failure messages (Unicode word boundaries).
SIGNATURE_MASKS = [
    (r"(?U)\b[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\b", "<uuid>"),
    (r"(?U)\b0x[0-9a-f]+\b", "<hex>"),
    (r"(?U)\b[0-9a-f]{16,}\b", "<hex>"),
    (r"(?U)\b(?:\d{1,3}\.){3}\d{1,3}\b", "<ip>"),
    (r"(?U)\b\d+\b", "<num>"),
]

# Severities that are shown as a bracketed prefix of the display line.
SHOWN_SEVERITIES = ("WARNING", "ERROR", "CRITICAL")


def canonical_service(service: Column) -> Column:
    """NULL or empty -> 'unknown'; strip; lower; runs outside [a-z0-9-./] -> '-'; 128 chars."""
    s = F.when(service.isNull() | (service == ""), F.lit("unknown")).otherwise(service)
    s = F.regexp_replace(F.lower(strip(s)), r"[^a-z0-9\-./]+", "-")
    return F.left(s, F.lit(128))


def canonical_pod(pod: Column) -> Column:
    """strip; lower; drop the replica suffix; 128 chars. Empty stays empty."""
    p = F.lower(strip(F.coalesce(pod, F.lit(""))))
    return F.left(F.regexp_replace(p, POD_SUFFIX, ""), F.lit(128))


def pod_instance(pod: Column) -> Column:
    return F.left(F.lower(strip(F.coalesce(pod, F.lit("")))), F.lit(128))


def error_signature(msg: Column, is_failure: Column) -> Column:
    """Masked, whitespace-squeezed, lower-cased message of a failing row ('' otherwise)."""
    s = F.lower(strip(F.coalesce(msg, F.lit(""))))
    for pattern, token in SIGNATURE_MASKS:
        s = F.regexp_replace(s, pattern, token)
    s = strip(F.regexp_replace(s, r"(?U)[\s\x1c-\x1f]+", " "))
    return F.when(is_failure, F.left(s, F.lit(512))).otherwise(F.lit(""))


def display_message(sev: Column, service: Column, method: Column, status_code: Column,
                    msg: Column, identity: Column, ip: Column) -> Column:
    """The one-line message that dashboards show and search."""
    method_part = F.when(
        method != "",
        F.when(status_code >= 400, F.concat(method, F.lit(" → "), status_code.cast("string"))).otherwise(method),
    )
    msg_part = F.when(
        msg != "",
        F.when(F.char_length(msg) > 200, F.concat(F.left(msg, F.lit(197)), F.lit("..."))).otherwise(msg),
    )
    parts = F.array_compact(F.array(
        F.when(sev.isin(*SHOWN_SEVERITIES), F.concat(F.lit("["), sev, F.lit("]"))),
        F.when((service != "") & (service != "unknown"), F.concat(service, F.lit(":"))),
        method_part,
        msg_part,
    ))
    line = F.concat_ws(" ", parts)
    low = F.lower(line)
    with_user = F.when(
        (identity != "") & ~low.contains("user") & ~low.contains("identity"),
        F.concat(line, F.lit(" (user="), identity, F.lit(")")),
    ).otherwise(line)
    with_ip = F.when(
        (ip != "") & ~F.instr(with_user, ip).cast("boolean") & ~F.lower(with_user).contains("ip"),
        F.concat(with_user, F.lit(" from "), ip),
    ).otherwise(with_user)
    return F.when(F.size(parts) == 0, F.lit("Log event")).otherwise(F.left(with_ip, F.lit(2000)))


def has_any(text: Column, words) -> Column:
    """ASCII case-insensitive substring test for any of the words."""
    low = F.lower(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w)
    return cond
