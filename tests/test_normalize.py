import datetime as dt
import json

from logsentry.operators.normalize import normalize
from logsentry.schemas import NORMALIZED_COLUMNS, RAW_COLUMNS

RAW = ", ".join(f"{c} {'timestamp' if c == 'timestamp' else 'string'}" for c in RAW_COLUMNS)
T = dt.datetime(2026, 6, 1, 0, 0, 5)

# Made-up payloads for the test, including awkward ones: status as text, float, garbage; message as an
# object or a number; invalid JSON; duplicate keys; padded and non-canonical addresses.
CASES = [
    ("svc-a", "pod-a-7d9f8b6c5d-x2k4p", "ERROR", "", "app/login", "10.0.0.1",
     {"jsonPayload": {"message": "login failed for 123 at 0xAB", "status": "401"}}),
    ("Svc B!!", "Redis-Cache", "warn", "", "", " 81.2.65.9 ", {"jsonPayload": {"msg": {"message": "nested"}, "status": 1.5}}),
    (None, None, None, None, None, "010.001.002.003", {"message": 5, "jsonPayload": {"error": "  ", "reason": "r"}}),
    ("iam.googleapis.com", "", "NOTICE", "", "SetIamPolicy", "2A0C:5B80:0:0:0:0:0:1F",
     {"protoPayload": {"authenticationInfo": {"principalSubject": "sa@x"},
                       "status": {"code": 7, "details": [{"reason": "denied"}]}}}),
    ("svc", "p", " info", "u1", "m", "bad-ip", {"jsonPayload": {"status_code": "abc", "http": {"status": 503}}}),
    ("svc", "p", "Error", "", "m", "FE80::1%eth0", {"textPayload": "  uuid 123e4567-e89b-12d3-a456-426614174000 "
                                                                   "ip 1.2.3.4 hex deadbeefdeadbeef00 n 42 "}),
    ("svc", "p", "CRITICAL", "", "", "", "not json"),
    ("svc", "p", "INFO", "", "", "", '{"status": 200, "status": 404, "message": "dup"}'),
    ("svc", "p", "INFO", "", "", "::ffff:1.2.3.4", {"jsonPayload": {"user": "alice", "request_id": 7}}),
    ("svc", "p", "INFO", "", "x" * 5, "", {"message": "y" * 250}),
    ("svc", "p", "INFO", "", "", "", {"status": 99999999999, "status_code": 404, "message": "user gone"}),
]

FIELDS = ("service", "pod", "severity", "severity_num", "identity", "ip", "status_code", "is_success", "error_signature", "message")
# What each row above must become, written by hand.
EXPECTED = [
    ("svc-a", "pod-a", "ERROR", 40, "", "10.0.0.1", 401, 0, "login failed for <num> at <hex>",
     "[ERROR] svc-a: app/login → 401 login failed for 123 at 0xAB from 10.0.0.1"),
    ("svc-b-", "redis", "WARN", 0, "", "81.2.65.9", 0, 1, "", "svc-b-: nested from 81.2.65.9"),
    ("unknown", "", "DEFAULT", 0, "", "", 0, 1, "", "r"),
    ("iam.googleapis.com", "", "NOTICE", 25, "sa@x", "2a0c:5b80::1f", 7, 1, "",
     "iam.googleapis.com: SetIamPolicy denied (user=sa@x) from 2a0c:5b80::1f"),
    ("svc", "p", " INFO", 0, "u1", "", 503, 0, "", "svc: m → 503 (user=u1)"),
    ("svc", "p", "ERROR", 40, "", "fe80::1%eth0", 0, 0, "uuid <uuid> ip <ip> hex <hex> n <num>",
     "[ERROR] svc: m uuid 123e4567-e89b-12d3-a456-426614174000 ip 1.2.3.4 hex deadbeefdeadbeef00 n 42"),
    ("svc", "p", "CRITICAL", 50, "", "", 0, 0, "", "[CRITICAL] svc:"),
    ("svc", "p", "INFO", 20, "", "", 404, 0, "dup", "svc: dup"),
    ("svc", "p", "INFO", 20, "alice", "::ffff:1.2.3.4", 0, 1, "", "svc: (user=alice) from ::ffff:1.2.3.4"),
    ("svc", "p", "INFO", 20, "", "", 0, 1, "", "svc: xxxxx " + "y" * 197 + "..."),
    ("svc", "p", "INFO", 20, "", "", 404, 0, "user gone", "svc: user gone"),
]


def _raw(spark):
    rows = []
    for svc, pod, sev, user, method, ip, payload in CASES:
        p = payload if isinstance(payload, str) else json.dumps(payload)
        rows.append((T, "proj", "c1", "ns", svc, pod, sev, user, method, ip, "res", p))
    return spark.createDataFrame(rows, RAW)


def test_normalize_gives_the_expected_rows(spark):
    got = normalize(_raw(spark)).collect()
    assert sorted(tuple(r[k] for k in FIELDS) for r in got) == sorted(EXPECTED)


def test_normalize_never_null_and_keeps_rows(spark):
    raw = _raw(spark).unionByName(_raw(spark))
    out = normalize(raw)
    assert out.columns == NORMALIZED_COLUMNS
    assert out.count() == raw.count()
    for c in NORMALIZED_COLUMNS:
        assert out.filter(out[c].isNull()).count() == 0, c
