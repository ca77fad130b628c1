import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logsentry.operators import alerts as A
from logsentry.operators import rules as R
from logsentry.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _alerts(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), fp, "slack", "high", "t", "m", "", 1) for i, s, fp in rows],
        INPUT_SCHEMAS["alert_records"])


def test_dedup_ttl_is_not_extended_by_dropped_alerts(spark):
    df = _alerts(spark, [("a", 0, "f1"), ("b", 900, "f1"), ("c", 901, "f1"), ("d", 1700, "f1"), ("e", 10, "f2")])
    kept = {r.id: r.kept for r in A.dedup_alerts(df).collect()}
    assert kept == {"a": True, "b": False, "c": True, "d": False, "e": True}


def test_route_throttle(spark):
    df = _alerts(spark, [("a", 0, "f1"), ("b", 59, "f2"), ("c", 60, "f3"), ("d", 61, "f4"), ("e", 200, "f5")])
    got = {r.id: (r.channel, r.sent) for r in A.route_alerts(df).collect()}
    assert got == {"a": ("slack", 1), "b": ("webhook", 1), "c": ("slack", 1), "d": ("none", 0), "e": ("slack", 1)}


def test_routing_goes_on_across_hours(spark):
    # Every 25 seconds for two hours with a pause: one throttled run that spans an hour's edge, then another.
    times = [t for t in range(3000, 10200, 25) if not 7300 < t < 7400]
    got = {r.id: r.channel for r in A.route_alerts(_alerts(spark, [(str(t), t, f"f{t}") for t in times])).collect()}
    free, expected = {"slack": 0, "webhook": 0}, {}
    for t in times:
        channel = next((c for c in free if free[c] <= t), "none")
        expected[str(t)] = channel
        if channel != "none":
            free[channel] = t + 60
    assert got == expected


def test_stream_alerts_equals_batch(spark, small_dir):
    from logsentry.session import scratch_path
    from logsentry.sources.tables import read_table
    from logsentry.streaming.jobs import stream_alerts
    stored = read_table(spark, small_dir, "alert_records")
    landing = scratch_path(spark, "landing")
    ordered = stored.orderBy("created_at", "id").withColumn("_n", F.monotonically_increasing_id())
    n = ordered.count()
    rows = ordered.collect()
    for i in range(3):
        part = rows[i * n // 3:(i + 1) * n // 3]
        if part:
            spark.createDataFrame([r[:9] for r in part], INPUT_SCHEMAS["alert_records"]).coalesce(1) \
                .write.mode("append").parquet(landing)
    streamed = stream_alerts(spark, landing, scratch_path(spark, "outbox"), scratch_path(spark, "ckpt"))
    batch = A.route_alerts(stored)
    key = ["id", "channel", "sent"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))


FEATS = ("window_start timestamp, window_end timestamp, project string, cluster string, namespace string, "
         "service string, total_logs bigint, error_rate double, iam_change_count bigint, failed_logins bigint, "
         "privilege_escalations bigint, new_service_accounts bigint, api_abuse_rate double, ip_entropy double, "
         "pod_restart_rate double, container_escape_signals bigint")


def _rules(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS["detection_rules"])


def test_threshold_rules(spark):
    feats = spark.createDataFrame([(T0, T0 + dt.timedelta(minutes=5), "p", "c", "n", "s", 300, 0.3, 4, 0, 0, 0,
                                    0.1, 2.6, 0.0, 0)], FEATS)
    rules = R.load_rules(_rules(spark, [
        ("a", None, None, None, None, "feature_threshold", '{"field":"iam_change_count","op":">","value":3}'),
        ("b", "B", "x", "high", "d", "feature_threshold",
         '{"expr":{"all_of":[{"field":"ip_entropy","op":">","value":2.5},{"field":"total_logs","op":">","value":200}]}}'),
        ("c", "C", "x", "low", "d", "feature_threshold", '{"expr":{"all_of":[]}}'),
        ("d", "D", "x", "low", "d", "feature_threshold", '{"expr":{"any_of":[]}}'),
        ("e", "E", "x", "low", "d", "feature_threshold", '{"field":"latency_p99","op":">","value":1}'),
        ("f", "F", "x", "low", "d", "feature_threshold", '{"field":"total_logs","op":"==","value":300.0}'),
        ("g", "G", "x", "low", "d", "sequence", '{"steps":[]}'),
    ]))
    got = {r.rule_id: r for r in R.threshold_rule_matches(feats, rules).collect()}
    assert set(got) == {"a", "b", "c", "f"}
    assert (got["a"].rule_name, got["a"].severity, got["a"].identity) == ("a", "medium", "*")
    assert json.loads(got["b"].evidence)["features"]["total_logs"] == 300


def test_unknown_operator_fails(spark):
    with pytest.raises(R.RuleError, match="bad"):
        R.load_rules(_rules(spark, [("bad", None, None, None, None, "feature_threshold",
                                     '{"field":"total_logs","op":"~","value":1}')]))


def test_log_rules(spark):
    enr = spark.createDataFrame([
        (T0, "p", "c", "n", "s", "u", "1.1.1.1", json.dumps({"jsonPayload": {"iam": {"role": "roles/owner"}}})),
        (T0, "p", "c", "n", "s", "u", "1.1.1.2", json.dumps({"k8s": {"pod_security": {"privileged": True}}})),
        (T0, "p", "c", "n", "s", "u", "1.1.1.3", json.dumps({"protoPayload": {"status": {"code": 7}}})),
        (T0, "p", "c", "n", "s", "u", "1.1.1.4", json.dumps({"jsonPayload": {"http": {"status": "503"}}})),
    ], "timestamp timestamp, project string, cluster string, namespace string, service string, identity string, "
       "ip string, payload string")
    rules = R.load_rules(_rules(spark, [
        ("owner", None, None, None, None, "log_match",
         '{"match":{"any_of":[{"payload_path":["jsonPayload","iam","role"],"value":"roles/owner"}]}}'),
        ("priv", None, None, None, None, "log_match",
         '{"match":{"any_of":[{"payload_path":["k8s","pod_security","privileged"],"op":"==","value":true}]}}'),
        ("code", None, None, None, None, "log_match",
         '{"match":{"any_of":[{"payload_path":["protoPayload","status","code"],"op":"==","value":7}]}}'),
        ("http", None, None, None, None, "log_match",
         '{"match":{"any_of":[{"payload_path":["jsonPayload","http","status"],"op":">=","value":500}]}}'),
        ("missing", None, None, None, None, "log_match",
         '{"match":{"any_of":[{"payload_path":["nope"],"op":"!=","value":1}]}}'),
        ("text", None, None, None, None, "log_match", '{"match":{"any_of":[{"contains":"roles/owner"}]}}'),
    ]))
    got = sorted((r.rule_id, json.loads(r.evidence)["ip"]) for r in R.log_rule_matches(enr, rules).collect())
    assert got == sorted([("owner", "1.1.1.1"), ("priv", "1.1.1.2"), ("code", "1.1.1.3"), ("text", "1.1.1.1")]
                         + [("missing", f"1.1.1.{i}") for i in range(1, 5)])
