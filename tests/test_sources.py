import datetime as dt
import json

from logsentry.plans import jobs

CHUNK = ("chunk_id string, fetched_at timestamp, cluster string, namespace string, pod string, container string, "
         "source string, text string")
FETCH = dt.datetime(2026, 6, 1, 5, 10, 0)


def _chunks(spark, rows):
    return spark.createDataFrame([(f"c{i}", FETCH, "cl", "ns", "api-7d9f8b6c5d-x2k4p", "api", src, text)
                                  for i, (src, text) in enumerate(rows)], CHUNK)


def test_cloud_entries_match_row_rules(spark, small_dir):
    ent = jobs.select_log_entries(spark, small_dir).collect()
    raw = jobs.cloud_raw(spark, small_dir).collect()
    assert len(ent) == len(raw)

    def obj(t):
        try:
            v = json.loads(t) if t is not None else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    def first(*vals):
        return next((v for v in vals if isinstance(v, str) and v), "")

    exp = []
    for e in ent:
        lab = e.resource["labels"].asDict()
        pr = obj(e.proto_payload) or {}

        def g(*ks):
            v = pr
            for k in ks:
                v = v.get(k) if isinstance(v, dict) else None
            return v
        exp.append((lab.get("project_id") or "", first(lab.get("cluster_name"), lab.get("location")),
                    first(g("serviceName"), lab.get("container_name"), e.resource["type"]),
                    e.severity if e.severity is not None else "DEFAULT",
                    first(g("authenticationInfo", "principalEmail"), g("authenticationInfo", "principalSubject")),
                    first(g("methodName")),
                    first(g("requestMetadata", "callerIp"), g("requestMetadata", "requestAttributes", "remoteIp")),
                    first(g("request", "name"), g("request", "resource"), g("resourceName"))))
    got = [(r.project, r.cluster, r.service, r.severity, r.user, r.method, r.ip, r.resource) for r in raw]
    assert sorted(got) == sorted(exp)


def test_ingest_is_idempotent(spark, small_dir):
    from logsentry.session import scratch_path
    from logsentry.sources.tables import write_partitioned_logs
    path = scratch_path(spark, "idempotent")
    raw = jobs.raw_logs(spark, small_dir)
    first = {r.event_date: r.rows for r in write_partitioned_logs(raw, path).collect()}
    second = {r.event_date: r.rows for r in write_partitioned_logs(raw, path).collect()}
    assert first == second and sum(first.values()) == raw.count()
