"""Enrichment, features and detectors against plain-pandas versions over the small test tables."""

import collections
import ipaddress
import json
import math

import pandas as pd
import pytest

from logsentry.plans import jobs

K = ["project", "cluster", "namespace", "service"]
H = pd.Timedelta(hours=1)


@pytest.fixture(scope="module")
def enriched(spark, small_dir):
    e = jobs.enriched(spark, small_dir).toPandas()
    e["ws"] = e.timestamp.dt.floor("5min")
    return e


def _get(payload, *path):
    try:
        v = json.loads(payload)
    except ValueError:
        return None
    for k in path:
        if not isinstance(v, dict):
            return None
        v = v.get(k)
    return v


def test_geo_and_tags(spark, small_dir, enriched):
    cidrs = spark.read.parquet(f"{small_dir}/geo_cidrs.parquet").toPandas().sort_values("ordinal")
    nets = []
    for r in cidrs.itertuples():
        try:
            nets.append((ipaddress.ip_network(r.cidr.strip(), strict=True), r))
        except ValueError:
            pass
    inds = spark.read.parquet(f"{small_dir}/threat_indicators.parquet").toPandas()
    inds["t"] = inds.indicator_type.map(lambda x: (x or "").strip().lower())
    for r in enriched.itertuples():
        if r.ip_is_public:
            a = ipaddress.ip_address(r.ip)
            a = ipaddress.ip_address(int(a)) if a.version == 6 else a
            hit = next((n for n, _ in ((n, x) for n, x in nets) if n.version == a.version and a in n), None)
            row = next(x for n, x in nets if n == hit) if hit is not None else None
            assert r.geo_country == (row.country if row is not None else "UNKNOWN")
        else:
            assert (r.geo_country, r.asn, r.as_org) == ("UNKNOWN", 0, "")
        tags = set()
        for i in inds.itertuples():
            tag = i.tag if i.tag is not None and i.tag.strip() else f"ioc_{i.t}"
            if (i.t == "ip" and i.indicator == r.ip) or (i.t == "user" and i.indicator == r.identity) or (
                    i.t == "service" and (i.indicator or "").strip().lower() == r.service.strip().lower()):
                tags.add(tag)
        assert list(r.threat_tags) == sorted(tags)
        assert json.loads(r.payload)["soc"]["threat_tags"] == sorted(tags)


def test_baseline_error_rate(enriched):
    grp = enriched.groupby(K + ["ws"]).agg(n=("severity_num", "size"),
                                           e=("severity_num", lambda s: (s >= 40).sum())).reset_index()
    for r in enriched.sample(min(300, len(enriched)), random_state=1).itertuples():
        g = grp[(grp.project == r.project) & (grp.cluster == r.cluster) & (grp.namespace == r.namespace)
                & (grp.service == r.service) & (grp.ws >= r.ws - H) & (grp.ws < r.ws)]
        exp = g.e.sum() / g.n.sum() if g.n.sum() else 0.0
        assert r.baseline_error_rate == pytest.approx(exp)


def test_features(spark, small_dir, enriched):
    e = enriched.copy()
    e["inv"] = (e.method == "k8s.inventory") | e.payload.map(lambda p: _get(p, "k8s", "inventory") is True)
    e["rc"] = e.payload.map(lambda p: (lambda v: v if isinstance(v, int) and not isinstance(v, bool) else None)(
        _get(p, "k8s", "restartCount")))
    e["esc"] = e.payload.map(lambda p: _get(p, "k8s", "pod_security", "privileged") is True
                             or _get(p, "k8s", "pod_security", "hostMount") is True)
    exp = {}
    for key, g in e.groupby(["ws"] + K):
        ni, m = g[~g.inv], g.method
        total = len(ni)
        ips = g[g.ip != ""].ip.value_counts()
        n = ips.sum()
        ids = g[g.identity != ""].identity.value_counts()
        rate = m.isin(["app/token", "app/login"]).sum() / total if total else 0.0
        if total >= 50 and (ids.max() if len(ids) else 0) / max(total, 1) >= 0.7:
            rate = min(1.0, rate + 0.25)
        rcs = g.rc.dropna()
        exp[key] = (total, (ni.severity_num >= 40).sum() / total if total else 0.0,
                    int((m.str.contains("iam.", regex=False) | m.str.startswith("google.iam")
                         | g.service.str.contains("iam.googleapis.com", regex=False)).sum()),
                    int(((m == "app/login") & g.status_code.isin([401, 403])).sum()),
                    int(g.iam_roles.map(lambda r: any(x in ("roles/owner", "roles/editor") for x in r)).sum()),
                    int(m.str.contains("CreateServiceAccount", regex=False).sum()), rate,
                    -sum((c / n) * math.log2(c / n) for c in ips) if n else 0.0,
                    rcs.mean() if len(rcs) else 0.0, int(g.esc.sum()))
    got = jobs.features(spark, small_dir).toPandas()
    assert len(got) == len(exp)
    for r in got.itertuples():
        x = exp[(r.window_start, r.project, r.cluster, r.namespace, r.service)]
        vals = (r.total_logs, r.error_rate, r.iam_change_count, r.failed_logins, r.privilege_escalations,
                r.new_service_accounts, r.api_abuse_rate, r.ip_entropy, r.pod_restart_rate, r.container_escape_signals)
        assert vals == pytest.approx(x, abs=1e-9)


def test_detectors(spark, small_dir, enriched):
    ni = enriched[enriched.method != "k8s.inventory"].copy()
    ni["fail"] = (ni.severity_num >= 40) | (ni.status_code >= 400)
    feats = jobs.features(spark, small_dir).toPandas()
    base = {}
    for key, g in feats.groupby(K):
        for r in g.itertuples():
            h = g[(g.window_start >= r.window_start - H) & (g.window_start < r.window_start)]
            base[tuple(key) + (r.window_start,)] = (h.total_logs * h.error_rate).mean() if len(h) else 0.0
    sig = enriched[enriched.error_signature != ""]
    seen = collections.defaultdict(list)
    for r in sig.itertuples():
        seen[(r.project, r.cluster, r.namespace, r.service, r.error_signature)].append(r.ws)
    new_sig, burst, pods = set(), set(), set()
    for (ws, *kk), g in ni.groupby(["ws"] + K):
        kk = tuple(kk)
        f = g[g.fail]
        for s, gg in f[f.error_signature != ""].groupby("error_signature"):
            if not any(ws - pd.Timedelta(days=7) <= w < ws for w in seen[kk + (s,)]):
                new_sig.add((ws, kk, s, len(gg)))
        cur = int(g.fail.sum())
        if cur >= 10 and cur / max(1, base[kk + (ws,)]) >= 3:
            burst.add((ws, kk, cur))
        counts = f[f.pod != ""].pod.value_counts()
        for p, c in counts.items():
            if c >= 5 and c / max(1, (counts.sum() - c) / max(1, len(counts) - 1)) >= 3:
                pods.add((ws, kk, p, int(c)))

    def key(r):
        return (r.window_start, (r.project, r.cluster, r.namespace, r.service))
    assert {key(r) + (r.error_signature, r.current_window_occurrence_count)
            for r in jobs.new_error_signature(spark, small_dir).collect()} == new_sig
    assert {key(r) + (r.error_count_current_window,) for r in jobs.error_burst(spark, small_dir).collect()} == burst
    assert {key(r) + (r.pod_name, r.error_count_pod) for r in jobs.pod_specific_anomaly(spark, small_dir).collect()} \
        == pods
