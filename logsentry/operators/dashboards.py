"""Dashboard queries over enriched logs, stored anomalies, signals and rule matches.

Every query takes an optional time range and exact service/namespace filters (pushed to the
scan), aggregates with partial aggregation, and finishes with a top-k (``orderBy().limit()``
becomes TakeOrderedAndProject, so only k rows per partition reach the final sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions.text import has_any
from logsentry.schemas import K
from logsentry.sources.tables import resolve_range, scan_range

INVENTORY_METHOD = "k8s.inventory"
SEVERE = ("ERROR", "CRITICAL")
LOOPBACK = ("", "127.0.0.1", "0.0.0.0", "::1")
RISK_ORDER = ("critical", "high", "medium", "low")
# Countries whose traffic lowers the network score.
WATCHED_COUNTRIES = ("RU", "CN", "KP")
DAY_LABELS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Last tie-breakers of anomaly orderings, so equal keys still give one order.
ANOMALY_TIES = ("model", "reason", "llm_summary", "confidence")


def _non_inv(df: DataFrame) -> DataFrame:
    return df.filter(F.col("method") != INVENTORY_METHOD)


def _rank(order: list[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def _topk(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First k rows by ``order`` with a 1-based rank (global sort only over the k survivors)."""
    return df.orderBy(*order).limit(k).withColumn(rank_name, _rank(order))


def _five_min(c: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 300) * 300)


def panel_counts(enriched: DataFrame) -> DataFrame:
    """The log rows of each five minutes, counted by service, namespace and address for all panels that only count.

    These panels take either this table, stored once, or the log rows.  From the table, their time
    range must start and end at full five minutes.  ``events`` and the counts below it leave out
    inventory rows.
    """
    method, message, severity, status = (F.col(c) for c in ("method", "message", "severity", "status_code"))
    event, severe = method != INVENTORY_METHOD, severity.isin(*SEVERE)
    login, iam_method = has_any(message, ["login", "auth"]), has_any(method, ["iam"])
    threat = severity.isin("ERROR", "CRITICAL", "WARNING") | (status >= 400)
    counts = {
        "attacks": severe | (status >= 400), "threats": threat, "severe_threats": severe,
        "accepted": (status > 0) & (status < 400), "answered": (status >= 200) & (status <= 299), "blocked": status >= 400,
        "events": event, "severe": event & severe, "errors": event & (severity == "ERROR"),
        "warnings": event & (severity == "WARNING"), "info": event & (severity == "INFO"), "logins": event & login,
        "iam_mentions": event & (has_any(message, ["iam"]) | iam_method),
        "iam_calls": event & (iam_method | has_any(F.col("service"), ["iam"]))}
    # Log rows may lack columns that the panel at hand doesn't ask for.
    by = [c for c in ("service", "namespace", "ip", "geo_country") if c in enriched.columns]
    return enriched.groupBy(_five_min(F.col("timestamp")).alias("timestamp"), *by).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        F.max(F.when(threat & (F.col("severity_num") > 0), F.col("severity_num"))).alias("worst_threat"))


def _counts(logs: DataFrame, **rng) -> DataFrame:
    """The panel counts in a range, from the stored table or from log rows."""
    rows = scan_range(logs, **rng)
    return rows if "threats" in rows.columns else panel_counts(rows)


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0))


def security_timeline(logs: DataFrame, **rng) -> DataFrame:
    return _counts(logs, **rng).filter("events > 0").groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum("severe").alias("critical_events"), F.sum("warnings").alias("warnings"), F.sum("logins").alias("failed_logins"),
        F.sum("iam_mentions").alias("iam_changes")).orderBy("hour")


def threat_distribution(anomalies: DataFrame, **rng) -> DataFrame:
    df = scan_range(anomalies, time_col="created_at", **rng)
    counts = df.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
    levels = anomalies.sparkSession.createDataFrame([(r, i) for i, r in enumerate(RISK_ORDER)], "risk_level string, o int")
    return (levels.join(counts, "risk_level", "left").select("risk_level", F.coalesce("count", F.lit(0)).cast("bigint")
                                                             .alias("count"), "o").orderBy("o").drop("o"))


def top_attack_sources(logs: DataFrame, k: int = 20, **rng) -> DataFrame:
    df = _counts(logs, **rng).filter(~F.col("ip").isin(*LOOPBACK) & (F.col("threats") > 0))
    g = df.groupBy("ip", "geo_country").agg(
        F.countDistinct("service").alias("services_targeted"), F.sum("severe_threats").alias("attack_count"),
        F.coalesce(F.max("worst_threat"), F.lit(0)).cast("int").alias("max_severity")).filter(F.col("attack_count") >= 3)
    order = [F.col("attack_count").desc(), F.col("max_severity").desc(), F.col("ip").asc(), F.col("geo_country").asc()]
    top = _topk(g, order, k)
    label = F.when(F.col("attack_count") > 50, "critical").when(F.col("attack_count") > 20, "high").otherwise("medium")
    return top.select("rank", F.col("ip").alias("source_ip"),
                      F.when(F.col("geo_country") == "UNKNOWN", "Unknown").otherwise(F.col("geo_country")).alias("country"),
                      "services_targeted", "attack_count", "max_severity", label.alias("label")).orderBy("rank")


def _risk_rank(c: Column) -> Column:
    return F.when(c == "critical", 0).when(c == "high", 1).when(c == "medium", 2).otherwise(3)


def ranked_anomalies(anomalies: DataFrame, k: int = 50, **rng) -> DataFrame:
    df = scan_range(anomalies, time_col="created_at", **rng)
    order = [_risk_rank(F.col("risk_level")), F.col("created_at").desc(), *[F.col(c) for c in K],
             F.col("score").desc(), *[F.col(c) for c in ANOMALY_TIES]]
    return _topk(df, order, k).select("rank", "created_at", "risk_level", "reason", "service", "namespace",
                                      "llm_summary", "confidence", "model").orderBy("rank")


def attribute_anomalies(ranked: DataFrame, enriched: DataFrame, radius_seconds: int = 300) -> DataFrame:
    """User and address from the nearest log with an identity, same service and namespace, within the radius.

    An interval join on (service, namespace) plus five-minute buckets: each anomaly probes the
    buckets its radius touches, so the join stays an equi-join however many logs there are.
    """
    logs = (enriched.filter(F.col("identity") != "")
            .select("service", "namespace", "timestamp", "identity", "ip", "geo_country",
                    F.floor(F.unix_seconds("timestamp") / radius_seconds).alias("bucket")))
    a = ranked.select("rank", "created_at", "service", "namespace", "confidence")
    probes = a.withColumn("bucket", F.explode(F.sequence(
        F.floor((F.unix_seconds("created_at") - radius_seconds) / radius_seconds),
        F.floor((F.unix_seconds("created_at") + radius_seconds) / radius_seconds))))
    j = probes.join(logs, ["service", "namespace", "bucket"]).filter(
        F.abs(F.unix_micros("timestamp") - F.unix_micros("created_at")) <= radius_seconds * 1_000_000)
    best = j.groupBy("rank").agg(F.min_by(F.struct("identity", "ip", "geo_country"), F.struct(
        F.abs(F.unix_micros("timestamp") - F.unix_micros("created_at")).alias("d"), F.col("timestamp"),
        F.col("identity"), F.col("ip"))).alias("b"))
    out = a.join(best, "rank", "left")
    return out.select(
        "rank", "created_at", "service", "namespace",
        F.coalesce(F.col("b.identity"), F.concat(F.lit("service-account@"), F.col("service"))).alias("user"),
        F.coalesce(F.when(F.col("b.ip") != "", F.col("b.ip")), F.lit("internal")).alias("source_ip"),
        F.coalesce(F.col("b.geo_country"), F.lit("")).alias("country"),
        F.round(F.col("confidence") * 100).cast("int").alias("confidence_pct")).orderBy("rank")


def device_kind(method: Column, service: Column, unknown_for_blank: bool = False) -> Column:
    other = F.when(service == "", F.lit("unknown")).otherwise(service) if unknown_for_blank else service
    return (F.when(F.lower(method).contains("istio"), "istio-gateway")
            .when(service.contains("gateway"), "api-gateway")
            .when(service.contains("proxy"), "proxy").otherwise(other))


def network_flows(enriched: DataFrame, k: int = 100, min_flows: int = 5, **rng) -> DataFrame:
    df = _non_inv(scan_range(enriched, **rng)).filter(~F.col("ip").isin("", "127.0.0.1", "0.0.0.0"))
    telemetry = (F.when(F.col("severity").isin(*SEVERE), "security-logs")
                 .when(F.lower(F.col("message")).contains("audit"), "audit-logs").otherwise("access-logs"))
    g = (df.groupBy(F.col("ip").alias("source_ip"), F.col("geo_country").alias("country"),
                    device_kind(F.col("method"), F.col("service")).alias("device_type"),
                    telemetry.alias("telemetry_type"))
         .agg(F.count(F.lit(1)).alias("flow_count")).filter(F.col("flow_count") >= min_flows))
    order = [F.col("flow_count").desc(), "source_ip", "country", "device_type", "telemetry_type"]
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    return _topk(g, order, k).select("rank", "source_ip", "country", "device_type", "telemetry_type",
                                     "flow_count").orderBy("rank")


def flow_graph(flows: DataFrame) -> DataFrame:
    """Three-layer node ids by first appearance, two unmerged links per flow."""
    nodes = flows.select("rank", F.explode(F.array(
        F.struct(F.lit(0).alias("pos"), F.lit("source").alias("layer"), F.col("source_ip").alias("name")),
        F.struct(F.lit(1).alias("pos"), F.lit("device").alias("layer"), F.col("device_type").alias("name")),
        F.struct(F.lit(2).alias("pos"), F.lit("telemetry").alias("layer"), F.col("telemetry_type").alias("name")),
    )).alias("n")).select("rank", "n.*")
    first = nodes.groupBy("layer", "name").agg(F.min(F.struct("rank", "pos")).alias("f"))
    ids = first.withColumn("node_id", (F.row_number().over(Window.orderBy("f.rank", "f.pos")) - 1).cast("int"))
    src = ids.filter(F.col("layer") == "source").select(F.col("name").alias("source_ip"), F.col("node_id").alias("s_id"))
    dev = ids.filter(F.col("layer") == "device").select(F.col("name").alias("device_type"), F.col("node_id").alias("d_id"))
    tel = ids.filter(F.col("layer") == "telemetry").select(F.col("name").alias("telemetry_type"),
                                                           F.col("node_id").alias("t_id"))
    f = flows.join(src, "source_ip").join(dev, "device_type").join(tel, "telemetry_type")
    links = f.select("rank", F.explode(F.array(
        F.struct(F.lit(0).alias("k"), F.col("s_id").alias("source_id"), F.col("d_id").alias("target_id"),
                 F.col("source_ip").alias("source_name"), F.col("device_type").alias("target_name"),
                 F.col("flow_count").alias("value")),
        F.struct(F.lit(1).alias("k"), F.col("d_id").alias("source_id"), F.col("t_id").alias("target_id"),
                 F.col("device_type").alias("source_name"), F.col("telemetry_type").alias("target_name"),
                 F.col("flow_count").alias("value")))).alias("l")).select("rank", "l.*")
    return links.select((F.row_number().over(Window.orderBy("rank", "k")) - 1).cast("int").alias("link_no"),
                        "source_id", "target_id", "source_name", "target_name", "value").orderBy("link_no")


def security_posture(enriched: DataFrame, anomalies: DataFrame, as_of=None, start=None, end=None,
                     service=None, namespace=None) -> DataFrame:
    logs = scan_range(enriched, start=start, end=end, service=service, namespace=namespace)
    counts = logs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(has_any(F.col("message"), ["failed", "unauthorized"])).alias("auth"),
        F.count_if(has_any(F.col("message"), ["escalat", "sudo"])).alias("access"),
        F.count_if(F.col("geo_country").isin(*WATCHED_COUNTRIES)).alias("net"),
    )
    since, _ = resolve_range(start)
    started = F.lit(True) if since is None else (F.col("created_at") >= F.lit(since).cast("timestamp"))
    a = anomalies.select("created_at", "risk_level")
    if as_of is None:
        latest = a.agg(F.max("created_at").alias("as_of"))
    else:
        latest = a.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    one = F.lit(1).alias("_one")
    aj = a.select("*", one).join(latest.select("*", one), "_one")
    acounts = aj.agg(
        F.count_if(started & F.col("risk_level").isin("critical", "high")).alias("hi"),
        F.count_if((F.col("risk_level") == "critical") & (F.col("created_at") >= F.col("as_of") - F.expr("INTERVAL 1 HOUR"))
                   & (F.col("created_at") <= F.col("as_of"))).alias("crit"))
    df = counts.select("*", one).join(acounts.select("*", one), "_one")
    auth = (100 - F.least(F.lit(100), 2 * F.col("auth"))).cast("int")
    access = (100 - F.least(F.lit(100), 5 * F.col("access"))).cast("int")
    net = (100 - F.least(F.lit(100), 10 * F.col("net"))).cast("int")
    comp = F.when(F.col("n") < 1000, 30).when(F.col("n") < 10000, 70).otherwise(90).cast("int")
    threat = F.greatest(F.lit(50), 100 - 3 * F.col("hi")).cast("int")
    inc = F.greatest(F.lit(10), 100 - 20 * F.col("crit")).cast("int")
    df = df.select(auth.alias("authentication"), access.alias("access_control"), threat.alias("threat_detection"),
                   net.alias("network_security"), comp.alias("compliance"), inc.alias("incident_response"))
    overall = F.floor((F.col("authentication") + F.col("access_control") + F.col("threat_detection")
                       + F.col("network_security") + F.col("compliance") + F.col("incident_response")) / 6).cast("int")
    status = (F.when(overall >= 90, "excellent").when(overall >= 70, "good").when(overall >= 50, "moderate")
              .otherwise("poor"))
    return df.select("*", overall.alias("overall"), status.alias("status"))


def recent_iam_changes(enriched: DataFrame, k: int = 20, **rng) -> DataFrame:
    df = scan_range(enriched, **rng).filter(
        has_any(F.col("method"), ["iam"]) | has_any(F.col("service"), ["iam"])
        | has_any(F.col("message"), ["iam", "role", "policy"]))
    order = [F.col("timestamp").desc(), F.col("service"), F.col("identity"), F.col("method"), F.col("resource")]
    return _topk(df, order, k).select("rank", "timestamp", F.col("identity").alias("changed_by"),
                                      F.col("method").alias("action"), "resource", "service").orderBy("rank")


def traffic_stats(logs: DataFrame, **rng) -> DataFrame:
    return _counts(logs, **rng).agg(_total("accepted").alias("inbound"), _total("answered").alias("outbound"),
                                    _total("blocked").alias("blocked"))


def attack_heatmap(logs: DataFrame, **rng) -> DataFrame:
    cells = _counts(logs, **rng).groupBy((F.weekday("timestamp") + 1).alias("iso_weekday"), F.hour("timestamp").alias("hour")).agg(
        F.sum("attacks").alias("attack_count"))
    spark = logs.sparkSession
    grid = spark.createDataFrame([(d + 1, DAY_LABELS[d], h) for d in range(7) for h in range(24)],
                                 "iso_weekday int, day_label string, hour int")
    g = grid.join(cells, ["iso_weekday", "hour"], "left").withColumn(
        "attack_count", F.coalesce("attack_count", F.lit(0)).cast("bigint"))
    mx = g.agg(F.max("attack_count").alias("max_value"))
    one = F.lit(1).alias("_one")
    return (g.select("*", one).join(mx.select("*", one), "_one")
            .select("iso_weekday", "day_label", "hour", "attack_count", "max_value").orderBy("iso_weekday", "hour"))


def kpi_stats(logs: DataFrame, approximate: bool = False, **rng) -> DataFrame:
    """Headline counts; ``approximate`` estimates the distinct addresses by a theta sketch.

    The sketch counts exactly up to 2 to the 15th addresses.  Its standard error beyond is 0.6%.
    """
    counts = _counts(logs, **rng)
    # A sketch leaves out empty texts, but the empty address counts.
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col("ip")), 15))
    k = counts.filter("events > 0").agg(
        _total("events").alias("total_events"), _total("severe").alias("critical_threats"), _total("logins").alias("login_mentions"),
        _total("iam_calls").alias("iam_changes"), (sketch if approximate else F.countDistinct("ip")).alias("unique_sources"))
    sources = top_attack_sources(counts).agg(F.count(F.lit(1)).cast("int").alias("attack_sources"))
    one = F.lit(1).alias("_one")
    pct = F.round(F.lit(100.0) * F.col("critical_threats") / F.greatest(F.col("total_events"), F.lit(1)), 1)
    return (k.select("*", one).join(sources.select("*", one), "_one")
            .select(F.col("total_events").cast("bigint"), F.col("critical_threats").cast("bigint"),
                    F.col("login_mentions").cast("bigint"), F.col("iam_changes").cast("bigint"),
                    F.col("unique_sources").cast("bigint"), pct.cast("double").alias("severe_pct"), "attack_sources"))


def typed_recent_logs(enriched: DataFrame, k: int = 500, **rng) -> DataFrame:
    df = _non_inv(scan_range(enriched, **rng)).filter(F.col("ip") != "")
    order = [F.col("timestamp").desc(), F.col("service"), F.col("pod"), F.col("ip"), F.col("message")]
    top = _topk(df, order, k)
    m, g = F.lower(F.col("method")), F.lower(F.col("message"))
    failed = (F.col("severity").isin("ERROR", "CRITICAL", "WARNING") | (F.col("status_code") >= 400)
              | g.contains("fail") | g.contains("wrong") | g.contains("invalid"))
    typ = (F.when(m.contains("iam") | g.contains("iam"), "iam_change")
           .when(m.contains("login") | g.contains("login") | g.contains("auth"),
                 F.when(failed, "login_failure").otherwise("login_success"))
           .otherwise("network_event"))
    return top.select("rank", "timestamp", typ.alias("type"), F.col("ip").alias("source_ip"),
                      F.col("identity").alias("user"), "method", "service", "namespace",
                      F.lower("severity").alias("severity"), F.col("geo_country").alias("country"),
                      F.left(F.col("message"), F.lit(200)).alias("message")).orderBy("rank")


# Word lists of the live feed's classification.
FEED_FAILURE_WORDS = ("failed", "wrong", "denied", "unauthorized", "invalid")
FEED_LOGIN_WORDS = ("login", "auth", "password", "pin", "signin")
FEED_AUTH_WORDS = ("login", "auth", "authenticated")
FEED_SUCCESS_WORDS = ("login", "signin", "auth")
FEED_IAM_WORDS = ("iam", "policy", "role", "permission")
FEED_SCAN_WORDS = ("scan", "probe", "discovery", "port")


def _has(c: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def log_feed(enriched: DataFrame, limit: int = 500, start=None, end=None, service=None, namespace=None,
             as_of=None) -> DataFrame:
    df = _non_inv(scan_range(enriched, start=start, end=end, service=service, namespace=namespace, as_of=as_of,
                             inclusive_end=True))
    order = [F.col("timestamp").desc(), F.col("service"), F.col("pod"), F.col("ip"), F.col("message")]
    top = df.orderBy(*order).limit(limit)
    g, m = F.lower(F.col("message")), F.lower(F.col("method"))
    status = F.col("status_code")
    typ = (F.when(_has(g, FEED_FAILURE_WORDS),
                  F.when(_has(g, FEED_LOGIN_WORDS), "login_failure").otherwise("network_event"))
           .when(_has(g, FEED_AUTH_WORDS) | ((status >= 200) & (status < 300)),
                 F.when(_has(g, FEED_SUCCESS_WORDS), "login_success").otherwise("network_event"))
           .when(_has(F.concat(m, g), FEED_IAM_WORDS), "iam_change")
           .when(_has(g, FEED_SCAN_WORDS), "network_scan")
           .otherwise("network_event"))
    action = (F.when(g.contains("attach"), "policy_attached").when(g.contains("escalat"), "role_escalated")
              .when(g.contains("create"), "resource_created").when(g.contains("delete"), "resource_deleted")
              .otherwise("permission_changed"))
    ident = F.md5(F.concat_ws("|", "service", "namespace", "pod", "ip", "request_id", "message"))
    out = top.select(
        F.concat(F.unix_seconds("timestamp").cast("string"), F.lit("-"), ident).alias("id"), "timestamp",
        typ.alias("type"), F.col("ip").alias("source_ip"), F.col("identity").alias("user"),
        F.when(typ == "iam_change", action).alias("action"),
        (g.contains("vpn") | F.lower(F.col("identity")).contains("remote")).alias("vpn"),
        *[c for c in order])
    return out.orderBy(*order).select("id", "timestamp", "type", "source_ip", "user", "action", "vpn")


def top_ip_flow_graph(enriched: DataFrame, top_ips: int = 20, newest: int = 5000, threshold: int = 1,
                      **rng) -> DataFrame:
    df = _non_inv(scan_range(enriched, **rng)).filter(F.col("ip") != "")
    recent = df.orderBy(F.col("timestamp").desc(), F.col("ip"), F.col("service"), F.col("method")).limit(newest)
    busiest = (recent.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("ip")).limit(top_ips).select("ip"))
    kept = recent.join(busiest, "ip", "left_semi")
    device = device_kind(F.col("method"), F.col("service"), unknown_for_blank=True)
    telemetry = (F.when(F.col("severity_num") > threshold, "security-logs")
                 .when(F.col("status_code") >= 400, "error-logs").otherwise("access-logs"))
    e = kept.select(F.col("ip"), device.alias("device"), telemetry.alias("telemetry"))
    l1 = e.groupBy(F.lit("source").alias("source_layer"), F.col("ip").alias("source_name"),
                   F.lit("device").alias("target_layer"), F.col("device").alias("target_name")).agg(
        F.count(F.lit(1)).alias("value"))
    l2 = e.groupBy(F.lit("device").alias("source_layer"), F.col("device").alias("source_name"),
                   F.lit("telemetry").alias("target_layer"), F.col("telemetry").alias("target_name")).agg(
        F.count(F.lit(1)).alias("value"))
    return l1.unionByName(l2).orderBy("source_layer", "source_name", "target_layer", "target_name")


def rule_match_feed(matches: DataFrame, prefix: str = "iam.", limit: int = 200, start=None, end=None) -> DataFrame:
    df = scan_range(matches, start=start, end=end, time_col="window").filter(F.col("rule_id").startswith(prefix))
    order = [F.col("created_at").desc(), F.col("rule_id"), *[F.col(c) for c in K], F.col("identity")]
    top = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    top = top.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    ip = F.get_json_object(F.col("evidence"), "$.ip") if prefix == "net." else F.lit("")
    return top.select((F.col("_n") + 1 - F.col("_r")).cast("int").alias("position"), "created_at", "window", *K,
                      "identity", "rule_id", "severity", "description", F.coalesce(ip, F.lit("")).alias("ip")
                      ).orderBy("position")


def anomaly_feed(anomalies: DataFrame, limit: int = 200, start=None, end=None) -> DataFrame:
    df = scan_range(anomalies, start=start, end=end, time_col="window")
    order = [F.col("created_at").desc(), *[F.col(c) for c in K], F.col("score").desc(), *[F.col(c) for c in ANOMALY_TIES]]
    top = df.orderBy(*order).limit(limit)
    top = (top.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
           .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy())))
    summary = F.when(F.col("llm_summary") != "", F.col("llm_summary")).otherwise(F.col("reason"))
    return top.select((F.col("_n") + 1 - F.col("_r")).cast("int").alias("position"), "created_at", "window", *K,
                      "risk_level", "score", "confidence", "model", F.left(summary, F.lit(1200)).alias("summary"),
                      (F.col("llm_summary") != "").alias("llm_present")).orderBy("position")


def signal_feed(signals: DataFrame, limit: int = 200, start=None, end=None) -> DataFrame:
    df = scan_range(signals, start=start, end=end, time_col="window_start")
    order = [F.col("created_at").desc(), F.col("window_start"), *[F.col(c) for c in K], F.col("signal_type"),
             F.col("subject")]
    top = df.orderBy(*order).limit(limit)
    top = (top.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
           .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy())))
    return top.select((F.col("_n") + 1 - F.col("_r")).cast("int").alias("position"), "created_at", "window_start",
                      "window_end", *K, "signal_type", "severity", "pod",
                      F.left(F.col("data"), F.lit(1200)).alias("data_text")).orderBy("position")


def stage_counts(raw: DataFrame, anomalies: DataFrame, matches: DataFrame, signals: DataFrame,
                 start=None, end=None, variant: str = "default", enriched: DataFrame | None = None) -> DataFrame:
    def count(df, col, name):
        return scan_range(df, start=start, end=end, time_col=col).agg(F.count(F.lit(1)).alias(name))

    if variant == "panel" and enriched is not None:
        logs = count(_non_inv(enriched), "timestamp", "raw_logs")
        an, rm = count(anomalies, "created_at", "anomalies"), count(matches, "created_at", "rule_matches")
    else:
        logs = count(raw, "timestamp", "raw_logs")
        an, rm = count(anomalies, "window", "anomalies"), count(matches, "window", "rule_matches")
    sg = count(signals, "window_start", "anomaly_signals")
    one = F.lit(1).alias("_one")
    out = logs.select("*", one)
    for p in (an, rm, sg):
        out = out.join(p.select("*", one), "_one")
    since, until = resolve_range(start, end)
    return out.select(F.lit(since).cast("timestamp").alias("window_start"), F.lit(until).cast("timestamp").alias("window_end"),
                      "raw_logs", "anomalies", "rule_matches", "anomaly_signals")


def log_volume_5m(logs: DataFrame, start=None, end=None) -> DataFrame:
    return _counts(logs, start=start, end=end).filter("events > 0").groupBy(F.col("timestamp").alias("time")).agg(
        F.sum("events").alias("total_logs"), *[F.sum(c).alias(c) for c in ("errors", "warnings", "info")]).orderBy("time")


def detections_timeline(anomalies: DataFrame, signals: DataFrame, start=None, end=None) -> DataFrame:
    a = scan_range(anomalies, start=start, end=end, time_col="created_at")
    r = F.col("risk_level")
    ac = a.groupBy(_five_min(F.col("created_at")).alias("time")).agg(
        *[F.count_if(r == lv).alias(lv) for lv in RISK_ORDER])
    s = scan_range(signals, start=start, end=end, time_col="window_start")
    sc = s.groupBy(_five_min(F.col("window_start")).alias("time")).agg(F.count(F.lit(1)).alias("signals"))
    df = ac.join(sc, "time", "full")
    return df.select("time", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (*RISK_ORDER, "signals")]
                     ).orderBy("time")


def live_logs(enriched: DataFrame, k: int = 100, start=None, end=None) -> DataFrame:
    df = _non_inv(scan_range(enriched, start=start, end=end, inclusive_end=True))
    order = [F.col("timestamp").desc(), F.col("service"), F.col("pod"), F.col("ip"), F.col("message")]
    return _topk(df, order, k).select(
        "rank", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("time_text"), "severity", "service",
        "namespace", F.col("ip").alias("source_ip"), "identity", "method", "status_code",
        F.left(F.col("message"), F.lit(120)).alias("message")).orderBy("rank")


def top_services(logs: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    df = _counts(logs, start=start, end=end).filter((F.col("events") > 0) & (F.col("service") != ""))
    g = df.groupBy("service", "namespace").agg(F.sum("events").alias("total_logs"), F.sum("errors").alias("errors"))
    g = g.withColumn("error_pct", F.round(F.lit(100.0) * F.col("errors") / F.col("total_logs"), 2).cast("double"))
    order = [F.col("total_logs").desc(), F.col("service"), F.col("namespace")]
    return _topk(g, order, k).select("rank", "service", "namespace", "total_logs", "errors", "error_pct").orderBy("rank")


def latest_anomalies(anomalies: DataFrame, k: int = 500, start=None, end=None) -> DataFrame:
    df = scan_range(anomalies, start=start, end=end, time_col="created_at", inclusive_end=True)
    order = [F.col("created_at").desc(), *[F.col(c) for c in K], F.col("score").desc(), *[F.col(c) for c in ANOMALY_TIES]]
    desc = F.when(F.col("reason") != "", F.col("reason")).otherwise(F.col("llm_summary"))
    return _topk(df, order, k).select("rank", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("time_text"),
                                      "risk_level", "service", "model", F.left(desc, F.lit(80)).alias("description")
                                      ).orderBy("rank")
