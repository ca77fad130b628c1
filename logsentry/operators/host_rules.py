"""Host security rules over node log lines: patterns, counts, distinct counts, sequences, travel.

Rule semantics: items of a list are alternatives (OR), clauses are conjunctive (AND),
message patterns are case-sensitive literal substrings, counting windows are tumbling and
aligned to the epoch, thresholds are inclusive, and repeated rows count each time.

Per-identity sequence rules (failures before a login, consecutive logins) need ordered
history only a bounded time back.  Rows are partitioned by (identity, time bucket) and the
rows of the previous bucket are carried into the next, so a busy identity is spread over
many tasks and every lookback still sees all the rows it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions.ipaddr import address_info
from logsentry.functions.json import strip
from logsentry.operators.enrich import place_addresses, stored_dim


@dataclass(frozen=True)
class PatternRule:
    rule_id: str
    name: str
    severity: str
    any_of: tuple = ()          # message substrings, any
    regex_any: tuple = ()       # message regular expressions, any
    program_any: tuple = ()     # program (service) substrings, any
    path_any: tuple = ()        # file path substrings, any
    severity_in: tuple = ()     # severity values, any
    operation_any: tuple = ()   # operation words in the message, any
    off_hours: tuple | None = None     # (start hour, end hour): fire outside [start, end)
    country_not_in: tuple = ()  # fire for placed logins outside these countries


# The stateless host rules: rule id, name, severity and their pattern clauses.
PATTERN_RULES = (
    PatternRule("os.root_login_detected", "Login as root", "critical",
                any_of=("root", "uid=0"), program_any=("sshd", "login", "su", "sudo")),
    PatternRule("os.privilege_escalation_attempt", "Attempt to gain higher rights", "critical",
                any_of=("setuid", "setgid", "/etc/passwd", "/etc/shadow", "chmod 4755", "SUID")),
    PatternRule("os.reverse_shell_attempt", "Shell opened towards another host", "critical",
                any_of=("/bin/bash -i", "nc -e /bin/sh", "/dev/tcp/", "bash -c", "python -c")),
    PatternRule("os.sensitive_file_access", "Access to password or key files", "high",
                any_of=("/etc/shadow", "/etc/passwd", "~/.ssh/id_rsa", "/root/.ssh/", "authorized_keys",
                        ".aws/credentials", ".kube/config")),
    PatternRule("os.file_permission_change", "System file rights or owner changed", "high",
                any_of=("chmod", "chown", "setfacl"), path_any=("/etc/", "/bin/", "/sbin/", "/usr/bin/")),
    PatternRule("os.suspicious_process_execution", "Scanner or downloaded script started", "high",
                any_of=("curl | bash", "wget | sh", "base64 -d", "nmap", "masscan", "metasploit"),
                regex_any=(r"/tmp/.*\.sh",)),
    PatternRule("os.crypto_miner_detected", "Coin miner at work", "critical",
                any_of=("xmrig", "minerd", "cpuminer", "stratum+tcp", "cryptonight", "monero")),
    PatternRule("os.container_escape_attempt", "Container reaches for its host", "critical",
                any_of=("/proc/self/exe", "docker.sock", "/var/run/docker.sock", "runc", "cgroups release_agent")),
    PatternRule("os.cron_job_modification", "Scheduled job changed", "high",
                any_of=("crontab", "/etc/cron"), severity_in=("INFO", "WARNING")),
    PatternRule("os.ssh_key_added", "New key for remote login", "high",
                any_of=("authorized_keys", "ssh-rsa", "ssh-ed25519"), operation_any=("write", "append", "modify")),
    PatternRule("os.systemd_service_created", "New system service", "medium",
                any_of=("systemctl", "systemd", ".service"), operation_any=("enable", "start", "create")),
    PatternRule("os.unusual_login_time", "Login outside office hours", "medium",
                any_of=("login", "session opened"), off_hours=(9, 18)),
    PatternRule("os.geolocation_anomaly", "Login from an unexpected country", "high",
                any_of=("login", "authentication"), country_not_in=("US", "IN", "GB")),
)

FAILED_LOGIN = ("Failed password", "authentication failure", "Invalid user")
ACCEPTED_LOGIN = ("Accepted password", "Accepted publickey")
INTERNAL_V4 = (("10.0.0.0", "10.255.255.255"), ("172.16.0.0", "172.31.255.255"), ("192.168.0.0", "192.168.255.255"))
EARTH_RADIUS_KM = 6371.0


def _contains_any(c: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(c.contains(w), F.lit(False))
    return cond


def _rule_condition(r: PatternRule) -> Column:
    msg = F.col("message")
    cond = _contains_any(msg, r.any_of)
    for rx in r.regex_any:
        cond = cond | F.coalesce(msg.rlike(rx), F.lit(False))
    if r.program_any:
        cond = cond & _contains_any(F.col("program"), r.program_any)
    if r.path_any:
        cond = cond & (_contains_any(F.col("file_path"), r.path_any) | _contains_any(msg, r.path_any))
    if r.severity_in:
        cond = cond & F.coalesce(F.col("severity").isin(*r.severity_in), F.lit(False))
    if r.operation_any:
        cond = cond & _contains_any(msg, r.operation_any)
    if r.off_hours is not None:
        h = F.hour("ts")
        cond = cond & ((h < r.off_hours[0]) | (h >= r.off_hours[1]))
    if r.country_not_in:
        cond = cond & F.col("_country").isNotNull() & ~F.col("_country").isin(*r.country_not_in)
    return cond


def _place(events: DataFrame, ranges: DataFrame, need_coords: bool) -> DataFrame:
    """Adds _country, _lat, _lon from the first range that contains src_ip.

    Only different addresses are parsed, not those of all events.
    """
    if need_coords:
        ranges = ranges.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    ips = events.select(F.col("src_ip").alias("ip")).filter(F.col("ip").isNotNull()).distinct()
    addrs = ips.select("ip", address_info(strip(F.col("ip"))).alias("a")).select(
        "ip", F.col("a.version").alias("version"), F.col("a.bits").alias("bits")).filter(F.col("version") > 0)
    placed = place_addresses(addrs, ranges).select(
        F.col("ip").alias("src_ip"), F.col("g.country").alias("_country"), F.col("g.latitude").alias("_lat"),
        F.col("g.longitude").alias("_lon"))
    return events.join(stored_dim(placed, "places"), "src_ip", "left")


def host_pattern_matches(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per (event, stateless rule) that matches."""
    df = _place(events, ranges, need_coords=False)
    structs = [F.when(_rule_condition(r), F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.name).alias("rule_name"),
                                                   F.lit(r.severity).alias("rule_severity"))) for r in PATTERN_RULES]
    m = df.select("*", F.explode(F.array_compact(F.array(*structs))).alias("_m"))
    return m.select("event_id", "ts", "host", "program", "identity", "src_ip", F.col("_country").alias("country"),
                    "_m.rule_id", "_m.rule_name", F.col("_m.rule_severity").alias("severity"), "message")


def _tumbling(ts: Column, minutes: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / (minutes * 60)) * (minutes * 60))


def host_count_matches(events: DataFrame) -> DataFrame:
    msg = F.col("message")
    brute = (_contains_any(msg, FAILED_LOGIN) & F.coalesce(F.col("severity").isin("ERROR", "WARNING"), F.lit(False)))
    sudo = (_contains_any(msg, ("sudo:", "COMMAND=")) & F.col("identity").isNotNull()
            & ~F.col("identity").isin("admin", "ansible", "jenkins"))
    download = _contains_any(msg, ("GET", "download", "transfer")) & F.coalesce(
        F.col("bytes_out") > 100 * 1048576, F.lit(False))
    specs = [("os.failed_ssh_brute_force", "critical", brute, "src_ip", 5, 5),
             ("os.sudo_abuse", "high", sudo, "identity", 10, 10),
             ("os.mass_file_download", "critical", download, "identity", 10, 10)]
    parts = []
    for rule_id, sev, cond, key, minutes, threshold in specs:
        d = events.filter(cond & F.col(key).isNotNull()).groupBy(
            _tumbling(F.col("ts"), minutes).alias("window_start"), F.col(key).alias("group_key")).agg(
            F.count(F.lit(1)).alias("match_count")).filter(F.col("match_count") >= threshold)
        parts.append(d.select(F.lit(rule_id).alias("rule_id"), F.lit(sev).alias("severity"), "window_start",
                              (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                              "group_key", "match_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_internal_v4(ip: Column) -> Column:
    from logsentry.functions.ipaddr import IPV4_STRICT, ipv4_to_long
    x = ipv4_to_long(ip)
    cond = F.lit(False)
    for lo, hi in INTERNAL_V4:
        a = sum(int(p) << (8 * (3 - i)) for i, p in enumerate(lo.split(".")))
        b = sum(int(p) << (8 * (3 - i)) for i, p in enumerate(hi.split(".")))
        cond = cond | x.between(a, b)
    return ip.rlike(IPV4_STRICT) & F.coalesce(cond, F.lit(False))


def host_distinct_matches(events: DataFrame) -> DataFrame:
    msg = F.col("message")
    base = events.filter(F.col("src_ip").isNotNull())
    specs = [
        ("os.port_scan_detected", "high", _contains_any(msg, ("Connection refused", "Connection reset",
                                                              "No route to host")), "dst_port", 5, 20),
        ("os.lateral_movement", "critical", _is_internal_v4(F.col("src_ip"))
         & _contains_any(msg, ("ssh", "psexec", "wmic", "rdp")), "dst_ip", 15, 5),
        ("os.password_spray_attack", "critical", _contains_any(msg, ("Failed password", "authentication failure")),
         "identity", 10, 10),
    ]
    parts = []
    for rule_id, sev, cond, col, minutes, threshold in specs:
        d = base.filter(cond & F.col(col).isNotNull()).groupBy(
            _tumbling(F.col("ts"), minutes).alias("window_start"), "src_ip").agg(
            F.countDistinct(col).alias("distinct_count")).filter(F.col("distinct_count") >= threshold)
        parts.append(d.select(F.lit(rule_id).alias("rule_id"), F.lit(sev).alias("severity"), "window_start",
                              (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                              "src_ip", F.col("distinct_count").cast("bigint").alias("distinct_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bucketed(df: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each row in its own bucket (native) and, carried, in the next bucket."""
    b = F.floor(F.unix_seconds("ts") / bucket_seconds)
    return df.select("*", F.explode(F.array(
        F.struct(b.alias("bucket"), F.lit(True).alias("native")),
        F.struct((b + 1).alias("bucket"), F.lit(False).alias("native")))).alias("_b")).select("*", "_b.*").drop("_b")


def login_after_failures(events: DataFrame, n: int = 3, gap_minutes: int = 10) -> DataFrame:
    msg = F.col("message")
    df = events.filter(F.col("identity").isNotNull()).select(
        "event_id", "ts", "identity", "src_ip", _contains_any(msg, ACCEPTED_LOGIN).alias("accepted"),
        _contains_any(msg, FAILED_LOGIN).alias("failure")).filter(F.col("accepted") | F.col("failure"))
    gap = gap_minutes * 60
    df = _bucketed(df, gap)
    frame = (Window.partitionBy("identity", "bucket").orderBy(F.unix_micros("ts"))
             .rangeBetween(-gap * 1_000_000, -1))
    df = df.select("*", F.sum(F.col("failure").cast("int")).over(frame).alias("failure_count"),
                   F.min(F.when(F.col("failure"), F.col("ts"))).over(frame).alias("first_failure_ts"))
    return df.filter(F.col("native") & F.col("accepted") & (F.coalesce(F.col("failure_count"), F.lit(0)) >= n)).select(
        "event_id", "ts", "identity", "src_ip", F.lit("os.successful_login_after_failures").alias("rule_id"),
        F.lit("high").alias("severity"), F.col("failure_count").cast("bigint"), "first_failure_ts")


def _haversine(lat1, lon1, lat2, lon2) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def impossible_travel(events: DataFrame, ranges: DataFrame, min_km: float = 1000.0, max_minutes: float = 60.0
                      ) -> DataFrame:
    logins = events.filter(_contains_any(F.col("message"), ("login", "session")) & F.col("identity").isNotNull()
                           & F.col("src_ip").isNotNull())
    placed = _place(logins, ranges, need_coords=True).filter(F.col("_lat").isNotNull())
    df = _bucketed(placed.select("event_id", "ts", "identity", "_country", "_lat", "_lon"), 3600)
    w = Window.partitionBy("identity", "bucket").orderBy("ts", "event_id")
    prev = {c: F.lag(c).over(w) for c in ("event_id", "ts", "_country", "_lat", "_lon")}
    df = df.select("*", *[v.alias(f"prev{k}") for k, v in prev.items()])
    df = df.filter(F.col("native") & F.col("prevevent_id").isNotNull())
    dist = _haversine(F.col("prev_lat"), F.col("prev_lon"), F.col("_lat"), F.col("_lon"))
    minutes = (F.unix_micros("ts") - F.unix_micros("prevts")) / 60_000_000.0
    out = df.select("identity", F.col("prevevent_id").alias("prev_event_id"), "event_id",
                    F.col("prevts").alias("prev_ts"), "ts", F.col("prev_country").alias("prev_country"),
                    F.col("_country").alias("country"), dist.alias("distance_km"), minutes.alias("minutes_apart"))
    return out.filter((F.col("distance_km") > min_km) & (F.col("minutes_apart") < max_minutes)).select(
        "*", F.lit("os.impossible_travel").alias("rule_id"), F.lit("critical").alias("severity"))


def host_rule_matches(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every host rule match in one table: (rule_id, severity, ts, subject, detail JSON)."""
    p = host_pattern_matches(events, ranges).select(
        "rule_id", "severity", "ts", F.coalesce("identity", "src_ip", "host").alias("subject"),
        F.to_json(F.struct("event_id", "host", "program", "src_ip", "country")).alias("detail"))
    c = host_count_matches(events).select(
        "rule_id", "severity", F.col("window_start").alias("ts"), F.col("group_key").alias("subject"),
        F.to_json(F.struct("window_start", "window_end", "match_count")).alias("detail"))
    d = host_distinct_matches(events).select(
        "rule_id", "severity", F.col("window_start").alias("ts"), F.col("src_ip").alias("subject"),
        F.to_json(F.struct("window_start", "window_end", "distinct_count")).alias("detail"))
    s = login_after_failures(events).select(
        "rule_id", "severity", "ts", F.col("identity").alias("subject"),
        F.to_json(F.struct("event_id", "src_ip", "failure_count", "first_failure_ts")).alias("detail"))
    t = impossible_travel(events, ranges).select(
        "rule_id", "severity", "ts", F.col("identity").alias("subject"),
        F.to_json(F.struct("prev_event_id", "event_id", "prev_country", "country", "distance_km",
                           "minutes_apart")).alias("detail"))
    return p.unionByName(c).unionByName(d).unionByName(s).unionByName(t)
