"""Enrichment: address class, geography, owner, threat tags, IAM roles and baseline error rate.

Per-address work runs once per distinct address and per-service work once per distinct
service; the results are joined back to the rows.  Those dimension tables are stored first, so
that Spark knows their size: it broadcasts small ones, and joins large ones by a shuffle in which
the rows of a very frequent key, such as the empty address, are split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions import json as J
from logsentry.functions.ipaddr import address_info
from logsentry.functions.json import strip
from logsentry.functions.severity import FAILURE_RANK
from logsentry.schemas import ENRICHED_COLUMNS, K, NORMALIZED_COLUMNS
from logsentry.session import scratch_path
from logsentry.sources.lookups import Lookups

UNKNOWN = "UNKNOWN"


def window_start(ts: Column) -> Column:
    """Start of the UTC five-minute window holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(300_000_000)) * 300)


def stored_dim(dim: DataFrame, name: str) -> DataFrame:
    """``dim`` written to the shared scratch folder and read back.

    Spark splits a frequent key in a join only if both sides come straight from a shuffle, not
    from aggregates and joins that end in the same tasks.
    """
    path = scratch_path(dim.sparkSession, f"dim-{name}")
    dim.write.parquet(path)
    return dim.sparkSession.read.schema(dim.schema).parquet(path)


def address_dim(normalized: DataFrame) -> DataFrame:
    """(ip, public, version, bits) for each distinct address."""
    # Addresses are short but costly to classify, so they are dealt out evenly however small they are.
    tasks = int(normalized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ips = normalized.select("ip").distinct().repartition(tasks)
    return ips.select("ip", address_info(F.col("ip")).alias("a")).select(
        "ip", F.col("a.public").alias("public"), F.col("a.version").alias("version"), F.col("a.bits").alias("bits"))


def place_addresses(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """First containing range by file order for each (ip, version, bits).

    Containment is turned into an equi-join: each address is paired with every prefix length
    used by ranges of its family, and ``left(bits, prefix_len)`` is matched to the range bits.
    """
    lengths = ranges.select(F.col("ip_version").alias("version"), "prefix_len").distinct()
    keyed = (addresses.join(lengths, "version")
             .select("ip", "version", "prefix_len", F.left(F.col("bits"), F.col("prefix_len")).alias("net")))
    hits = keyed.join(ranges.withColumnRenamed("ip_version", "version").withColumnRenamed("bits", "net"),
                      ["version", "prefix_len", "net"])
    return hits.groupBy("ip").agg(F.min_by(F.struct("ordinal", "country", "region", "city", "asn", "as_org",
                                                    "latitude", "longitude"), F.col("ordinal")).alias("g"))


def geo_dim(normalized: DataFrame, lookups: Lookups) -> DataFrame:
    """(ip, ip_is_public, geo fields) per distinct address."""
    addrs = stored_dim(address_dim(normalized), "addresses")
    public = addrs.filter(F.col("public"))
    placed = place_addresses(public, lookups.ranges)
    d = addrs.join(placed, "ip", "left")
    pub = F.col("public")
    return d.select(
        "ip",
        F.when(pub, 1).otherwise(0).cast("int").alias("ip_is_public"),
        F.when(pub, F.col("g.country")).alias("geo_country"),
        F.when(pub, F.col("g.region")).alias("geo_region"),
        F.when(pub, F.col("g.city")).alias("geo_city"),
        F.when(pub, F.col("g.asn")).alias("asn"),
        F.when(pub, F.col("g.as_org")).alias("as_org"),
    ).fillna({"geo_country": UNKNOWN, "geo_region": UNKNOWN, "geo_city": UNKNOWN, "asn": 0, "as_org": ""})


def _tags(indicators: DataFrame, kind: str, key_col: str, key_expr=None) -> DataFrame:
    ind = indicators.filter(F.col("indicator_type") == kind)
    key = ind["indicator"] if key_expr is None else key_expr(ind["indicator"])
    tag = F.when(F.col("tag").isNull() | (strip(F.col("tag")) == ""), F.lit(f"ioc_{kind}")).otherwise(F.col("tag"))
    return ind.select(key.alias(key_col), tag.alias("tag")).groupBy(key_col).agg(
        F.collect_set("tag").alias(f"tags_{kind}"))


def _service_key(c: Column) -> Column:
    return F.lower(strip(c))


def owner_dim(normalized: DataFrame, owners: DataFrame) -> DataFrame:
    """(service, owner_team): exact match of the stripped, lower-cased service, else 'default'."""
    team = F.when(F.col("team").isNull() | (strip(F.col("team")) == ""), F.lit("unknown")).otherwise(F.col("team"))
    o = owners.select(F.col("service").alias("okey"), team.alias("team"))
    services = normalized.select("service").distinct().withColumn("okey", _service_key(F.col("service")))
    exact = services.join(o, "okey", "left")
    default = o.filter(F.col("okey") == "default").select(F.col("team").alias("default_team"),
                                                          F.lit(1).alias("_one"))
    d = exact.withColumn("_one", F.lit(1)).join(default, "_one", "left")
    return d.select("service", F.coalesce(F.col("team"), F.col("default_team"), F.lit("unknown")).alias("owner_team"))


def iam_roles_expr(pv: Column) -> Column:
    """Sorted distinct IAM roles and 'perm:<permission>' entries named by the payload."""
    json_role = J.nonempty_string(J.at(pv, "$.jsonPayload.iam.role"))
    auth = F.try_variant_get(pv, "$.protoPayload.authorizationInfo", "array<variant>")
    perms = F.transform(auth, lambda x: F.when(J.is_object(x), F.concat(
        F.lit("perm:"), J.nonempty_string(J.at(x, "$.permission")))))
    deltas = F.try_variant_get(pv, "$.protoPayload.serviceData.policyDelta.bindingDeltas", "array<variant>")
    roles = F.transform(deltas, lambda x: F.when(J.is_object(x), J.nonempty_string(J.at(x, "$.role"))))
    allr = F.concat(F.array(json_role), F.coalesce(perms, F.array().cast("array<string>")),
                    F.coalesce(roles, F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.array_compact(allr)))


def with_iam_roles(df: DataFrame) -> DataFrame:
    """Adds ``iam_roles``.  The payload is parsed in a projection of its own, so once for all paths read from it."""
    return (df.withColumn("_payload", J.parse(F.col("payload"))).withColumn("iam_roles", iam_roles_expr(F.col("_payload")))
            .drop("_payload"))


def error_rate_5m(normalized: DataFrame) -> DataFrame:
    """Rows and error rows (severity rank >= 40) per (window, service scope), inventory included."""
    w = window_start(F.col("timestamp"))
    return (normalized.groupBy(w.alias("window_start"), *K)
            .agg(F.count(F.lit(1)).alias("total_logs"),
                 F.count_if(F.col("severity_num") >= FAILURE_RANK).alias("error_logs"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                    *K, "total_logs", "error_logs"))


def baseline_dim(normalized: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(window_start, K, baseline_error_rate): error share of the scope in the hour before the window.

    ``earlier`` has the columns of ``error_rate_5m`` for windows whose logs are not in ``normalized``.
    """
    roll = error_rate_5m(normalized)
    if earlier is not None:
        roll = roll.unionByName(earlier, allowMissingColumns=True)
    frame = Window.partitionBy(*K).orderBy(F.unix_seconds("window_start")).rangeBetween(-3600, -1)
    tot = F.sum("total_logs").over(frame)
    err = F.sum("error_logs").over(frame)
    rate = F.when(F.coalesce(tot, F.lit(0)) > 0, err / tot).otherwise(F.lit(0.0))
    return roll.select("window_start", *K, rate.cast("double").alias("baseline_error_rate"))


def with_window(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("window_start", window_start(F.col("timestamp")))


def classify_ips(normalized: DataFrame) -> DataFrame:
    pub = address_dim(normalized).select("ip", F.when(F.col("public"), 1).otherwise(0).cast("int").alias("ip_is_public"))
    return normalized.join(stored_dim(pub, "public"), "ip", "left").select(*NORMALIZED_COLUMNS, "ip_is_public")


def geo_enrich(normalized: DataFrame, lookups: Lookups) -> DataFrame:
    g = stored_dim(geo_dim(normalized, lookups).drop("ip_is_public"), "places")
    return normalized.join(g, "ip", "left").select(*NORMALIZED_COLUMNS, "geo_country", "geo_region", "geo_city",
                                                   "asn", "as_org")


def assign_owner(normalized: DataFrame, owners: DataFrame) -> DataFrame:
    return normalized.join(stored_dim(owner_dim(normalized, owners), "owners"), "service", "left").select(*NORMALIZED_COLUMNS, "owner_team")


def _threat_tags(df: DataFrame, indicators: DataFrame) -> DataFrame:
    ip_t = stored_dim(_tags(indicators, "ip", "ip"), "ip-tags")
    user_t = stored_dim(_tags(indicators, "user", "identity"), "user-tags")
    svc_t = stored_dim(_tags(indicators, "service", "_skey", _service_key), "service-tags")
    out = (df.join(ip_t, "ip", "left").join(user_t, "identity", "left")
           .withColumn("_skey", _service_key(F.col("service"))).join(svc_t, "_skey", "left"))
    empty = F.array().cast("array<string>")
    tags = F.array_sort(F.array_distinct(F.concat(F.coalesce(F.col("tags_ip"), empty),
                                                  F.coalesce(F.col("tags_user"), empty),
                                                  F.coalesce(F.col("tags_service"), empty))))
    return out.withColumn("threat_tags", tags).drop("tags_ip", "tags_user", "tags_service", "_skey")


def tag_threats(normalized: DataFrame, indicators: DataFrame) -> DataFrame:
    return _threat_tags(normalized, indicators).select(*NORMALIZED_COLUMNS, "threat_tags")


def extract_iam_roles(normalized: DataFrame) -> DataFrame:
    return with_iam_roles(normalized).select(*NORMALIZED_COLUMNS, "iam_roles")


def baseline_error_rate(normalized: DataFrame) -> DataFrame:
    b = stored_dim(baseline_dim(normalized), "baselines")
    return (with_window(normalized).join(b, ["window_start", *K], "left")
            .select(*NORMALIZED_COLUMNS, F.coalesce("baseline_error_rate", F.lit(0.0)).alias("baseline_error_rate")))


def enrich(normalized: DataFrame, lookups: Lookups, earlier: DataFrame | None = None) -> DataFrame:
    """Every enrichment column, plus payload.soc with tags, owner and baseline; ``earlier`` as in ``baseline_dim``."""
    g = stored_dim(geo_dim(normalized, lookups), "places")
    o = stored_dim(owner_dim(normalized, lookups.owners), "owners")
    b = stored_dim(baseline_dim(normalized, earlier), "baselines")
    df = (with_window(normalized).join(g, "ip", "left").join(o, "service", "left")
          .join(b, ["window_start", *K], "left"))
    df = _threat_tags(df, lookups.indicators)
    df = with_iam_roles(df)
    df = df.withColumn("baseline_error_rate", F.coalesce("baseline_error_rate", F.lit(0.0)))
    soc = F.to_json(F.struct("threat_tags", "owner_team", "baseline_error_rate"))
    df = df.withColumn("payload", F.when(F.ltrim(F.col("payload")).startswith("{"),
                                         J.add_object_field(F.col("payload"), "soc", soc)).otherwise(F.col("payload")))
    return df.select(*ENRICHED_COLUMNS)
