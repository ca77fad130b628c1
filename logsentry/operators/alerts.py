"""Alert digests, deduplication, channel routing and the outbox queries.

Deduplication (a TTL per fingerprint where dropped alerts do not extend it) and routing
(per-channel throttle) are sequential scans.  Both split into independent segments first:
an alert more than the TTL after the previous alert of its fingerprint is always kept, and an
alert at least the throttle after the previous alert finds every channel free.  Sessions cut
at those gaps are scanned in parallel by ``applyInPandas``, so a busy fingerprint never
lands whole in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.schemas import ALERT_COLUMNS, K

TTL_SECONDS = 900
THROTTLE_SECONDS = 60
CHANNELS = ("slack", "webhook")
# Number of anomalies and matches a digest carries, and how many its text lists.
DIGEST_ANOMALIES, DIGEST_MATCHES = 25, 50
TEXT_ANOMALIES, TEXT_MATCHES = 5, 10


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


# ---------------------------------------------------------------- digests

def alert_digests(anomalies: DataFrame, matches: DataFrame) -> DataFrame:
    """One digest per window having anomalies or rule matches."""
    aw = Window.partitionBy("window").orderBy(F.col("score").desc(), *K)
    top_a = (anomalies.withColumn("r", F.row_number().over(aw)).filter(F.col("r") <= DIGEST_ANOMALIES)
             .groupBy("window").agg(F.sort_array(F.collect_list(F.struct(
                 "r", "service", "namespace", "project", "cluster", "risk_level", "score", "reason",
                 "llm_summary"))).alias("anoms")))
    mw = Window.partitionBy("window").orderBy(F.col("created_at").desc(), "rule_id", *K, "identity")
    top_m = (matches.withColumn("r", F.row_number().over(mw)).filter(F.col("r") <= DIGEST_MATCHES)
             .groupBy("window").agg(F.sort_array(F.collect_list(F.struct(
                 "r", "rule_id", "rule_name", "severity", "service", "namespace", "identity"))).alias("matches")))
    df = top_a.join(top_m, "window", "full")
    empty_a = F.array().cast(top_a.schema["anoms"].dataType)
    empty_m = F.array().cast(top_m.schema["matches"].dataType)
    df = df.select(F.col("window").alias("window_start"),
                   F.coalesce("anoms", empty_a).alias("anoms"), F.coalesce("matches", empty_m).alias("matches"))
    first_a, first_m = F.get(F.col("anoms"), 0), F.get(F.col("matches"), 0)
    risk = F.coalesce(first_a["risk_level"], first_m["severity"], F.lit("low"))
    a_lines = F.transform(F.slice("anoms", 1, TEXT_ANOMALIES), lambda a: F.concat(
        F.lit("- "), a["service"], F.lit("/"), a["namespace"], F.lit(" ["), a["risk_level"], F.lit("] score="),
        F.format_string("%.2f", a["score"]), F.lit(" "), F.left(a["reason"], F.lit(180)),
        F.when(a["llm_summary"] != "", F.concat(F.lit(" | "), F.left(a["llm_summary"], F.lit(500))))
        .otherwise(F.lit(""))))
    m_lines = F.transform(F.slice("matches", 1, TEXT_MATCHES), lambda m: F.concat(
        F.lit("- "), m["rule_id"], F.lit(" ("), m["severity"], F.lit(") "), m["service"], F.lit("/"),
        m["namespace"], F.lit(" identity="), m["identity"]))
    end = F.col("window_start") + F.expr("INTERVAL 5 MINUTES")
    message = F.concat_ws("\n", F.array(
        F.concat(F.lit("Window "), F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), F.lit(" - "),
                 F.date_format(end, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")),
        F.concat(F.lit("Anomalies: "), F.size("anoms").cast("string")),
        F.array_join(a_lines, "\n"),
        F.concat(F.lit("Rule matches: "), F.size("matches").cast("string")),
        F.array_join(m_lines, "\n")))
    payload = F.to_json(F.struct(F.col("window_start"), end.alias("window_end"),
                                 F.col("anoms").alias("anomalies"), F.col("matches").alias("rule_matches")))
    top_a_text = F.when(first_a.isNull(), F.lit("")).otherwise(F.to_json(F.struct(
        first_a["project"], first_a["cluster"], first_a["namespace"], first_a["service"], first_a["score"],
        first_a["risk_level"])))
    top_m_text = F.when(first_m.isNull(), F.lit("")).otherwise(F.to_json(F.struct(
        first_m["rule_id"], first_m["service"], first_m["namespace"], first_m["identity"])))
    canon = F.concat_ws("|", F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"), top_a_text, top_m_text)
    return df.select(
        "window_start", end.alias("window_end"), end.alias("created_at"),
        F.left(F.sha2(canon, 256), F.lit(32)).alias("fingerprint"),
        risk.alias("risk_level"), F.concat(F.lit("Security alert ["), risk, F.lit("]")).alias("title"),
        message.alias("message"), payload.alias("payload"),
        F.size("anoms").cast("int").alias("anomaly_count"), F.size("matches").cast("int").alias("match_count"))


# ---------------------------------------------------------------- sequential scans, segmented

def _segments(df: DataFrame, partition: list[str], gap_seconds: int, strict: bool) -> DataFrame:
    """Session per row, named by its first time: one starts after a gap larger (or at least, when not strict).

    Rows are ordered within hours, in parallel.  What an hour takes over from earlier ones, the
    last time seen and the open session, comes from tables of one row an hour.
    """
    hour = [*partition, "_hour"]
    rows = Window.partitionBy(*hour).orderBy("created_at", "_order")
    hours = Window.partitionBy(*partition).orderBy("_hour")
    df = df.withColumn("_hour", F.floor(F.unix_seconds("created_at") / 3600))
    seen = (df.groupBy(*hour).agg(F.max("created_at").alias("_last"))
            .select(*hour, F.lag("_last").over(hours).alias("_before")))
    df = df.join(seen, hour)
    prev = F.coalesce(F.lag("created_at").over(rows), F.col("_before"))
    gap = (_micros("created_at") - F.unix_micros(prev)) / 1_000_000
    starts = prev.isNull() | ((gap > gap_seconds) if strict else (gap >= gap_seconds))
    df = df.withColumn("_start", F.when(starts, F.col("created_at")))
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    opened = (df.groupBy(*hour).agg(F.max("_start").alias("_opened"))
              .select(*hour, F.last("_opened", ignorenulls=True).over(earlier).alias("_open")))
    own = F.last("_start", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn("_own", own).join(opened, hour).withColumn(
        "_segment", F.unix_micros(F.coalesce("_own", "_open")))


DEDUP_OUT = "id string, created_at timestamp, fingerprint string, kept boolean, _stored boolean"


def _scan_partitions(seg: DataFrame, keys: list[str], order: list[str], scan, schema: str) -> DataFrame:
    """Run ``scan`` over each segment in order: segments are co-partitioned and sorted, and
    one ``mapInPandas`` call walks a whole partition, so small segments cost no extra calls."""
    spark = seg.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, 1)
    ordered = seg.repartition(slots, *keys).sortWithinPartitions(*keys, *order)

    def run(batches):
        pending = None
        for pdf in batches:
            pdf = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
            # Keep the last segment back until the next batch shows it is complete.
            last = tuple(pdf.iloc[-1][k] for k in keys)
            tail = (pdf[keys] == pd.Series(last, index=keys)).all(axis=1)
            done, pending = pdf[~tail], pdf[tail]
            if len(done):
                yield scan(done, keys)
        if pending is not None and len(pending):
            yield scan(pending, keys)

    return ordered.mapInPandas(run, schema)


def _dedup_scan(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    kept, last, prev_key = [], None, None
    for seg_key, t, stored in zip(zip(*[pdf[k] for k in keys]), pdf["created_at"], pdf["_stored"]):
        if seg_key != prev_key:
            last, prev_key = None, seg_key
        if stored:
            last = t if last is None or t > last else last
            kept.append(True)
            continue
        ok = last is None or (t - last).total_seconds() > TTL_SECONDS
        kept.append(bool(ok))
        if ok:
            last = t
    return pd.DataFrame({"id": pdf["id"].values, "created_at": pdf["created_at"].values,
                         "fingerprint": pdf["fingerprint"].values, "kept": kept,
                         "_stored": pdf["_stored"].astype(bool).values})


def dedup(candidates: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Candidates (id, created_at, fingerprint, _order) with kept flags; history rows always count."""
    c = candidates.select("id", "created_at", "fingerprint", "_order", F.lit(False).alias("_stored"))
    if history is not None:
        c = c.unionByName(history.select("id", "created_at", "fingerprint", F.lit("").alias("_order"),
                                         F.lit(True).alias("_stored")))
    seg = _segments(c, ["fingerprint"], TTL_SECONDS, strict=True)
    out = _scan_partitions(seg, ["fingerprint", "_segment"], ["created_at", "_order"], _dedup_scan, DEDUP_OUT)
    return out.filter(~F.col("_stored")).drop("_stored")


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    c = alerts.select("id", "created_at", "fingerprint", F.col("id").alias("_order"))
    return dedup(c).select("id", "created_at", "fingerprint", "kept")


ROUTE_OUT = "id string, created_at timestamp, fingerprint string, channel string, sent int, _seed boolean"


def _route_scan(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    chans, sent, prev_key = [], [], None
    last = {}
    for seg_key, t, seed, seed_channel in zip(zip(*[pdf[k] for k in keys]), pdf["created_at"], pdf["_seed"],
                                              pdf["_seed_channel"]):
        if seg_key != prev_key:
            last, prev_key = {c: None for c in CHANNELS}, seg_key
        if seed:
            if seed_channel in last:
                last[seed_channel] = t
            chans.append(seed_channel)
            sent.append(1)
            continue
        chosen = next((ch for ch in CHANNELS
                       if last[ch] is None or (t - last[ch]).total_seconds() >= THROTTLE_SECONDS), None)
        if chosen is None:
            chans.append("none")
            sent.append(0)
        else:
            last[chosen] = t
            chans.append(chosen)
            sent.append(1)
    return pd.DataFrame({"id": pdf["id"].values, "created_at": pdf["created_at"].values,
                         "fingerprint": pdf["fingerprint"].values, "channel": chans, "sent": sent,
                         "_seed": pdf["_seed"].astype(bool).values})


def route(kept: DataFrame, sent_history: DataFrame | None = None) -> DataFrame:
    """Channel for each kept alert (id, created_at, fingerprint, _order); history seeds the throttle."""
    k = kept.select("id", "created_at", "fingerprint", "_order", F.lit(False).alias("_seed"),
                    F.lit("").alias("_seed_channel"), F.lit(1).alias("_seed_first"))
    if sent_history is not None:
        k = k.unionByName(sent_history.select("id", "created_at", "fingerprint", F.lit("").alias("_order"),
                                              F.lit(True).alias("_seed"), F.col("channel").alias("_seed_channel"),
                                              F.lit(0).alias("_seed_first")))
    seg = _segments(k, [], THROTTLE_SECONDS, strict=False)
    out = _scan_partitions(seg, ["_segment"], ["created_at", "_seed_first", "_order"], _route_scan, ROUTE_OUT)
    return out.filter(~F.col("_seed")).drop("_seed")


def route_alerts(alerts: DataFrame) -> DataFrame:
    d = dedup_alerts(alerts).filter("kept")
    return route(d.withColumn("_order", F.col("id"))).select("id", "created_at", "fingerprint", "channel", "sent")




def uuid_from_fingerprint(fp: Column) -> Column:
    """A UUID-formatted id derived from the fingerprint, so reruns agree."""
    h = F.md5(fp)
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def raise_window_alerts(digests: DataFrame, stored: DataFrame) -> DataFrame:
    """Outbox rows of the digests kept after dedup against stored alerts and routed."""
    cand = digests.select(uuid_from_fingerprint(F.col("fingerprint")).alias("id"), "created_at", "fingerprint",
                          F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("_order"))
    kept = dedup(cand, stored).filter("kept").join(cand.select("id", "_order"), "id")
    routed = route(kept, stored.filter(F.col("sent") == 1))
    out = routed.join(digests.withColumn("id", uuid_from_fingerprint(F.col("fingerprint")))
                      .select("id", "risk_level", "title", "message", "payload"), "id")
    return out.select(*ALERT_COLUMNS).dropDuplicates(["fingerprint"])


# ---------------------------------------------------------------- outbox queries

def list_alerts(alerts: DataFrame, risk_level=None, channel=None, sent=None, start_date=None, end_date=None,
                limit: int = 50, offset: int = 0) -> DataFrame:
    cond = F.lit(True)
    if risk_level is not None:
        cond = cond & (F.col("risk_level") == risk_level)
    if channel is not None:
        cond = cond & (F.col("channel") == channel)
    if sent is not None:
        cond = cond & (F.col("sent") == int(sent))
    if start_date is not None:
        cond = cond & (F.col("created_at") >= F.lit(start_date).cast("timestamp"))
    if end_date is not None:
        cond = cond & (F.col("created_at") <= F.lit(end_date).cast("timestamp"))
    m = alerts.filter(cond)
    total = m.agg(F.count(F.lit(1)).alias("total"))
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").asc())
    page = (m.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(offset + limit)
            .withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") > offset))
    one = F.lit(1).alias("_one")
    return page.select("*", one).join(total.select("*", one), "_one").select("position", *ALERT_COLUMNS, "total")


def alert_stats(alerts: DataFrame, start=None, end=None) -> DataFrame:
    df = alerts
    if start is not None:
        df = df.filter(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.filter(F.col("created_at") <= F.lit(end).cast("timestamp"))
    hour = F.date_format(F.date_trunc("hour", "created_at"), "yyyy-MM-dd HH:00")
    dims = df.select(F.col("sent"), F.col("risk_level"), F.col("channel"), hour.alias("hour"))
    g = dims.groupBy(F.expr("""CASE WHEN sent = 1 THEN 'sent' ELSE 'unsent' END""").alias("s"),
                     "risk_level", "channel", "hour").agg(F.count(F.lit(1)).alias("c"))
    totals = g.agg(F.sum("c").alias("count")).select(F.lit("total").alias("dimension"), F.lit("").alias("value"),
                                                    "count")
    sent_rows = g.filter(F.col("s") == "sent").agg(F.sum("c").alias("count")).select(
        F.lit("sent").alias("dimension"), F.lit("").alias("value"), F.coalesce("count", F.lit(0)).alias("count"))
    unsent_rows = g.filter(F.col("s") == "unsent").agg(F.sum("c").alias("count")).select(
        F.lit("unsent").alias("dimension"), F.lit("").alias("value"), F.coalesce("count", F.lit(0)).alias("count"))
    parts = [totals, sent_rows, unsent_rows]
    for dim, col in (("risk", "risk_level"), ("channel", "channel"), ("hour", "hour")):
        parts.append(g.groupBy(col).agg(F.sum("c").alias("count")).select(
            F.lit(dim).alias("dimension"), F.col(col).alias("value"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "value", F.col("count").cast("bigint").alias("count"))


def find_alert(alerts: DataFrame, alert_id: str | None = None) -> DataFrame:
    if alert_id is not None:
        return alerts.filter(F.col("id") == alert_id).select(*ALERT_COLUMNS).limit(1)
    return alerts.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(1).select(*ALERT_COLUMNS)
