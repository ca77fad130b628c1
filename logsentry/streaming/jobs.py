"""Streaming jobs over a landing folder of exported log entries or stored alerts.

* ``stream_error_rate``: watermark-bounded five-minute rollup, upserted per micro-batch.
* ``stream_detections``: each micro-batch appends normalized and enriched rows, then
  recomputes features, signals and rule matches of the windows it touched and of the later
  windows whose lookbacks reach them.
* ``stream_alerts``: TTL and throttle state kept across micro-batches in
  ``applyInPandasWithState``.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from logsentry.operators import alerts as A
from logsentry.operators import enrich as E
from logsentry.operators import features as FT
from logsentry.operators import rules as R
from logsentry.operators import signals as G
from logsentry.operators.normalize import normalize
from logsentry.schemas import INPUT_SCHEMAS, K
from logsentry.session import configure
from logsentry.sources.cloud_entries import cloud_entries_to_raw, select_log_entries
from logsentry.sources.lookups import Lookups
from logsentry.streaming.versioned import read_latest, write_version


def _entries_stream(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(INPUT_SCHEMAS["log_entries"]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def stream_error_rate(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      watermark: str = "7 hours", files_per_trigger: int = 1) -> tuple[DataFrame, int]:
    """Run the rollup stream to the end of the landing folder; returns (rollup, rows dropped late)."""
    configure(spark)
    norm = normalize(cloud_entries_to_raw(select_log_entries(_entries_stream(spark, landing, files_per_trigger))))
    agg = (norm.withWatermark("timestamp", watermark)
           .groupBy(F.window("timestamp", "5 minutes").alias("w"), *K)
           .agg(F.count(F.lit(1)).alias("total_logs"), F.count_if(F.col("severity_num") >= 40).alias("error_logs")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *K,
                            "total_logs", "error_logs")
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={int(batch_id)}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    dropped = sum(int(op.get("numRowsDroppedByWatermark", 0)) for p in q.recentProgress
                  for op in (p.get("stateOperators") or []) if isinstance(p, dict)) if q.recentProgress else 0
    return rollup_table(spark, out_dir), dropped


def rollup_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest counts per (window, scope) across the upserted micro-batches."""
    df = spark.read.parquet(out_dir)
    key = ["window_start", *K]
    latest = df.groupBy(*key).agg(F.max("batch").alias("batch"))
    return df.join(latest, [*key, "batch"]).select("window_start", "window_end", *K,
                                                   F.col("total_logs").cast("bigint"),
                                                   F.col("error_logs").cast("bigint"))


def stream_detections(spark: SparkSession, landing: str, lookups: Lookups, rules: list, state_dir: str,
                      checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Run detections incrementally; returns the final features table.

    Below ``state_dir``, ``normalized`` holds the rows of each micro-batch by date.  The tables
    ``enriched``, ``features``, ``signals`` and ``rule_matches`` are read with ``read_latest``.
    """
    configure(spark)
    normalized, enriched, features, signals, matches = (
        os.path.join(state_dir, name) for name in ("normalized", "enriched", "features", "signals", "rule_matches"))
    raw = cloud_entries_to_raw(select_log_entries(_entries_stream(spark, landing, files_per_trigger)))
    window, hour, week = (F.expr(f"INTERVAL {x}") for x in ("5 MINUTES", "1 HOUR", "7 DAYS"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = normalize(batch).withColumn("event_date", F.to_date("timestamp"))
        own = f"{normalized}/batch={int(batch_id)}"
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(own))
        seconds = F.unix_seconds(E.window_start(F.col("timestamp")))
        touched = spark.read.schema(rows.schema).parquet(own).agg(F.min(seconds).alias("first"), F.max(seconds).alias("last")).first()
        # Without rows the bounds are null, and the tables below get an empty version.
        first, last = (F.timestamp_seconds(F.lit(x).cast("long")) for x in touched)

        # New rows change the error baselines of the hour after them, and need those of the hour before.
        end = last + hour + window
        ts, date = F.col("timestamp"), F.col("event_date")
        stored = spark.read.schema(rows.schema).parquet(normalized).filter(
            (date >= F.to_date(first - hour)) & (date <= F.to_date(end)) & (ts >= first - hour) & (ts < end))
        write_version(E.enrich(stored, lookups), "timestamp", enriched, batch_id, first, end)
        write_version(FT.build_window_features(read_latest(spark, enriched, first, end)), "window_start", features,
                      batch_id, first, end)

        # Signals look back up to seven days.
        end = last + week + window
        logs, numbers = (read_latest(spark, path, first - week, end) for path in (enriched, features))
        write_version(G.detect_anomaly_signals(logs, numbers), "window_start", signals, batch_id, first, end)
        write_version(R.apply_rules(numbers, logs, rules), "window", matches, batch_id, first, end)

    q = (raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_latest(spark, features)


# ---------------------------------------------------------------- alerts with state

ALERT_STATE = "state string"
ALERT_OUT = "id string, created_at timestamp, fingerprint string, channel string, sent int"


def _alert_state_fn(key, batches, state):
    """Dedup by fingerprint TTL and route by channel throttle, in (created_at, id) order."""
    if state.exists:
        st = json.loads(state.get[0])
    else:
        st = {"fp": {}, "ch": {}}
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["created_at", "id"]).reset_index(drop=True)
    out = []
    for rid, t, fp in zip(pdf["id"], pdf["created_at"], pdf["fingerprint"]):
        ts = pd.Timestamp(t).timestamp()
        last = st["fp"].get(fp)
        if last is not None and ts - last <= A.TTL_SECONDS:
            continue
        st["fp"][fp] = ts
        chosen = None
        for ch in A.CHANNELS:
            prev = st["ch"].get(ch)
            if prev is None or ts - prev >= A.THROTTLE_SECONDS:
                chosen = ch
                break
        if chosen is not None:
            st["ch"][chosen] = ts
        out.append((rid, t, fp, chosen or "none", 1 if chosen else 0))
    if len(pdf):
        newest = pd.Timestamp(pdf["created_at"].max()).timestamp()
        st["fp"] = {k: v for k, v in st["fp"].items() if newest - v <= A.TTL_SECONDS}
    state.update((json.dumps(st),))
    yield pd.DataFrame(out, columns=["id", "created_at", "fingerprint", "channel", "sent"])


def stream_alerts(spark: SparkSession, landing: str, outbox: str, checkpoint: str,
                  files_per_trigger: int = 1) -> DataFrame:
    """Route stored-alert candidates as a stream; returns the outbox after the stream drains.

    Landing files must arrive in (created_at, id) order.  Routing needs one global order, so
    all candidates share one state key; alert volume is one digest per window at most.
    """
    configure(spark)
    src = (spark.readStream.schema(INPUT_SCHEMAS["alert_records"]).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing))
    routed = src.select("id", "created_at", "fingerprint", F.lit(0).alias("_key")).groupBy("_key") \
        .applyInPandasWithState(_alert_state_fn, ALERT_OUT, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    q = (routed.writeStream.outputMode("append").format("parquet").option("path", outbox)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(ALERT_OUT).parquet(outbox)
