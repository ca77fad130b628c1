"""Incident context, summary cache and summary merging for the highest-scoring anomalies.

The summarizing model is an injected function applied with ``mapInPandas`` to the prompts
whose cache key (SHA-256 of model name, newline, prompt) is not yet cached, so only new
prompts reach it.  Without a model function, a deterministic local summarizer builds a JSON
summary from the context itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsentry.functions import json as J
from logsentry.operators.enrich import window_start
from logsentry.schemas import ANOMALY_COLUMNS, INPUT_SCHEMAS, K
from logsentry.sources.dated import read_if_present

WK = ["window", *K]
CONTEXT_MODEL = "local-context-summary"


def incident_context(anomalies: DataFrame, matches: DataFrame, enriched: DataFrame, top: int = 50,
                     matches_per: int = 20, logs_per: int = 30, window_logs: int = 200) -> DataFrame:
    """Top unsummarized anomalies per window with their rule matches, recent logs and a prompt."""
    a = anomalies.filter(F.col("llm_summary") == "").dropDuplicates()
    aw = Window.partitionBy("window").orderBy(F.col("score").desc(), *K, "reason")
    a = a.withColumn("rank", F.row_number().over(aw).cast("int")).filter(F.col("rank") <= top)

    mw = Window.partitionBy(*WK).orderBy("rule_id", "identity")
    m = (matches.withColumn("r", F.row_number().over(mw)).filter(F.col("r") <= matches_per)
         .groupBy(*WK).agg(F.sort_array(F.collect_list(F.struct("r", "rule_id"))).alias("ms"))
         .select(*WK, F.transform("ms", lambda x: x["rule_id"]).alias("rule_ids")))

    logs = enriched.select(window_start(F.col("timestamp")).alias("window"), *K, "timestamp", "pod", "message")
    lw = Window.partitionBy("window").orderBy(F.col("timestamp").desc(), *K, "pod", "message")
    logs = logs.withColumn("wr", F.row_number().over(lw)).filter(F.col("wr") <= window_logs)
    kw = Window.partitionBy(*WK).orderBy("wr")
    logs = (logs.withColumn("kr", F.row_number().over(kw)).filter(F.col("kr") <= logs_per)
            .groupBy(*WK).agg(F.sort_array(F.collect_list(F.struct("kr", "message"))).alias("ls"))
            .select(*WK, F.transform("ls", lambda x: x["message"]).alias("log_messages")))

    empty = F.array().cast("array<string>")
    df = a.join(m, WK, "left").join(logs, WK, "left").select(
        *WK, "rank", "score", "risk_level", "reason", F.coalesce("rule_ids", empty).alias("rule_ids"),
        F.coalesce("log_messages", empty).alias("log_messages"))
    prompt = F.concat_ws("\n", F.array(
        F.lit("Summarize this security anomaly as JSON with keys summary, likely_cause, actions."),
        F.concat(F.lit("Window: "), F.date_format("window", "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")),
        F.concat(F.lit("Scope: "), F.concat_ws("/", *K)),
        F.concat(F.lit("Score: "), F.format_string("%.3f", F.col("score")), F.lit(" risk "), F.col("risk_level")),
        F.concat(F.lit("Reason: "), F.col("reason")),
        F.concat(F.lit("Rule matches: "), F.array_join("rule_ids", ", ")),
        F.lit("Recent logs:"),
        F.array_join(F.transform("log_messages", lambda x: F.concat(F.lit("- "), x)), "\n")))
    return df.select(*WK, "rank", "score", "rule_ids", "log_messages", prompt.alias("prompt"))


def with_cache_key(contexts: DataFrame, model: str) -> DataFrame:
    """Adds ``k``, the cache key of each prompt.  Contexts that name no model ask ``model``."""
    if "model" not in contexts.columns:
        contexts = contexts.withColumn("model", F.lit(model))
    return contexts.withColumn("k", F.sha2(F.concat("model", F.lit("\n"), "prompt"), 256))


def summary_cache_misses(contexts: DataFrame, cache: DataFrame | None, model: str = CONTEXT_MODEL) -> DataFrame:
    """Contexts whose (model, prompt) key is not in the cache table (k, model, created_at, response)."""
    keyed = with_cache_key(contexts, model)
    if cache is None:
        return keyed
    return keyed.join(cache.select("k"), "k", "left_anti")


def local_summary(prompts: pd.Series) -> pd.Series:
    """Deterministic stand-in model: a JSON summary built from the prompt lines."""
    out = []
    for p in prompts:
        lines = p.split("\n")
        fields = {ln.split(": ", 1)[0]: ln.split(": ", 1)[1] for ln in lines if ": " in ln and not ln.startswith("- ")}
        logs = [ln[2:] for ln in lines if ln.startswith("- ")]
        out.append(json.dumps({
            "summary": f"{fields.get('Scope', '')} scored {fields.get('Score', '')}",
            "likely_cause": fields.get("Reason", ""),
            "actions": ["review rule matches: " + fields.get("Rule matches", "none")] if fields.get("Rule matches")
            else ["review recent logs"],
            "log_lines": len(logs),
        }, sort_keys=True))
    return pd.Series(out)


def answer_misses(contexts: DataFrame, cache: DataFrame | None, model_fn: Callable[[pd.Series], pd.Series] = local_summary,
                  model: str = CONTEXT_MODEL) -> DataFrame:
    """The model's answers to prompts that the cache lacks, as rows for the cache."""
    def call(batches):
        for pdf in batches:
            yield pdf[["k", "model"]].assign(response=model_fn(pdf["prompt"]).astype(str).values)

    misses = summary_cache_misses(contexts, cache, model).select("k", "model", "prompt").dropDuplicates(["k"])
    return (misses.mapInPandas(call, "k string, model string, response string")
            .select("k", "model", F.current_timestamp().alias("created_at"), "response"))


def summarize_incidents(contexts: DataFrame, cache: DataFrame | None = None,
                        model_fn: Callable[[pd.Series], pd.Series] = local_summary,
                        model: str = CONTEXT_MODEL, store: str | None = None) -> DataFrame:
    """(window, K, rank, k, response, cached): cached answers reused, the model called for misses only.

    With ``store``, the answers that earlier calls have left in that folder belong to the cache, and
    new ones are stored there before they are used.
    """
    if store is not None:
        spark, schema = contexts.sparkSession, INPUT_SCHEMAS["summary_cache"]
        stored = read_if_present(spark, schema, store)
        if stored is not None:
            # Calls at the same time can both have stored an answer, so each key is taken once.
            known = stored if cache is None else stored.unionByName(cache.select(*stored.columns))
            cache = known.groupBy("k").agg(F.min_by("response", F.struct("created_at", "response")).alias("response"))
        folder = f"{store}/call={os.urandom(8).hex()}"
        answer_misses(contexts, cache, model_fn, model).write.parquet(folder)
        fresh = spark.read.schema(schema).parquet(folder)
    else:
        fresh = answer_misses(contexts, cache, model_fn, model)
    answers = fresh.select("k", "response", F.lit(False).alias("cached"))
    if cache is not None:
        answers = answers.unionByName(cache.select("k", "response", F.lit(True).alias("cached")))
    return with_cache_key(contexts, model).join(answers, "k").select(*WK, "rank", "k", "response", "cached")


def clean_summary(text):
    """Trim, unwrap a code fence (optional language tag), and normalize valid JSON."""
    t = J.strip(text)
    fenced = F.regexp_extract(t, r"(?s)^```[A-Za-z0-9_+-]*[ \t]*\r?\n?(.*?)\r?\n?```$", 1)
    inner = F.when(t.rlike(r"(?s)^```.*```$"), J.strip(fenced)).otherwise(t)
    parsed = J.parse(inner)
    return F.when(parsed.isNotNull(), F.to_json(parsed)).otherwise(inner)


def merge_summaries(anomalies: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Set llm_summary of every row of a (window, K, model) that has a response.

    Without ``responses`` the stored non-empty summaries are the responses: per group, the row
    with the latest created_at (ties: longest, then greatest text).
    """
    key = [*WK, "model"]
    if responses is None:
        s = anomalies.filter(F.col("llm_summary") != "")
        responses = s.groupBy(*key).agg(F.max_by("llm_summary", F.struct(
            "created_at", F.length("llm_summary"), "llm_summary")).alias("response"))
    r = responses.select(*key, clean_summary(F.col("response")).alias("_clean"))
    out = anomalies.join(r, key, "left")
    return out.withColumn("llm_summary", F.coalesce(F.col("_clean"), F.col("llm_summary"))).select(*ANOMALY_COLUMNS)
