"""Anomaly scoring of feature rows: training sets, z-scores, learned models, ensemble, reasons.

Each window W trains on all scopes' feature rows of [W - 24 h, W), or on its own rows when
that history has fewer than ``min_rows`` rows.  Z-scores need only counts, sums, sums of
squares and ranges per window, so they come from range frames over a per-window table (one
row per window) and never materialize the training pairs.  The two learned models need the
rows themselves: a day-bucketed equi-join pairs each window with its training rows, and
``applyInPandas`` fits one model per window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.operators.models import autoencoder_batch as _ae_batch
from logsentry.operators.models import isolation_forest_batch as _iforest_batch
from logsentry.schemas import FEATURE_NAMES, K

DAY = 86400
WK = ["window_start", *K]
MODEL_NAME = "ensemble(iforest+autoencoder+zscore)"


def _secs(c="window_start") -> Column:
    return F.unix_seconds(F.col(c))


def _history_counts(features: DataFrame, lookback: int = DAY) -> DataFrame:
    """(window_start, own_rows, history_rows) per window; the window table is one row per window."""
    per = features.groupBy("window_start").agg(F.count(F.lit(1)).alias("own_rows"))
    frame = Window.orderBy(_secs()).rangeBetween(-lookback, -1)
    return per.withColumn("history_rows", F.coalesce(F.sum("own_rows").over(frame), F.lit(0)))


def training_pairs(features: DataFrame, min_rows: int = 30, lookback: int = DAY) -> DataFrame:
    """(window_start, train_window_start, K, features...) of every window's training rows."""
    counts = _history_counts(features, lookback)
    wins = counts.withColumn("use_history", F.col("history_rows") >= min_rows)
    hist_w = (wins.filter("use_history").select("window_start")
              .withColumn("bucket", F.explode(F.array(F.floor(_secs() / lookback) - 1, F.floor(_secs() / lookback)))))
    rows = features.select(F.col("window_start").alias("train_window_start"), *K, *FEATURE_NAMES) \
        .withColumn("bucket", F.floor(_secs("train_window_start") / lookback))
    hist = hist_w.join(rows, "bucket").filter(
        (_secs("train_window_start") >= _secs() - lookback) & (F.col("train_window_start") < F.col("window_start"))
    ).drop("bucket")
    own_w = wins.filter(~F.col("use_history")).select("window_start")
    own = own_w.join(rows.drop("bucket"), own_w["window_start"] == rows["train_window_start"]).select(
        "window_start", "train_window_start", *K, *FEATURE_NAMES)
    return hist.unionByName(own)


def training_sets(features: DataFrame, min_rows: int = 30) -> DataFrame:
    return training_pairs(features, min_rows).select("window_start", "train_window_start", *K)


def zscore_scores(features: DataFrame, min_rows: int = 30, lookback: int = DAY) -> DataFrame:
    """Mean absolute z-score of each row against its window's training rows."""
    x = [F.col(f).cast("double") for f in FEATURE_NAMES]
    aggs = [F.count(F.lit(1)).alias("n")]
    for f, c in zip(FEATURE_NAMES, x):
        aggs += [F.sum(c).alias(f"s1_{f}"), F.sum(c * c).alias(f"s2_{f}"), F.min(c).alias(f"lo_{f}"),
                 F.max(c).alias(f"hi_{f}")]
    per = features.groupBy("window_start").agg(*aggs)
    frame = Window.orderBy(_secs()).rangeBetween(-lookback, -1)
    cols = ["n"] + [f"{p}_{f}" for f in FEATURE_NAMES for p in ("s1", "s2", "lo", "hi")]
    hist = per.select("window_start", *[
        (F.min(c) if c.startswith("lo_") else F.max(c) if c.startswith("hi_") else F.sum(c)).over(frame).alias(f"h_{c}")
        for c in cols], *cols)
    use_hist = F.coalesce(F.col("h_n"), F.lit(0)) >= min_rows
    stats = [F.col("window_start")]
    for f in FEATURE_NAMES:
        def pick(p):
            return F.when(use_hist, F.col(f"h_{p}_{f}")).otherwise(F.col(f"{p}_{f}"))
        n = F.when(use_hist, F.col("h_n")).otherwise(F.col("n")).cast("double")
        mu = pick("s1") / n
        var = F.greatest(pick("s2") / n - mu * mu, F.lit(0.0))
        sigma = F.when(pick("hi") == pick("lo"), F.lit(0.0)).otherwise(F.sqrt(var))
        stats += [mu.alias(f"mu_{f}"), F.when(sigma < 1e-9, F.lit(1.0)).otherwise(sigma).alias(f"sd_{f}")]
    st = hist.select(*stats)
    df = features.join(st, "window_start")
    z = F.array(*[F.abs(F.col(f).cast("double") - F.col(f"mu_{f}")) / F.col(f"sd_{f}") for f in FEATURE_NAMES])
    return df.select(*WK, z.alias("z")).withColumn(
        "z_raw", F.aggregate("z", F.lit(0.0), lambda a, b: a + b) / len(FEATURE_NAMES))


def _hour_groups(features: DataFrame, lookback: int = DAY, group_seconds: int = 3600, first: int = 0) -> DataFrame:
    """Feature rows copied to every hour group whose windows may train on them.

    A row at time r trains windows in (r, r + lookback], so it joins the groups from its own
    hour to the hour of r + lookback: about 26 copies per row instead of one per window.
    Groups that end before ``first`` are left out.
    """
    r = _secs()
    start = F.greatest(F.floor(r / group_seconds), F.lit(first // group_seconds))
    last = F.floor((r + lookback) / group_seconds)
    return features.select("window_start", *K, *[F.col(f).cast("double").alias(f) for f in FEATURE_NAMES],
                           F.explode(F.when(start <= last, F.sequence(start, last))).alias("group"))


def model_scores(features: DataFrame, min_rows: int = 30, lookback: int = DAY, trees: int = 200,
                  hidden=(16, 8, 16), max_iter: int = 500, seed: int = 42, group_seconds: int = 3600,
                  first: int = 0) -> DataFrame:
    """iso_raw and ae_raw of every feature row; one grouped-map call fits one hour of windows.

    Rows of windows before ``first`` (epoch seconds) are trained on, but not scored.
    """
    schema = ("window_start timestamp, project string, cluster string, namespace string, service string, "
              "iso_raw double, ae_raw double")

    def run(key, pdf):
        group = int(key[0])
        pdf = pdf.sort_values(["window_start", *K]).reset_index(drop=True)
        secs = pdf["window_start"].astype("int64").to_numpy() // 10**9 if pdf["window_start"].dt.tz is None \
            else pdf["window_start"].dt.tz_convert(None).astype("int64").to_numpy() // 10**9
        X = pdf[FEATURE_NAMES].to_numpy(dtype=float)
        lo, hi = group * group_seconds, (group + 1) * group_seconds
        wins = sorted(set(int(s) for s in secs if max(lo, first) <= s < hi))
        trains, tests, owners = [], [], []
        for w in wins:
            # Rows are in the order of time, so these are views, not copies of a day for each window.
            day, begin, end = np.searchsorted(secs, [w - lookback, w, w + 1])
            own = slice(begin, end)
            trains.append(X[day:begin] if begin - day >= min_rows else X[own])
            tests.append(X[own])
            owners.append(np.arange(begin, end))
        if not wins:
            return pd.DataFrame(columns=["window_start", *K, "iso_raw", "ae_raw"])
        iso = _iforest_batch(trains, tests, n_trees=trees, seed=seed, keys=wins)
        ae = _ae_batch(trains, tests, hidden=tuple(hidden), max_iter=max_iter, seed=seed, keys=wins)
        rows = np.concatenate(owners)
        out = pdf.loc[rows, ["window_start", *K]].reset_index(drop=True)
        out["iso_raw"] = np.concatenate(iso)
        out["ae_raw"] = np.concatenate(ae)
        return out

    groups = _hour_groups(features, lookback, group_seconds, first)
    # Fitting is CPU-heavy while the input is small: give every hour group its own task (range
    # partitioning keeps them balanced) instead of letting adaptive execution coalesce them.
    spark = features.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, 1)
    n_groups = features.select(F.floor(_secs() / group_seconds)).distinct().count()
    parts = int(max(1, min(n_groups + 1, slots * 64)))
    return groups.repartitionByRange(parts, "group").groupBy("group").applyInPandas(run, schema)


def isolation_forest_scores(features: DataFrame, trees: int = 200, seed: int = 42, min_rows: int = 30) -> DataFrame:
    return model_scores(features, min_rows, trees=trees, seed=seed).select(*WK, "iso_raw")


def autoencoder_scores(features: DataFrame, hidden=(16, 8, 16), max_iter: int = 500, seed: int = 42,
                       min_rows: int = 30) -> DataFrame:
    return model_scores(features, min_rows, hidden=hidden, max_iter=max_iter, seed=seed).select(*WK, "ae_raw")


def _minmax(c: str) -> Column:
    w = Window.partitionBy("window_start")
    lo, hi = F.min(c).over(w), F.max(c).over(w)
    return F.when(hi - lo < 1e-9, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))


def risk_level(score: Column) -> Column:
    return (F.when(score >= 0.85, "critical").when(score >= 0.70, "high").when(score >= 0.50, "medium")
            .otherwise("low"))


def ensemble_scores(raw: DataFrame) -> DataFrame:
    """Min-max scaled model scores per window, their mean, agreement-based confidence and risk."""
    df = raw.select(*WK, _minmax("iso_raw").alias("iso_score"), _minmax("ae_raw").alias("ae_score"),
                    _minmax("z_raw").alias("z_score"))
    s = [F.col("iso_score"), F.col("ae_score"), F.col("z_score")]
    mean = (s[0] + s[1] + s[2]) / 3.0
    std = F.sqrt(((s[0] - mean) ** 2 + (s[1] - mean) ** 2 + (s[2] - mean) ** 2) / 3.0)
    conf = F.least(F.greatest(1.0 - 2.0 * std, F.lit(0.0)), F.lit(1.0))
    return df.select(*WK, "iso_score", "ae_score", "z_score", mean.alias("score"), conf.alias("confidence"),
                     risk_level(mean).alias("risk_level"))


def _fixed(x: Column, places: int) -> Column:
    """``x`` with that many decimals, rounded half to even on its binary value.

    Scaling can round a value onto a tie that it isn't on.  What the product lost is then found
    by splitting ``x`` into a part with few bits, whose product is exact, and the rest.
    """
    scale = 10.0 ** places
    high = x * 134217729.0 - (x * 134217729.0 - x)
    scaled = x * scale
    lost = (high * scale - scaled) + (x - high) * scale
    below = F.floor(scaled)
    half = scaled - below - 0.5
    up = F.when((half > 0) | ((half == 0) & (lost > 0)), True).when((half == 0) & (lost == 0), below % 2 != 0).otherwise(False)
    return F.format_string(f"%.{places}f", (below + up.cast("long")) / scale)


def explain_anomalies(features: DataFrame, z: DataFrame) -> DataFrame:
    """'Top deviations: ' and the three features with the largest z, each with z and value."""
    df = features.join(z.select(*WK, "z"), WK)
    items = F.array(*[F.struct(F.col("z")[i].alias("z"), F.lit(i).alias("i"), F.lit(f).alias("name"),
                               F.col(f).cast("double").alias("val")) for i, f in enumerate(FEATURE_NAMES)])
    ordered = F.array_sort(items, lambda a, b: F.when(a["z"] > b["z"], -1).when(a["z"] < b["z"], 1)
                           .when(a["i"] > b["i"], -1).when(a["i"] < b["i"], 1).otherwise(0))
    top = F.slice(ordered, 1, 3)
    text = F.transform(top, lambda t: F.concat(t["name"], F.lit(" z="), _fixed(t["z"], 2), F.lit(" val="), _fixed(t["val"], 3)))
    return df.select(*WK, F.concat(F.lit("Top deviations: "), F.array_join(text, "; ")).alias("reason"))


def size_models(features: DataFrame) -> DataFrame:
    n = F.col("n_rows")
    return features.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.when(n >= 5000, 400).when(n >= 1000, 300).otherwise(200).cast("int").alias("trees"),
        F.when(n >= 5000, F.array(*[F.lit(x) for x in (32, 16, 32)]))
        .when(n >= 1000, F.array(*[F.lit(x) for x in (24, 12, 24)]))
        .otherwise(F.array(*[F.lit(x) for x in (16, 8, 16)])).cast("array<int>").alias("hidden_layers"),
        F.when(n >= 5000, 800).otherwise(500).cast("int").alias("max_iter"),
        F.lit(42).cast("int").alias("seed"),
    )


def detect_anomalies(features: DataFrame, trees: int = 200, hidden=(16, 8, 16), max_iter: int = 500,
                     seed: int = 42, first: int = 0) -> DataFrame:
    """Every feature row scored by the three-model ensemble, low risk included; ``first`` as in ``model_scores``."""
    z = zscore_scores(features)
    models = model_scores(features, trees=trees, hidden=hidden, max_iter=max_iter, seed=seed, first=first)
    raw = z.join(models, WK)
    ens = ensemble_scores(raw)
    reasons = explain_anomalies(features, z)
    out = ens.join(reasons, WK)
    return out.select(
        (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("created_at"),
        F.col("window_start").alias("window"), *K, "score", "confidence", F.lit(MODEL_NAME).alias("model"),
        "risk_level", "reason", F.lit("").alias("llm_summary"))
