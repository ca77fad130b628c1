import datetime as dt
import tracemalloc

import numpy as np
import pytest

from logsentry.operators import host_rules as HR
from logsentry.operators import models
from logsentry.operators import scoring as SC
from logsentry.schemas import FEATURE_NAMES, INPUT_SCHEMAS
from tests.test_alerts_rules import FEATS

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _features(spark, extreme=None):
    rng = np.random.default_rng(3)
    rows = []
    for w in range(40):
        ws = T0 + dt.timedelta(minutes=5 * w)
        for s in range(6):
            total = int(rng.poisson(20))
            if extreme and (w, s) == extreme:
                total = 5000
            rows.append((ws, ws + dt.timedelta(minutes=5), "p", "c", "n", f"svc{s}", total, float(rng.beta(1, 9)),
                         0, int(rng.poisson(0.2)), 0, 0, float(rng.beta(1, 9)), float(rng.uniform(0, 3)), 0.0, 0))
    return spark.createDataFrame(rows, FEATS)


def test_zscore_matches_numpy(spark):
    f = _features(spark)
    got = {(r.window_start, r.service): r.z_raw for r in SC.zscore_scores(f).collect()}
    pdf = f.toPandas()
    for ws in sorted(pdf.window_start.unique())[::7]:
        hist = pdf[(pdf.window_start >= ws - np.timedelta64(1, "D")) & (pdf.window_start < ws)]
        train = hist if len(hist) >= 30 else pdf[pdf.window_start == ws]
        X = train[FEATURE_NAMES].to_numpy(float)
        mu, sd = X.mean(0), X.std(0)
        sd[sd < 1e-9] = 1.0
        for r in pdf[pdf.window_start == ws].itertuples():
            x = np.array([getattr(r, c) for c in FEATURE_NAMES], float)
            assert got[(r.window_start, r.service)] == pytest.approx(np.mean(np.abs(x - mu) / sd))


def test_planted_outlier_ranks_first_and_reruns_agree(spark):
    f = _features(spark, extreme=(30, 2))
    a = SC.detect_anomalies(f, trees=50, max_iter=100).toPandas()
    b = SC.detect_anomalies(f, trees=50, max_iter=100).toPandas()
    key = ["window", "service"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    w = a[a.window == T0 + dt.timedelta(minutes=150)]
    assert w.sort_values("score", ascending=False).iloc[0].service == "svc2"
    assert a.score.between(0, 1).all() and a.confidence.between(0, 1).all()
    assert a.reason.str.startswith("Top deviations: ").all()


def _events(spark, rows):
    full = []
    for i, (sec, ident, src, msg, sev) in enumerate(rows):
        full.append((i, T0 + dt.timedelta(seconds=sec), "node-1", "sshd", 1, sev, ident, src, None, None, None, None,
                     msg))
    return spark.createDataFrame(full, INPUT_SCHEMAS["host_events"])


def test_login_after_failures_across_buckets(spark):
    # Made-up sshd lines for the test: failures straddle a ten-minute bucket edge.
    ev = _events(spark, [(590, "bob", "1.1.1.1", "Failed password for bob", "WARNING"),
                         (595, "bob", "1.1.1.1", "Failed password for bob", "WARNING"),
                         (601, "bob", "1.1.1.1", "Invalid user bob", "WARNING"),
                         (650, "bob", "1.1.1.1", "Accepted password for bob", "INFO"),
                         (1300, "bob", "1.1.1.1", "Accepted password for bob", "INFO")])
    got = HR.login_after_failures(ev).collect()
    assert [(r.event_id, r.failure_count) for r in got] == [(3, 3)]


def test_count_and_distinct_rules(spark):
    rows = [(i, "u", "9.9.9.9", "Failed password for root", "ERROR") for i in range(5)]
    rows += [(i, f"user{i}", "8.8.8.8", "authentication failure", "INFO") for i in range(10)]
    got = {(r.rule_id, r.group_key) for r in HR.host_count_matches(_events(spark, rows)).collect()}
    assert got == {("os.failed_ssh_brute_force", "9.9.9.9")}
    d = {(r.rule_id, r.src_ip, r.distinct_count) for r in HR.host_distinct_matches(_events(spark, rows)).collect()}
    assert d == {("os.password_spray_attack", "8.8.8.8", 10)}


def test_autoencoder_uses_every_training_row():
    # A row of NaN spoils the weights of the model that trains on it.
    trains = [np.ones((95, 10)) for _ in range(95)]
    for i, rows in enumerate(trains):
        rows[i] = np.nan
    scores = models.autoencoder_batch(trains, [np.ones((1, 10))] * 95, max_iter=1, batch=10)
    assert np.isnan(scores).all()


@pytest.mark.parametrize("scores, steps", [(models.isolation_forest_batch, {"n_trees": 2}),
                                           (models.autoencoder_batch, {"max_iter": 1, "batch": 2000})])
def test_overlapping_training_sets_are_not_copied(scores, steps):
    day = np.random.default_rng(1).normal(size=(100_000, 10))
    trains = [day[i:] for i in range(12)]
    tracemalloc.start()
    try:
        scores(trains, [day[:5]] * 12, **steps)
        # The orders in which rows are drawn take a number a row and window.
        assert tracemalloc.get_traced_memory()[1] < 4 * day.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("scores", [models.isolation_forest_batch, models.autoencoder_batch])
def test_planted_rows_rank_first_whatever_is_scored_beside_them(scores):
    rng = np.random.default_rng(7)
    trains = [rng.normal(size=(400, 10)), rng.normal(size=(300, 10))]
    tests = [rng.normal(size=(40, 10)), rng.normal(size=(30, 10))]
    for test in tests:
        test[5] = 9.0
    together = scores(trains, tests, keys=[300, 600])
    assert [int(np.argmax(s)) for s in together] == [5, 5]
    assert all(np.isfinite(s).all() for s in together)
    np.testing.assert_allclose(scores(trains[1:], tests[1:], keys=[600])[0], together[1], rtol=1e-4)
