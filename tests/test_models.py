"""Elastic-net fits: optimality on the explicit dense encoding, and planted signals."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from heliogrid.operators import models
from heliogrid.plans import jobs


def _kkt_violation(x: np.ndarray, y: np.ndarray, intercept: float, beta: np.ndarray,
                   lam: float, alpha: float) -> float:
    """Largest violation of the optimality conditions of the standardised problem."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    ybar, sdy = y.mean(), y.std()
    active = sd > 1e-12
    xs = (x[:, active] - mu[active]) / sd[active]
    ys = (y - ybar) / sdy
    b = beta[active] * sd[active] / sdy
    assert np.allclose(beta[~active], 0.0)
    assert abs(intercept - (ybar - beta @ mu)) < 1e-8
    grad = xs.T @ (ys - xs @ b) / len(y) - lam * (1 - alpha) * b
    worst = 0.0
    for g, v in zip(grad, b):
        if abs(v) > 1e-10:
            worst = max(worst, abs(g - lam * alpha * np.sign(v)))
        else:
            worst = max(worst, abs(g) - lam * alpha)
    return worst


def test_consumption_fits_are_optimal(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    encoded = jobs.consumption_features_encoded(spark, tables).toPandas()
    fitted = {r.model_key: r for r in jobs.fleet_consumption_training(spark, tables).collect()}
    assert set(fitted) == set(encoded["inst"])
    for inst, rows in list(encoded.groupby("inst"))[:6]:
        fit = fitted[inst]
        assert list(fit.feature_names) == list(rows["feature_names"].iloc[0])
        assert fit.n_rows == len(rows)
        x = np.array(rows["features"].tolist(), dtype=float)
        y = rows["label"].to_numpy(float)
        assert _kkt_violation(x, y, fit.intercept, np.array(fit.weights), 0.3, 0.8) < 1e-7


def test_generation_fit_is_optimal(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    encoded = jobs.generation_features_encoded(spark, tables).toPandas()
    fit = jobs.generation_model_training(spark, tables).collect()[0]
    x = np.array(encoded["features"].tolist(), dtype=float)
    y = encoded["label"].to_numpy(float)
    assert fit.n_rows == len(y)
    assert _kkt_violation(x, y, fit.intercept, np.array(fit.weights), 0.3, 0.01) < 1e-7


def test_planted_signal_is_recovered(spark):
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(2000):
        ts = t0 + dt.timedelta(hours=i)
        a24, a1, a7 = (float(v) for v in rng.uniform(0, 3, 3))
        y = 0.5 + 2.0 * a1 + (1.5 if ts.hour == 18 else 0.0) + float(rng.normal(0, 0.01))
        rows.append(("s", ts, ts.hour, y, ts.strftime("%a"), a24, a1, a7))
    df = spark.createDataFrame(rows, "inst string, hour_ts timestamp, hour int, consumed double, "
                                     "weekday string, avg_24 double, avg_1 double, avg_7d double")
    fit = models.train_consumption_models(df, penalty=(0.001, 0.5)).collect()[0]
    w = dict(zip(fit.feature_names, fit.weights))
    assert abs(w["avg_1"] - 2.0) < 0.05
    assert abs(w["hour=18"] - w["hour=17"] - 1.5) < 0.1
    assert abs(w["avg_24"]) < 0.05


def test_sky_state_index_ties(spark):
    hist = spark.createDataFrame([(i, s) for i, s in enumerate(["b", "a", "b", "a", "c", None, "B"])],
                                 "obs_id long, nub string")
    got = [(r.nub, r.n, r.idx) for r in models.sky_state_index(hist).orderBy("idx").collect()]
    assert got == [("a", 2, 0), ("b", 2, 1), ("B", 1, 2), ("c", 1, 3)]


def test_hour_text(spark):
    df = spark.createDataFrame([(" 7",), ("07",), ("7.0",), ("n/a",), (None,)], "h string")
    assert [r.v for r in df.select(models.parse_hour_text(F.col("h")).alias("v")).collect()] == \
        [7, 7, 7, None, None]
