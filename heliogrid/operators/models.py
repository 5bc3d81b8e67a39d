"""Linear models of the fleet: the consumption model per installation and the
fleet-wide generation model, fitted by elastic net.

Both models have two one-hot categorical inputs and up to three numeric ones,
so the normal equations depend only on per-cell moments: for every model and
pair of categories, the row count and the sums of the label, the numeric
features, their products and squares.  Spark computes those moments with
decomposable aggregates (combined map-side, so a very busy installation or a
repeated observation never concentrates raw rows in one task); a grouped
pandas step then solves each model by coordinate descent on at most a few
hundred cells.  The fit minimises

    (1/2n) * sum((y - b - x.beta)^2) + lam * (alpha * |beta|_1 + (1 - alpha)/2 * |beta|^2)

on features and label standardised by their population deviations, then maps
the coefficients back to original units; constant features get 0.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Penalties of the two models: (regularisation strength, L1 share).
CONSUMPTION_PENALTY = (0.3, 0.8)
GENERATION_PENALTY = (0.3, 0.01)
CONSUMPTION_NUMERIC = ("avg_24", "avg_1", "avg_7d")
GENERATION_KEY = "generation"

FIT_SCHEMA = ("model_key string, intercept double, feature_names array<string>, "
              "weights array<double>, n_rows bigint")


# --- category indexing --------------------------------------------------------------

def sky_state_index(history: DataFrame) -> DataFrame:
    """Sky states by frequency (ties by code point), idx from 0, over non-null ``nub``.

    The distinct states form a small dictionary, so ranking them in one
    window partition is cheap.
    """
    counts = history.where(F.col("nub").isNotNull()).groupBy("nub").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("nub"))
    return counts.select("nub", "n", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def parse_hour_text(text: Column) -> Column:
    """Hour of day from text such as '7', '07' or '7.0' (white space trimmed)."""
    number = F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double")
    return number.try_cast("int")


def generation_training_rows(history: DataFrame) -> DataFrame:
    """Observations with a readable hour, a sky state and an output; repeats count."""
    hour = parse_hour_text(F.col("hora"))
    return (history.select("obs_id", hour.alias("hour"), F.col("nub").alias("sky"),
                           F.col("out").alias("label"))
            .where(F.col("hour").isNotNull() & F.col("sky").isNotNull() & F.col("label").isNotNull()))


def consumption_training_rows(features: DataFrame) -> DataFrame:
    """Feature rows with no null among the label, weekday, hour and averages."""
    needed = ["consumed", "weekday", "hour", *CONSUMPTION_NUMERIC]
    cond = None
    for c in needed:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.where(cond)


def _dummies(value: Column, levels: Column) -> Column:
    return F.transform(levels, lambda lv: F.when(value == lv, F.lit(1.0)).otherwise(F.lit(0.0)))


def _hour_levels(max_hour: Column) -> Column:
    return F.when(max_hour > 0, F.sequence(F.lit(0), max_hour - 1)).otherwise(
        F.array().cast("array<int>"))


def generation_features_encoded(history: DataFrame) -> DataFrame:
    """Dense vectors of the generation model: sky dummies (highest idx left out), hour dummies."""
    rows = generation_training_rows(history)
    index = sky_state_index(history)
    kept_states = (index.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("idx", "nub"))).alias("states"))
        .select(F.lit(1).alias("_k"),
                F.transform(F.slice("states", 1, F.greatest(F.size("states") - 1, F.lit(0))),
                            lambda s: s["nub"]).alias("sky_levels")))
    max_hour = rows.groupBy().agg(F.max("hour").alias("max_hour")).select(
        F.lit(1).alias("_k"), "max_hour")
    levels = kept_states.join(max_hour, "_k")
    encoded = rows.withColumn("_k", F.lit(1)).join(F.broadcast(levels), "_k")
    features = F.concat(_dummies(F.col("sky"), F.col("sky_levels")),
                        _dummies(F.col("hour"), _hour_levels(F.col("max_hour"))))
    return encoded.select("obs_id", "hour", "label", features.alias("features"))


def consumption_features_encoded(features: DataFrame) -> DataFrame:
    """Each installation's training rows as the dense vectors its model is fitted on.

    One shuffle by installation serves every step: the weekday frequency order
    and the highest hour are window aggregates over the installation's rows (at
    most one per hour of its history), so the rows are read once.
    """
    rows = consumption_training_rows(features).repartition("inst")
    per_day = Window.partitionBy("inst", "weekday")
    per_inst = Window.partitionBy("inst")
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(per_day))
    order = F.sort_array(F.collect_set(
        F.struct((-F.col("_n")).alias("neg"), F.col("weekday").alias("d"))).over(per_inst))
    levels = counted.withColumns({
        "_order": F.transform(order, lambda s: s["d"]),
        "_max_hour": F.max("hour").over(per_inst),
    })
    wd = F.slice("_order", 1, F.greatest(F.size("_order") - 1, F.lit(0)))
    hours = _hour_levels(F.col("_max_hour"))
    features_col = F.concat(_dummies(F.col("weekday"), wd), _dummies(F.col("hour"), hours),
                            F.array(*[F.col(c).cast("double") for c in CONSUMPTION_NUMERIC]))
    names = F.concat(F.transform(wd, lambda d: F.concat(F.lit("weekday="), d)),
                     F.transform(hours, lambda h: F.concat(F.lit("hour="), h.cast("string"))),
                     F.array(*[F.lit(c) for c in CONSUMPTION_NUMERIC]))
    return levels.select("inst", "hour_ts", F.col("consumed").cast("double").alias("label"),
                         names.alias("feature_names"), features_col.alias("features"))


# --- moments ------------------------------------------------------------------------

def cell_moments(rows: DataFrame, key: Column, cat_a: str, cat_b: str, label: str,
                 numeric: Sequence[str] = ()) -> DataFrame:
    """Per model key and category pair: count and sums of label, numerics and products."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("sy"),
            F.sum(F.col(label) * F.col(label)).alias("syy")]
    for i, a in enumerate(numeric):
        aggs.append(F.sum(F.col(a)).alias(f"s{i}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"sy{i}"))
        for j, b in enumerate(numeric):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}"))
    return (rows.groupBy(key.alias("model_key"), F.col(cat_a).cast("string").alias("cat_a"),
                         F.col(cat_b).cast("int").alias("cat_b"))
            .agg(*aggs))


# --- solver (runs inside the grouped pandas step) -------------------------------------

def _soft(z: float, gamma: float) -> float:
    if z > gamma:
        return z - gamma
    if z < -gamma:
        return z + gamma
    return 0.0


def elastic_net_from_moments(n_rows: float, sx: np.ndarray, sxx: np.ndarray, sxy: np.ndarray,
                             sy: float, syy: float, lam: float, alpha: float,
                             tol: float = 1e-13, max_sweeps: int = 200000):
    """Coordinate descent on the standardised normal equations; returns (intercept, weights)."""
    n = float(n_rows)
    mean = sx / n
    ybar = sy / n
    cov = sxx / n - np.outer(mean, mean)
    cov_y = sxy / n - mean * ybar
    var = np.clip(np.diag(cov).copy(), 0.0, None)
    sd = np.sqrt(var)
    var_y = max(syy / n - ybar * ybar, 0.0)
    sd_y = np.sqrt(var_y)
    p = len(sx)
    beta = np.zeros(p)
    scale = max(1.0, float(np.max(np.abs(mean))) if p else 1.0)
    active = sd > 1e-12 * scale
    if sd_y > 1e-300 and active.any():
        idx = np.flatnonzero(active)
        s = sd[idx]
        corr = cov[np.ix_(idx, idx)] / np.outer(s, s)
        cy = cov_y[idx] / (s * sd_y)
        u = np.zeros(len(idx))
        l1, l2 = lam * alpha, lam * (1.0 - alpha)
        for _ in range(max_sweeps):
            largest = 0.0
            for k in range(len(idx)):
                rho = cy[k] - corr[k] @ u + corr[k, k] * u[k]
                new = _soft(rho, l1) / (corr[k, k] + l2)
                largest = max(largest, abs(new - u[k]))
                u[k] = new
            if largest < tol:
                break
        beta[idx] = u * sd_y / s
    intercept = ybar - float(beta @ mean)
    return intercept, beta


def _fit_group(cells: pd.DataFrame, lam: float, alpha: float, a_prefix: str,
               numeric: int) -> pd.DataFrame:
    """Fit one model from its cells (pandas, inside ``applyInPandas``).

    The first category is one-hot encoded in the order of ``levels``, if the cells have that
    column, else in descending frequency order (ties by code point), without its last level;
    the hour over 0..max without max.
    """
    key = cells["model_key"].iloc[0]
    n_a = cells.groupby("cat_a")["n"].sum()
    ranked = list(cells["levels"].iloc[0]) if "levels" in cells else sorted(n_a.index, key=lambda v: (-n_a[v], v))
    a_levels = ranked[:-1]
    max_b = int(cells["cat_b"].max())
    b_levels = list(range(max_b))
    names = ([f"{a_prefix}={v}" for v in a_levels] + [f"hour={h}" for h in b_levels]
             + list(CONSUMPTION_NUMERIC[:numeric]))
    p_d = len(a_levels) + len(b_levels)
    p = p_d + numeric
    sx, sxx, sxy = np.zeros(p), np.zeros((p, p)), np.zeros(p)
    a_pos = {v: i for i, v in enumerate(a_levels)}
    for row in cells.itertuples(index=False):
        d = np.zeros(p_d)
        if row.cat_a in a_pos:
            d[a_pos[row.cat_a]] = 1.0
        if row.cat_b < max_b:
            d[len(a_levels) + row.cat_b] = 1.0
        s = np.array([getattr(row, f"s{i}") for i in range(numeric)], dtype=float)
        pm = np.zeros((numeric, numeric))
        for i in range(numeric):
            for j in range(i, numeric):
                pm[i, j] = pm[j, i] = getattr(row, f"p{i}_{j}")
        q = np.array([getattr(row, f"sy{i}") for i in range(numeric)], dtype=float)
        sx[:p_d] += row.n * d
        sx[p_d:] += s
        sxx[:p_d, :p_d] += row.n * np.outer(d, d)
        sxx[:p_d, p_d:] += np.outer(d, s)
        sxx[p_d:, :p_d] += np.outer(s, d)
        sxx[p_d:, p_d:] += pm
        sxy[:p_d] += row.sy * d
        sxy[p_d:] += q
    n_rows = int(cells["n"].sum())
    intercept, beta = elastic_net_from_moments(n_rows, sx, sxx, sxy, float(cells["sy"].sum()),
                                               float(cells["syy"].sum()), lam, alpha)
    return pd.DataFrame({"model_key": [key], "intercept": [intercept], "feature_names": [names],
                         "weights": [beta.tolist()], "n_rows": [n_rows]})


def fit_from_moments(moments: DataFrame, penalty: tuple[float, float], a_prefix: str,
                     numeric: int) -> DataFrame:
    """One fitted model row per model key of the cell moments."""
    lam, alpha = penalty

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        return _fit_group(cells, lam, alpha, a_prefix, numeric)

    return moments.groupBy("model_key").applyInPandas(fit, FIT_SCHEMA)


# --- the two trainings --------------------------------------------------------------

def train_consumption_models(features: DataFrame, penalty=CONSUMPTION_PENALTY) -> DataFrame:
    """One elastic-net consumption model per installation with training rows."""
    rows = consumption_training_rows(features)
    moments = cell_moments(rows, F.col("inst"), "weekday", "hour", "consumed", CONSUMPTION_NUMERIC)
    return fit_from_moments(moments, penalty, "weekday", len(CONSUMPTION_NUMERIC))


def train_generation_model(history: DataFrame, penalty=GENERATION_PENALTY) -> DataFrame:
    """The fleet-wide generation model from every usable observation.

    Sky states are encoded in the order of :func:`sky_state_index`, which also counts
    observations without a usable hour or output.
    """
    rows = generation_training_rows(history)
    order = sky_state_index(history).agg(F.sort_array(F.collect_list(F.struct("idx", "nub"))).alias("s"))
    levels = order.select(F.lit(1).alias("_k"), F.col("s.nub").alias("levels"))
    moments = cell_moments(rows, F.lit(GENERATION_KEY), "sky", "hour", "label").withColumn("_k", F.lit(1)).join(
        F.broadcast(levels), "_k").drop("_k")
    return fit_from_moments(moments, penalty, "sky", 0)


def installations_without_training_rows(installations: DataFrame, features: DataFrame) -> DataFrame:
    """Installations that cannot be trained, to report instead of failing the fleet."""
    usable = consumption_training_rows(features).select("inst").distinct()
    return (installations.select("inst").join(usable, "inst", "left_anti")
            .withColumn("reason", F.lit("no_usable_rows")))


def as_stored_models(fitted: DataFrame, kind: str, trained_at: Column | None = None) -> DataFrame:
    """Fitted rows in the model store layout, with a fresh model uid."""
    uid = F.concat(F.lit("linReg_"), F.substring(F.sha2(F.concat_ws(
        "|", F.col("model_key"), F.current_timestamp().cast("string")), 256), 1, 12))
    return fitted.select("model_key", F.lit(kind).alias("kind"), uid.alias("model_uid"),
                         "intercept", "feature_names", "weights",
                         (trained_at if trained_at is not None else F.current_timestamp())
                         .alias("trained_at"))
