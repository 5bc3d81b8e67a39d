"""Replayed forecasts, model versions and solar output by place."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from heliogrid.operators import evaluation_sql, local_solar, models
from heliogrid.operators.evaluation import model_drift, replayed_forecasts
from heliogrid.plans import jobs
from heliogrid.sources import telemetry
from tests.support import duckdb_frame, frame_differences

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
MODEL = "model_key string, kind string, model_uid string, intercept double, feature_names array<string>, weights array<double>"
WEIGHTS = ["weekday=Mon", "hour=3", "avg_24", "avg_1", "avg_7d"], [0.5, 0.25, 0.3, 0.2, 0.4]


def test_equal_models_do_not_drift(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    stored = jobs.energy_models(spark, tables)
    rows = model_drift(jobs.consumption_features(spark, tables), stored, stored).collect()
    assert rows and all(r["mean_abs_change"] == r["max_abs_change"] == 0 for r in rows)


def test_drift_compares_with_the_version_stored_before(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    drift = jobs.model_drift(spark, tables).toPandas()
    assert len(drift) and (drift["mean_abs_change"] > 0).all()
    # The retrained model minimises the squared error, so it beats the stored one on most installations.
    assert (drift["retrained_mae"] < drift["previous_mae"]).mean() > 0.5
    expected = duckdb_frame(evaluation_sql.PREVIOUS_MODEL_ERROR_SQL, tables).merge(drift[["inst"]], on="inst")
    assert frame_differences(drift[list(expected.columns)], expected, ["inst"]) == []


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_generation_features_follow_the_sky_index(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    names = jobs.generation_model_training(spark, tables).first()["feature_names"]
    index = [r["nub"] for r in jobs.sky_state_index(spark, tables).orderBy("idx").collect()]
    assert [n for n in names if n.startswith("sky=")] == [f"sky={nub}" for nub in index[:-1]]


def test_output_takes_the_newest_sky_of_its_place(spark):
    day = START.date()
    weather = spark.createDataFrame([
        (" Vega", day, 10, "11", START), ("VEGA", day, 10, "15", START + HOUR), ("vega", day, 10, "13n", START + HOUR),
        ("vega", day, 11, "", START + HOUR), ("véga", day, 10, "99", START + HOUR), (None, day, 10, "98", START + HOUR),
        ("vega", day, 12, "12", START)], "nombre string, fecha date, periodo int, nubosidad string, fetched_at timestamp")
    skies = local_solar.forecast_skies(weather)
    readings = spark.createDataFrame([
        (1, "a", "vega ", START + 10 * HOUR, 1.0, START), (2, "a", "Vega", START + 10.5 * HOUR, None, START),
        (3, "a", "Vega", START + 10.2 * HOUR, -0.25, START), (4, "a", "vega", START + 12 * HOUR, None, START),
        (5, "b", None, START + 10 * HOUR, 3.0, START), (6, "c", "elsewhere", START + 10 * HOUR, 3.0, START)],
        "msg_id long, inst string, location string, event_time timestamp, generated double, received_at timestamp")
    built = local_solar.output_under_skies(readings, skies).collect()
    assert [(r["inst"], r["place"], r["hora"], r["nub"], r["out"]) for r in built] == [("a", "vega", 10, "13n", 0.75)]

    model = spark.createDataFrame([("generation", "generation", "u", 1.0, ["sky=13n", "hour=10"], [2.0, -4.0])], MODEL)
    places = local_solar.installation_places(readings)
    # The hour that only the older forecast covers is not part of the newest one.
    assert [tuple(r)[2:] for r in local_solar.local_forecast(places, skies, model).collect()] == [(10, "13n", 0.0)]
    gaps = local_solar.places_without_forecast(readings.select("inst").distinct(), places, skies).collect()
    assert {(r["inst"], r["reason"]) for r in gaps} == {("b", "no_place"), ("c", "no_forecast")}


def test_generation_model_recovers_sky_and_hour(spark):
    """Made-up output that depends on the sky; the penalty only shrinks it."""
    history = spark.createDataFrame([(i, str(h), sky, base + (h == 12)) for i in range(20) for h in (9, 12, 13)
                                     for sky, base in (("clear", 5.0), ("fog", 1.0), ("rain", 0.0))][:-3],
                                    "obs_id long, hora string, nub string, out double")
    fitted = models.train_generation_model(history).first()
    weights = dict(zip(fitted["feature_names"], fitted["weights"]))
    assert list(weights)[:2] == ["sky=clear", "sky=fog"] and weights["sky=clear"] > 3 > weights["sky=fog"]


def test_only_a_top_level_text_is_an_installation_id(spark):
    """Made-up messages with ids of other types, and other ids nested elsewhere."""
    bodies = ['{"guid": 12, "eventTime": "2024-03-04 10:00:00", "diag": {"guid": "x"}}',
              '{"guid": "12", "eventTime": "2024-03-04 10:00:00"}', '{"guid": true, "eventTime": "2024-03-04 10:00:00"}',
              '{"guid": {"guid": "x"}, "eventTime": "2024-03-04 10:00:00"}', '{"guid": "{x}", "eventTime": "2024-03-04 10:00:00"}',
              '{"guid": null, "eventTime": "2024-03-04 10:00:00"}']
    raw = spark.createDataFrame([(i, START, body) for i, body in enumerate(bodies)], "msg_id long, received_at timestamp, body string")
    found = {r["msg_id"]: (r["inst"], r["reason"]) for r in telemetry.parse_messages(raw).collect()}
    assert found == {0: (None, "missing_guid"), 1: ("12", None), 2: (None, "missing_guid"),
                     3: (None, "missing_guid"), 4: ("{x}", None), 5: (None, "missing_guid")}


def test_replayed_forecasts_are_scored_by_compiled_code(spark):
    """Spark interprets functions over arrays, and Java any method of more than 8,000 bytes."""
    hourly = spark.createDataFrame([("a", START, 1.0)], "inst string, hour_ts timestamp, consumed double")
    fitted = spark.createDataFrame([("a", "consumption", "u", 1.0, *WEIGHTS)], MODEL)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = replayed_forecasts(hourly, fitted)._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    scoring = [part for part in code.split("== Subtree")[1:] if "Generate explode" in part]
    assert scoring and all(int(re.search(r"maxMethodCodeSize:(\d+)", part)[1]) < 8000 for part in scoring)
    assert not any("lambda" in part.split("Generated code:")[0] for part in scoring)
