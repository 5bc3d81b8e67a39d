"""Jobs that store or export their result, and upserts that were interrupted."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from heliogrid.operators import price_model
from heliogrid.plans import jobs
from heliogrid.sources import sinks


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_next_upsert_finishes_an_interrupted_one(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "store")
    schema = "k string, part string, v double"
    sinks.upsert(spark, spark.createDataFrame([("a", "p", 1.0), ("b", "p", 2.0), ("c", "q", 3.0)], schema),
                 path, ["k"], "part")

    def stops_halfway(df, target, partition_col, **options):
        shutil.rmtree(os.path.join(target, "part=p"))
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_partitioned", stops_halfway)
        with pytest.raises(RuntimeError):
            sinks.upsert(spark, spark.createDataFrame([("a", "p", 10.0)], schema), path, ["k"], "part")
    sinks.upsert(spark, spark.createDataFrame([("d", "q", 4.0)], schema), path, ["k"], "part")
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect())
    assert rows == [("a", 10.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)]


def _same_rows(left, right):
    return left.columns == right.columns and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_stores_hold_what_the_jobs_return(spark, tables, scratch_dir):
    plan_store, state_store, model_store = (os.path.join(scratch_dir, n) for n in ("plan", "state", "models"))
    plan = jobs.run_fleet_energy_plan(spark, tables, plan_store)
    assert plan.count() == spark.read.parquet(plan_store).count() == jobs.fleet_energy_plan(spark, tables).count()

    jobs.run_hourly_state_upsert(spark, tables, state_store)
    again = jobs.run_hourly_state_upsert(spark, tables, state_store)
    merged = jobs.hourly_state_merge(spark, tables)
    assert _same_rows(again.select("inst", "event_time", "event_hour"), merged.select("inst", "event_time", "event_hour"))

    consumption = jobs.run_consumption_training(spark, tables, model_store)
    jobs.run_generation_training(spark, tables, model_store)
    kinds = {r["kind"]: r["count"] for r in spark.read.parquet(model_store).groupBy("kind").count().collect()}
    assert kinds == {"consumption": consumption.count(), "generation": 1}


@pytest.mark.parametrize("export", [jobs.export_price_backfill, jobs.export_station_days,
                                    jobs.export_weather_forecasts, jobs.export_inverter_flows])
def test_exports_hold_what_the_jobs_return(spark, tables, scratch_dir, export):
    rows = export(spark, tables, scratch_dir)
    exported = spark.read.option("header", True).option("multiLine", True).csv(scratch_dir).drop("run")
    assert exported.count() == rows.count()
    if rows.count():
        assert exported.columns == rows.columns


def test_trained_classifier_takes_raw_features(spark):
    """Made-up days: the level follows a small change of a pressure near 950."""
    rows = [(dt.date(2024, 1, 1), "z", "high" if i % 2 else "low", [950.0 + (i % 2), 3.0, None if i % 5 else 1.0])
            for i in range(60)]
    features = spark.createDataFrame(rows, "day date, geo_name string, price_level string, features array<double>")
    network = price_model.train_price_level(features, hidden=(4, 3))
    labels = network.first()["labels"]
    complete = features.where("NOT exists(features, v -> v IS NULL)")
    scored = price_model.score_price_level(complete, network).collect()
    assert scored and all(labels[r["predicted_level"]] == r["price_level"] for r in scored)
