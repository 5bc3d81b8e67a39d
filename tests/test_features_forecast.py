"""Trailing averages, the consumption forecast and its map, and the plan inputs."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 1, 1)


def _hourly(spark, values, inst="site"):
    return spark.createDataFrame(
        [(inst, T0 + dt.timedelta(hours=i), (T0 + dt.timedelta(hours=i)).hour, float(v), 1.0, 1)
         for i, v in enumerate(values)],
        "inst string, hour_ts timestamp, hour int, consumed double, generated double, n_readings long")


def test_plan_follows_forecasts_and_balances(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from heliogrid.plans import jobs

    tables = os.path.join(data_root, "sf0.01")
    plan = jobs.fleet_energy_plan(spark, tables)
    fc = jobs.consumption_forecast(spark, tables)
    gen = jobs.generation_forecast(spark, tables)
    pick = jobs.cloud_forecast_pick(spark, tables)
    rows = (plan.join(fc.select("inst", "hour_ts", "consumed_forecast"), ["inst", "hour_ts"])
            .join(pick, "inst")
            .join(gen.select("forecast_id", "hour", F.col("gen").alias("g")), ["forecast_id", "hour"], "left")
            .collect())
    assert len(rows) == plan.count() == fc.count()
    for r in rows:
        assert abs(r.consm - r.consumed_forecast) < 1e-12
        assert abs(r.gen - (r.g if r.forecast_id is not None else 0.0)) < 1e-12
        if r.excess == 0:
            assert abs(r.gen + r.pool - r.consm - r.bat_delta) < 1e-9
    per_inst = plan.groupBy("inst").count().collect()
    assert all(c["count"] == 24 for c in per_inst)
