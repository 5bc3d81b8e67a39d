"""The weather-to-price-level chain on small landed tables where every feature is present."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from heliogrid.operators import payload_jobs_sql
from heliogrid.plans import jobs
from tests.support import duckdb_frame, frame_differences

MEASURES = ("prec", "presMax", "presMin", "sol", "tmax", "tmin", "velmedia")


def _station(day: str, code: str, province: str, shift: float) -> dict:
    # A station day made up for the test, with every field present.
    values = {"prec": "1,5", "presMax": "950,1", "presMin": "940,2", "sol": "7,3",
              "tmax": f"{20 + shift:.1f}".replace(".", ","), "tmin": "5,0", "velmedia": "3,4"}
    return {"fecha": day, "indicativo": code, "nombre": f"ST {code}", "provincia": province,
            "altitud": "120", "tmed": "12,0", "tmin": values["tmin"], "horatmin": "05:00",
            "tmax": values["tmax"], "horatmax": "15:00", "dir": "10", "velmedia": values["velmedia"],
            "racha": "9,1", "horaracha": "12:00", "sol": values["sol"], "presMax": values["presMax"],
            "horaPresMax": "10", "presMin": values["presMin"], "horaPresMin": "Varias",
            "prec": values["prec"]}


def _land(folder: str) -> None:
    fetched = dt.datetime(2017, 10, 3, tzinfo=dt.timezone.utc)
    stations = [_station(day, code, prov, shift) for day, shift in (("2017-10-01", 0.0), ("2017-10-02", 9.0))
                for code, prov in (("1A", "ALTA"), ("2B", "BAJA"))]
    bodies = [json.dumps([s for s in stations if s["fecha"] == d]) for d in ("2017-10-01", "2017-10-02")]
    pq.write_table(pa.table({"source_id": ["s", "s"], "fetched_at": [fetched, fetched], "body": bodies}),
                   os.path.join(folder, "station_responses.parquet"))
    prices = {"indicator": {"values": [
        {"value": v, "datetime": f"{d}T12:00:00.000+02:00", "datetime_utc": f"{d}T10:00:00Z",
         "geo_id": 1, "geo_name": "Zone Z"} for d, v in (("2017-10-01", 55.0), ("2017-10-02", 71.5))]}}
    pq.write_table(pa.table({"source_id": ["p"], "fetched_at": [fetched], "body": [json.dumps(prices)]}),
                   os.path.join(folder, "price_responses.parquet"))
    names = [f"{p}{m}" for p in ("ALTA", "BAJA") for m in MEASURES]
    w1 = [[0.01 * (i + 1) if j % 2 == 0 else -0.002 * j for j in range(14)] for i in range(3)]
    w1[2][4] = 0.5  # unit 2 reacts to ALTA tmax
    w2 = [[1.0, 0.0, -1.0], [0.0, 1.0, 2.0]]
    w3 = [[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]]
    weights = pa.table({
        "layer": pa.array([1, 2, 3], pa.int32()),
        "weights": [w1, w2, w3], "bias": [[0.0, 0.1, -9.0], [0.0, 0.0], [0.0, 0.0, 0.0]],
        "feature_names": [names, None, None], "activation": ["relu", "relu", "none"]})
    pq.write_table(weights, os.path.join(folder, "nn_weights.parquet"))


def test_scoring_chain_matches_statement(spark, scratch_dir):
    _land(scratch_dir)
    features = jobs.price_level_features(spark, scratch_dir).orderBy("day").collect()
    assert [r.price_level for r in features] == ["5", "7"]
    assert all(len(r.features) == 14 and None not in r.features for r in features)
    scored = jobs.price_level_scoring(spark, scratch_dir)
    levels = [r.predicted_level for r in scored.orderBy("day").collect()]
    layers = {r.layer: r for r in spark.read.parquet(os.path.join(scratch_dir, "nn_weights.parquet")).collect()}

    def forward(x):
        h = np.array(x, dtype=float)
        for n in (1, 2, 3):
            h = np.array(layers[n].weights) @ h + np.array(layers[n].bias)
            if layers[n].activation == "relu":
                h = np.maximum(h, 0.0)
        return int(np.argmax(h))

    assert levels == [forward(r.features) for r in features]
    expected = duckdb_frame(payload_jobs_sql.PRICE_LEVEL_SCORING_SQL, scratch_dir)
    assert frame_differences(scored.toPandas(), expected, ["day", "geo_name"]) == []
