"""Weather, price and inverter rules on small made-up responses."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from heliogrid.functions.weather import altitude_band, clean_measure, price_level
from heliogrid.operators import inverter, price_model, weather
from heliogrid.sources import payloads

T = dt.datetime(2024, 3, 4, 12)


def test_scalar_rules(spark):
    alts = [49, 50, 51, 150, 300, 600, 700, 800, 900, 901]
    df = spark.createDataFrame([(a,) for a in alts], "a int")
    assert [r.b for r in df.select(altitude_band(F.col("a")).alias("b")).collect()] == list("a0bcde0e0f")
    texts = spark.createDataFrame([("Ip",), ("lp",), ("Acum",), ("1,5",), ("-3,2",), (None,), ("x",)], "t string")
    assert [r.v for r in texts.select(clean_measure(F.col("t")).alias("v")).collect()] == \
        [0.0, 0.0, 0.0, 1.5, -3.2, None, None]
    prices = spark.createDataFrame([(59.9,), (60.0,), (9.9,), (-5.0,), (-15.0,), (None,)], "p double")
    assert [r.v for r in prices.select(price_level(F.col("p")).alias("v")).collect()] == \
        ["5", "6", "0", "0", "-1", None]


def test_forecast_alignment(spark):
    # A municipality forecast made up for the test: period 11 lacks most measures,
    # and period 10 has two wind entries.
    body = json.dumps([{"prediccion": {"dia": [{
        "fecha": "2024-03-04",
        "estadoCielo": [{"periodo": "10", "value": "11"}, {"periodo": "11", "value": "12"}],
        "humedadRelativa": [{"periodo": "10", "value": "60"}],
        "nieve": [{"periodo": "10", "value": "0"}],
        "precipitacion": [{"periodo": "10", "value": "0"}],
        "sensTermica": [{"periodo": "10", "value": "14"}],
        "temperatura": [{"periodo": "10", "value": "15"}],
        "vientoAndRachaMax": [{"periodo": "10", "direccion": "N", "velocidad": "5"},
                              {"periodo": "10", "value": "25"}]}]}}])
    raw = spark.createDataFrame([("m1", T, body), ("m2", T, '{"estado": 404}')],
                                "source_id string, fetched_at timestamp, body string")
    rows = payloads.forecast_payloads(raw).collect()
    assert sorted((r.periodo, r.racha or "") for r in rows) == [(10, ""), (10, "25")]
    assert {r.fecha for r in rows} == {dt.date(2024, 3, 4)}
    assert [r.source_id for r in payloads.forecast_rejects(raw).collect()] == ["m2"]


def test_inverter_flows_and_wide(spark):
    # Portal statistics made up for the test, with a malformed series and a
    # case-colliding pair of codes.
    body = json.dumps({"success": True, "records": {
        "Bc": [[1709546400000, 0.5]], "Gb": [[1709546400000, 1.0], [1709547300000, 2.0]],
        "gb": [[1709547300000, 3.0]], "Pv": False}})
    raw = spark.createDataFrame(
        [("s1", T, "kwh", body), ("s1", T, "kwh", body),
         ("s1", T, "kwh", '{"success": false, "errors": "Site not found"}')],
        "source_id string, fetched_at timestamp, kind string, body string")
    flows = payloads.inverter_flows(raw)
    assert flows.count() == 4
    wide = {r.ts: r for r in inverter.inverter_wide(flows).collect()}
    first, second = wide[dt.datetime(2024, 3, 4, 10, 0)], wide[dt.datetime(2024, 3, 4, 10, 15)]
    assert (first.Bc, first.Gb, first.gb_lc) == (0.5, 1.0, None)
    assert (second.Gb, second.gb_lc, second.Bc) == (2.0, 3.0, None)
    rejects = {(r.code, r.reason) for r in payloads.inverter_rejects(raw).collect()}
    assert rejects == {("Pv", "malformed_code"), (None, "failed_response")}


def test_inverter_latest_fetch_wins(spark):
    def body(v):
        return json.dumps({"success": True, "records": {"Gb": [[1709546400000, v]]}})
    raw = spark.createDataFrame(
        [("s1", T, "kwh", body(1.0)), ("s1", T + dt.timedelta(hours=1), "kwh", body(0.5))],
        "source_id string, fetched_at timestamp, kind string, body string")
    assert [r.value for r in payloads.inverter_flows(raw).collect()] == [0.5]


def test_classifier_scoring(spark):
    eye = [[1.0, 0.0], [0.0, 1.0]]
    weights = spark.createDataFrame(
        [(1, eye, [0.0, 0.0], ["Aprec", "Atmax"], "relu"), (2, eye, [0.0, 0.0], None, "relu"),
         (3, eye, [0.0, 0.0], None, "none")],
        "layer int, weights array<array<double>>, bias array<double>, feature_names array<string>, "
        "activation string")
    feats = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "z", "4", [-1.0, 2.0]), (dt.date(2024, 1, 2), "z", "4", [3.0, 3.0]),
         (dt.date(2024, 1, 3), "z", "4", [1.0]), (dt.date(2024, 1, 4), "z", "4", [1.0, None])],
        "day date, geo_name string, price_level string, features array<double>")
    got = [r.predicted_level for r in price_model.score_price_level(feats, weights).orderBy("day").collect()]
    assert got == [1, 0, None, None]


def test_weather_wide_order(spark):
    weights = spark.createDataFrame([(1, ["BTmax", "Aprec", "Ctmin"])],
                                    "layer int, feature_names array<string>")
    long = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "A", "prec", "Aprec", 1.0), (dt.date(2024, 1, 1), "B", "tmax", "BTmax", 2.0),
         (dt.date(2024, 1, 1), "D", "tmax", "Dtmax", 9.0), (dt.date(2024, 1, 2), "D", "tmax", "Dtmax", 9.0)],
        "fecha date, provincia string, variable string, feature string, value double")
    rows = {r.day: r for r in weather.weather_wide(long, weights).collect()}
    assert rows[dt.date(2024, 1, 1)].features == [2.0, 1.0, None]
    assert rows[dt.date(2024, 1, 1)].n_present == 2
    assert rows[dt.date(2024, 1, 2)].features == [None, None, None]
