"""Scans, appends, model loading and filters on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from heliogrid.functions.timekeys import day_key
from heliogrid.operators import energy
from heliogrid.sources import sinks, tables

T0 = dt.datetime(2024, 3, 4)


def test_csv_scan_decimal_comma(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stations.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('indicativo,nombre,prec,altitud\n0000A,"PESALLA, NORTE","1,5",566\n0001B,ÑAÑA,Ip,47\n')
    rows = tables.csv_scan(spark, path, {"indicativo": "string", "nombre": "string", "prec": "double",
                                         "altitud": "int"}, decimal_comma=True).collect()
    assert [(r.nombre, r.prec, r.altitud) for r in rows] == [("PESALLA, NORTE", 1.5, 566), ("ÑAÑA", None, 47)]


def test_json_scan_and_views(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history.json")
    with open(path, "w") as out:
        out.write('{"hora": "7", "nub": "clear", "out": 1.5}\n{"hora": "8", "nub": "rain"}\n')
    df = tables.json_scan(spark, path, "hora string, nub string, out double")
    tables.register_views(spark, {"generation_history_view": df})
    got = spark.sql("SELECT count(*) AS n, sum(out) AS s FROM generation_history_view").collect()[0]
    assert (got.n, got.s) == (2, 1.5)


def test_archive_append_and_batches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    a = spark.createDataFrame([(1, "s", T0)], "msg_id long, inst string, event_time timestamp")
    b = spark.createDataFrame([(2, "t", T0, 0.5)], "msg_id long, inst string, event_time timestamp, consumed double")
    sinks.archive_append(a, path, ["inst"])
    sinks.archive_append(a.withColumn("msg_id", F.lit(3)), path, ["inst"])
    assert spark.read.parquet(path).count() == 2
    both = sinks.append_batches(a, b).orderBy("msg_id").collect()
    assert [r.consumed for r in both] == [None, 0.5]


def test_load_models_for_installations(spark, scratch_dir):
    path = os.path.join(scratch_dir, "models")
    spark.createDataFrame([("a", 1), ("b", 2), ("generation", 3)], "model_key string, bucket int") \
        .write.partitionBy("bucket").parquet(path)
    wanted = spark.createDataFrame([("a",), ("c",)], "inst string")
    assert [r.model_key for r in sinks.load_models(spark, path, wanted).collect()] == ["a"]


def test_filters_and_day_key(spark):
    hourly = spark.createDataFrame(
        [("a", T0 - dt.timedelta(days=d)) for d in (0, 5, 10, 11)] + [("b", T0 - dt.timedelta(days=40))],
        "inst string, hour_ts timestamp")
    assert energy.filter_recent(hourly).count() == 4
    assert energy.filter_recent(hourly, as_of=T0).count() == 3
    assert energy.filter_installations(hourly, ["b"]).count() == 1
    label = hourly.select(day_key(F.col("hour_ts")).alias("d"), day_key(F.col("hour_ts"), "MM/dd/yyyy").alias("m"))
    first = label.collect()[0]
    assert (first.d, first.m) == ("04/03/2024", "03/04/2024")
