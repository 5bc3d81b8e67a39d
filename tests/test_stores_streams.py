"""Keyed upserts, CSV exports and the telemetry streams, including a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pyarrow.parquet as pq
from heliogrid.sources import sinks, telemetry
from heliogrid.sources.tables import table_path

T = dt.datetime(2024, 3, 4)


def test_upsert_replaces_by_key_and_replays(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    schema = "k string, day string, v double"
    sinks.upsert(spark, spark.createDataFrame([("a", "d1", 1.0), ("b", "d2", 2.0)], schema), path, ["k"], "day")
    updates = spark.createDataFrame([("a", "d1", 10.0), ("c", "d1", 3.0)], schema)
    sinks.upsert(spark, updates, path, ["k"], "day")
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect())
    sinks.upsert(spark, updates, path, ["k"], "day")
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect())
    assert once == twice == [("a", 10.0), ("b", 2.0), ("c", 3.0)]


def test_upsert_reads_only_the_partitions_it_replaces(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "store"), "k string, day date, v double"
    days = [dt.date(2024, 3, d) for d in range(1, 5)]
    rows = [(k, day, 1.0) for day in days for k in ("a", "b", "b", None)] + [("no day", None, 1.0)]
    sinks.write_partitioned(spark.createDataFrame(rows, schema), path, "day")
    # Made up for the test: a file that can't be read shows whether its partition is left alone.
    last, = glob.glob(os.path.join(path, "day=2024-03-04", "*.parquet"))
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    with open(last, "wb") as file:
        file.write(b"not a Parquet file")
    updates = [("a", days[0], 2.0), ("c", dt.date(2024, 3, 9), 3.0), (None, days[0], 4.0)]
    store = sinks.upsert(spark, spark.createDataFrame(updates, schema), path, ["k", "day"], "day")
    got = [(r["k"], r["day"], r["v"]) for r in store.where("day IS NULL OR day <> '2024-03-04'").collect()]
    # A row without a key is never taken for another one, and repeated rows stay.
    kept = [r for r in rows if r[:2] != ("a", days[0]) and r[1] != days[3]]
    assert sorted(got, key=str) == sorted(kept + updates, key=str)


def test_csv_export_decimal_comma(spark, scratch_dir):
    df = spark.createDataFrame([("x", 1.5, None)], "name string, a double, b double")
    path = sinks.write_csv(df, os.path.join(scratch_dir, "out"), decimal_comma=True, stamp="20240304T000000Z")
    text = "".join(open(f).read() for f in glob.glob(os.path.join(path, "*.csv")))
    assert text.splitlines()[0] == "name,a,b"
    assert '"1,5"' in text or "1,5" in text


def _land(data_root: str, folder: str, numbers: range, parts: int = 4) -> None:
    """Land some of the topic's files.  Messages are dealt over the files out of order, so
    every file holds old and new ones, and copies of a message lie in different files."""
    table = pq.read_table(table_path(os.path.join(data_root, "sf0.001"), "meter_messages"))
    table = table.take(np.random.default_rng(4).permutation(table.num_rows))
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in numbers:
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
