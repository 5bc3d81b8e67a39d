"""Battery rule and projection: worked examples, every mode, and agreement with a fold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from heliogrid.functions.battery import battery_step

T0 = dt.datetime(2024, 3, 4)


def _series(spark, rows):
    return spark.createDataFrame(
        [("site", T0 + dt.timedelta(hours=i), float(g), float(c)) for i, (g, c) in enumerate(rows)],
        "inst string, hour_ts timestamp, gen double, consm double")


def test_step_modes(spark):
    cases = [("C", 1, 5, 2, (0, 0, 2, 4)), ("C", 1, 2, 3, (0, 0, 3, -2)), ("C", 5, 1, 2, (6, 4, 4, 0)),
             ("X", 5, 1, 2, (0, 4, 6, 0)), ("X", 1, 5, 2, (0, -4, -2, 0)), ("N", 1, 5, 2, (0, 0, 0, 2)),
             ("N", 1, 2, 3, (2, 0, 1, 0)), ("N", 5, 1, 2, (6, 4, 4, 0)), ("X", 1, 2, 3, (0, 0, 3, -2))]
    df = spark.createDataFrame([(s, g, c, a) for s, g, c, a, _ in cases],
                               "status string, gen int, consm int, stored int")
    step = battery_step(F.col("status"), F.col("gen").cast("decimal(10,2)"),
                        F.col("consm").cast("decimal(10,2)"), F.col("stored").cast("decimal(10,2)"))
    got = [tuple(float(v) for v in r.s) for r in df.select(step.alias("s")).collect()]
    assert got == [tuple(float(v) for v in c[4]) for c in cases]


def _fold(rows):
    a, out = Decimal(0), []
    for g, c in rows:
        d = c - g
        acc = max(Decimal(0), a - d)
        pool = max(Decimal(0), d - a)
        out.append((acc, pool, acc - a))
        a = acc
    return out
