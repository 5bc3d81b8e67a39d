"""Inverter statistics: range selection, counters, totals and per-user reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.timekeys import utc_day

# Flow codes of the portal statistics, in export order.  'gb' and 'gc' differ
# from 'Gb' and 'Gc' only by case and are exported as gb_lc and gc_lc.
FLOW_CODES = ("Gb", "Gc", "Pb", "Gu", "Pg", "Pv", "Pc", "Bc", "Bg", "gc", "gb")
LOWER_CASE_CODES = {"gc": "gc_lc", "gb": "gb_lc"}
QUARTER_HOUR_SECONDS = 900


def wide_column(code: str) -> str:
    return LOWER_CASE_CODES.get(code, code)


def inverter_range_select(flows: DataFrame, codes: Sequence[str] | None = None,
                          kind: str | None = None, start=None, end=None) -> DataFrame:
    """Rows of the given codes (exact case) and kind; ``start <= ts < end`` if both given."""
    out = flows
    if codes is not None:
        out = out.where(F.col("code").isin(list(codes)))
    if kind is not None:
        out = out.where(F.col("kind") == kind)
    if start is not None and end is not None:
        out = out.where((F.col("ts") >= F.lit(start).cast("timestamp"))
                        & (F.col("ts") < F.lit(end).cast("timestamp")))
    return out


def inverter_counters(flows: DataFrame, interval: str = "days", start=None, end=None) -> DataFrame:
    """Energy per site, code and interval ('days' or '15mins'), summed over kinds."""
    selected = inverter_range_select(flows, start=start, end=end)
    if interval == "days":
        bucket, name = utc_day(F.col("ts")), "day"
    elif interval == "15mins":
        secs = F.unix_seconds(F.col("ts"))
        bucket = F.timestamp_seconds(secs - F.pmod(secs, F.lit(QUARTER_HOUR_SECONDS)))
        name = "window_start"
    else:
        raise ValueError("interval must be 'days' or '15mins'")
    return (selected.groupBy("inst", "code", bucket.alias(name))
            .agg(F.sum("value").alias("energy"), F.count(F.lit(1)).alias("n_points")))


def inverter_totals(flows: DataFrame) -> DataFrame:
    """Overall energy per site, kind and code with the covered time span."""
    return (flows.groupBy("inst", "kind", "code")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_points"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def inverter_wide(flows: DataFrame) -> DataFrame:
    """One row per site and time with a column per flow code (largest over kinds).

    The pivot values are listed, so Spark aggregates in one pass; the two
    lower-case codes are renamed first so no two columns differ only by case.  A
    time with only unlisted codes keeps its row, with every listed flow null.
    """
    names = [wide_column(c) for c in FLOW_CODES]
    code = F.col("code")
    renamed = code
    for lower, column in LOWER_CASE_CODES.items():
        renamed = F.when(code == lower, F.lit(column)).otherwise(renamed)
    pivoted = (flows.withColumn("code", renamed)
               .groupBy("inst", "ts").pivot("code", names).agg(F.max("value")))
    return pivoted.select("inst", "ts", *[F.col(c).cast("double").alias(c) for c in names])


def reporting_sites(sites: DataFrame, user_id: int | None = None) -> DataFrame:
    """Each user's sites with reporting enabled (a null flag counts as disabled)."""
    out = sites.where(F.col("reports_enabled") == F.lit(True))
    if user_id is not None:
        out = out.where(F.col("user_id") == F.lit(user_id))
    return out.dropDuplicates(["user_id", "inst"]).select("user_id", "inst", "site_name")


def reporting_site_daily_energy(reporting: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily inverter energy for every user and reporting site."""
    return (reporting.select("user_id", "inst").join(daily, "inst")
            .select("user_id", "inst", "day", "code", "energy", "n_points"))
