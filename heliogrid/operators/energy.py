"""Hourly and daily energy totals from typed readings.

Every aggregate here is decomposable (sum, count, min, max, quantile and HLL
sketches), so Spark combines map-side before the shuffle and a single very busy
installation never funnels its raw readings through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.timekeys import hour_floor, hour_of_day, utc_day

# Readings an hour needs before it counts as complete (one every 15 minutes).
EXPECTED_READINGS_PER_HOUR = 4


def hourly_energy(readings: DataFrame, truncate: bool = False) -> DataFrame:
    """Per installation and hour: summed consumption and generation, and readings counted.

    ``n_readings`` counts readings with a consumption value; a sum is null when no
    value in the hour is non-null.  ``truncate=True`` cuts each reading toward zero
    to a whole number first, for parity with integer-summing stream consumers.
    """
    consumed, generated = F.col("consumed"), F.col("generated")
    if truncate:
        consumed, generated = consumed.try_cast("long"), generated.try_cast("long")
    return (readings
            .groupBy("inst", hour_floor(F.col("event_time")).alias("hour_ts"))
            .agg(F.sum(consumed).alias("consumed"),
                 F.sum(generated).alias("generated"),
                 F.count("consumed").alias("n_readings"))
            .select("inst", "hour_ts", hour_of_day(F.col("hour_ts")).alias("hour"),
                    "consumed", "generated", "n_readings"))


def hourly_history_by_location(readings: DataFrame) -> DataFrame:
    """Hourly sums kept apart per reported location, exactly as sent (null is a group)."""
    return (readings
            .groupBy("inst", "location", hour_floor(F.col("event_time")).alias("hour_ts"))
            .agg(F.sum("consumed").alias("consumed"), F.sum("generated").alias("generated")))


def installation_list(readings: DataFrame) -> DataFrame:
    """Distinct installations with their reading count and first and last event time."""
    return (readings.groupBy("inst")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event")))


def latest_hour(readings: DataFrame) -> DataFrame:
    """Each installation's newest observed hour, the anchor of its forecast.

    Flooring is monotone, so the newest hour is the floor of the newest reading;
    no hourly table or sort is needed.
    """
    return (readings.groupBy("inst")
            .agg(hour_floor(F.max("event_time")).alias("latest_hour_ts")))


def daily_energy_balance(readings: DataFrame) -> DataFrame:
    """Daily consumption, generation and net balance per installation (UTC days)."""
    hours = (readings
             .groupBy("inst", utc_day(F.col("event_time")).alias("day"),
                      hour_of_day(F.col("event_time")).alias("h"))
             .agg(F.sum("consumed").alias("c"), F.sum("generated").alias("g"),
                  F.count(F.lit(1)).alias("n")))
    return (hours.groupBy("inst", "day")
            .agg(F.coalesce(F.sum("c"), F.lit(0.0)).alias("consumed"),
                 F.coalesce(F.sum("g"), F.lit(0.0)).alias("generated"),
                 F.sum("n").alias("n_readings"),
                 F.count(F.lit(1)).cast("int").alias("hours_covered"))
            .select("inst", "day", "consumed", "generated",
                    (F.col("generated") - F.col("consumed")).alias("net"),
                    "n_readings", "hours_covered"))


def incomplete_hours(hourly: DataFrame, expected: int = EXPECTED_READINGS_PER_HOUR) -> DataFrame:
    """Installation hours with fewer readings than expected, and how many are missing."""
    return (hourly.where(F.col("n_readings") < expected)
            .select("inst", "hour_ts", "n_readings",
                    (F.lit(expected).cast("long") - F.col("n_readings")).alias("missing")))


def complete_hours(hourly: DataFrame, expected: int = EXPECTED_READINGS_PER_HOUR,
                   exact: bool = False) -> DataFrame:
    """Installation hours that reached the expected readings (exactly, if ``exact``)."""
    cond = (F.col("n_readings") == expected) if exact else (F.col("n_readings") >= expected)
    return hourly.where(cond)


def location_hourly_profile(by_location: DataFrame) -> DataFrame:
    """Mean hourly consumption and generation by normalised location and hour of day."""
    location = F.lower(F.regexp_replace(F.col("location"), r"^\s+|\s+$", ""))
    return (by_location.where(F.col("location").isNotNull())
            .groupBy(location.alias("location"), hour_of_day(F.col("hour_ts")).alias("hour"))
            .agg(F.avg("consumed").alias("avg_consumed"),
                 F.avg("generated").alias("avg_generated"),
                 F.count("consumed").alias("n_hours"),
                 F.countDistinct("inst").alias("n_installations")))


def fleet_hourly_totals(hourly: DataFrame) -> DataFrame:
    """Fleet-wide consumption and generation per hour for monitoring."""
    return (hourly.groupBy("hour_ts")
            .agg(F.sum("consumed").alias("consumed"),
                 F.sum("generated").alias("generated"),
                 F.count(F.lit(1)).alias("n_installations"),
                 F.sum("n_readings").alias("n_readings")))


def approx_consumption_percentiles(hourly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly consumption by hour of day.

    ``percentile_approx`` merges quantile sketches map-side; its rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx("consumed", [0.5, 0.9, 0.99], accuracy)
    return (hourly.where(F.col("consumed").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_active_installations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings per UTC day and an HLL estimate of the installations reporting that day."""
    return (readings.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.greatest(F.approx_count_distinct("inst", rsd), F.lit(1)).cast("long")
                 .alias("active_installations")))


def filter_installations(df: DataFrame, installations) -> DataFrame:
    """Rows of the given installations: a list of ids, or a DataFrame with ``inst``."""
    if isinstance(installations, DataFrame):
        return df.join(installations.select("inst").distinct(), "inst", "left_semi")
    return df.where(F.col("inst").isin(list(installations)))


def filter_recent(hourly: DataFrame, as_of=None, days: int = 10) -> DataFrame:
    """Rows no older than ``days`` before ``as_of`` (inclusive).

    Without ``as_of`` each installation is anchored at its own newest hour, so
    stale history never leaves an installation empty.
    """
    if as_of is not None:
        anchor = F.lit(as_of).cast("timestamp")
        return hourly.where(F.col("hour_ts") >= anchor - F.make_dt_interval(days=F.lit(days)))
    newest = hourly.groupBy("inst").agg(F.max("hour_ts").alias("_anchor"))
    return (hourly.join(newest, "inst")
            .where(F.col("hour_ts") >= F.col("_anchor") - F.make_dt_interval(days=F.lit(days)))
            .drop("_anchor"))
