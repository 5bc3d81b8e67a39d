"""Solar output by place: observed output under forecast skies, and forecasts per installation.

Meters report the place they stand in, weather forecasts the municipality they are for.  Names
are compared without surrounding spaces and in lower case; accents matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.operators import forecast


def place_name(text: Column) -> Column:
    """A place name as it is compared."""
    return F.lower(F.trim(text))


def forecast_skies(weather: DataFrame) -> DataFrame:
    """The forecast sky of every place and hour: ``place``, ``hour_ts``, ``sky``, ``fetched_at``."""
    hour_ts = F.timestamp_add("HOUR", F.col("periodo"), F.col("fecha").cast("timestamp"))
    return weather.where("nubosidad <> ''").select(
        place_name(F.col("nombre")).alias("place"), hour_ts.alias("hour_ts"), F.col("nubosidad").alias("sky"),
        "fetched_at").where("place IS NOT NULL AND hour_ts IS NOT NULL")


def output_under_skies(readings: DataFrame, skies: DataFrame) -> DataFrame:
    """Observed output per installation and hour with the sky that was forecast for its place.

    The newest forecast of an hour counts, then the smallest sky text.  Hours without a sky or
    without any measured output are left out.
    """
    latest = skies.groupBy("place", "hour_ts").agg(
        F.min_by("sky", F.struct(F.coalesce(-F.unix_micros("fetched_at"), F.lit(0)).alias("age"), "sky")).alias("nub"))
    observed = readings.groupBy("inst", place_name(F.col("location")).alias("place"),
                                F.date_trunc("hour", "event_time").alias("hour_ts")).agg(F.sum("generated").alias("out"))
    return observed.where("out IS NOT NULL").join(latest, ["place", "hour_ts"]).select(
        "inst", "place", "hour_ts", F.hour("hour_ts").alias("hora"), "nub", "out")


def installation_places(readings: DataFrame) -> DataFrame:
    """Where each installation last said it stands: ``inst``, ``place``."""
    return readings.where("location IS NOT NULL").groupBy("inst").agg(
        place_name(F.max_by("location", F.struct("received_at", "msg_id"))).alias("place"))


def latest_skies(skies: DataFrame) -> DataFrame:
    """The newest forecast of every place, one sky (the smallest text) per hour."""
    newest = skies.groupBy("place").agg(F.max("fetched_at").alias("fetched_at"))
    return skies.join(newest, ["place", "fetched_at"], "left_semi").groupBy("place", "hour_ts").agg(F.min("sky").alias("sky"))


def local_forecast(places: DataFrame, skies: DataFrame, model: DataFrame) -> DataFrame:
    """Expected output of every installation in the hours that its place's newest forecast covers."""
    hours = latest_skies(skies).withColumn("hour", F.hour("hour_ts"))
    return places.join(forecast.with_generation(hours, model), "place").select("inst", "hour_ts", "hour", "sky", "gen")


def places_without_forecast(installations: DataFrame, places: DataFrame, skies: DataFrame) -> DataFrame:
    """Installations that get no local forecast, and why: ``inst``, ``place``, ``reason``."""
    known = skies.select("place", F.lit(True).alias("known")).distinct()
    return installations.select("inst").join(places, "inst", "left").join(known, "place", "left").where("known IS NULL").select(
        "inst", "place", F.when(F.col("place").isNull(), "no_place").otherwise("no_forecast").alias("reason"))
