"""Station climatology to daily wide weather features labelled with price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.weather import altitude_band, clean_measure, feature_name, price_level
from heliogrid.sources.payloads import STATION_FIELDS

# The seven measures the price classifier uses, in feature order within a province.
MEASURES = ("prec", "presMax", "presMin", "sol", "tmax", "tmin", "velmedia")


def station_altitude_bands(stations: DataFrame) -> DataFrame:
    """Each station (and altitude) with its altitude band."""
    metres = F.col("altitud").try_cast("int")
    return (stations.where(metres.isNotNull())
            .select("indicativo", metres.alias("altitud"))
            .dropDuplicates(["indicativo", "altitud"])
            .select("indicativo", "altitud", altitude_band(F.col("altitud")).alias("band")))


def station_days_clean(stations: DataFrame) -> DataFrame:
    """Complete station days with typed date, altitude, band and seven numeric measures.

    A day is complete when all twenty fields are present and non-empty; the test
    runs before anything is projected away.
    """
    complete = None
    for f in STATION_FIELDS:
        cond = F.col(f).isNotNull() & (F.col(f) != "")
        complete = cond if complete is None else complete & cond
    metres = F.col("altitud").try_cast("int")
    return stations.where(complete).select(
        F.col("fecha").try_cast("date").alias("fecha"),
        "indicativo", "nombre", "provincia",
        metres.alias("altitud"), altitude_band(metres).alias("band"),
        *[clean_measure(F.col(m)).alias(m) for m in MEASURES])


def province_weather(clean: DataFrame) -> DataFrame:
    """Daily mean of each measure per province; repeated rows count each time."""
    return (clean.groupBy("provincia", "fecha")
            .agg(*[F.avg(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_rows")))


def weather_long(province_days: DataFrame) -> DataFrame:
    """One row per day, province and measure, nulls included, with its feature name."""
    long = province_days.unpivot(["fecha", "provincia"], list(MEASURES), "variable", "value")
    return long.select("fecha", "provincia", "variable",
                       feature_name(F.col("provincia"), F.col("variable")).alias("feature"),
                       F.col("value").cast("double").alias("value"))


def classifier_features(weights: DataFrame) -> DataFrame:
    """Input feature names of the price classifier with their 0-based position.

    The list is the classifier's input width, fixed by its weights and not by the
    data, so it is safe to broadcast.
    """
    return (weights.where(F.col("layer") == 1)
            .select(F.posexplode("feature_names").alias("pos", "feature")))


def weather_wide(long: DataFrame, weights: DataFrame) -> DataFrame:
    """One feature array per day in the classifier's input order; null where absent."""
    names = classifier_features(weights)
    width = weights.where(F.col("layer") == 1).select(
        F.lit(1).alias("_k"), F.size("feature_names").alias("width"))
    matched = (long.join(F.broadcast(names), "feature", "left")
               .groupBy("fecha", "pos").agg(F.max("value").alias("value")))
    per_day = (matched.groupBy("fecha")
               .agg(F.map_from_entries(F.collect_list(
                   F.when(F.col("pos").isNotNull(), F.struct("pos", "value")))).alias("m"))
               .withColumn("_k", F.lit(1))
               .join(F.broadcast(width), "_k"))
    features = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                           lambda i: F.try_element_at(F.col("m"), i))
    return per_day.select(F.col("fecha").alias("day"), features.alias("features")).select(
        "day", "features",
        F.size(F.filter("features", lambda v: v.isNotNull())).cast("int").alias("n_present"))


def price_level_features(wide: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Each day's weather features labelled with every zone's price level that day."""
    return (wide.join(daily_prices, "day")
            .select("day", "geo_name", "price", price_level(F.col("price")).alias("price_level"),
                    "features"))
