"""Landed API responses (prices, station climatology, municipality forecasts,
inverter statistics) flattened into rows.

Each raw table holds one response per row: ``source_id, fetched_at, body`` (plus
``kind`` for inverter statistics).  Bodies are parsed with declared schemas whose
leaves are text, then cast, so quoted numbers and odd values never fail a job.
Unreadable responses are reported, not dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.timekeys import from_epoch_millis

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}


def _parse_object(body: Column, schema: str) -> Column:
    """Parse a body that must be a JSON object; null when it is not one."""
    parsed = F.from_json(body, f"{schema}, _unreadable string", _PERMISSIVE)
    return F.when(parsed.isNotNull() & parsed["_unreadable"].isNull(), parsed)


# --- prices -------------------------------------------------------------------------

PRICE_SCHEMA = ("indicator struct<values: array<struct<value: string, datetime: string, "
                "datetime_utc: string, geo_id: string, geo_name: string>>>")


def _price_values(raw: DataFrame) -> DataFrame:
    doc = _parse_object(F.col("body"), PRICE_SCHEMA)
    return raw.select("source_id", "fetched_at", doc["indicator"]["values"].alias("vals"))


def price_payloads(raw: DataFrame) -> DataFrame:
    """One row per price value of every readable response (refetches each count)."""
    rows = _price_values(raw).where(F.col("vals").isNotNull()).select(
        "source_id", "fetched_at", F.explode("vals").alias("v"))
    return rows.select(
        "source_id", "fetched_at",
        F.col("v.datetime").try_cast("timestamp").alias("ts"),
        F.col("v.geo_id").try_cast("bigint").alias("geo_id"),
        F.col("v.geo_name").alias("geo_name"),
        F.col("v.value").try_cast("double").alias("value"))


def price_rejects(raw: DataFrame) -> DataFrame:
    """Price responses skipped as unreadable (error or truncated bodies)."""
    return (_price_values(raw).where(F.col("vals").isNull())
            .select("source_id", "fetched_at", F.lit("unreadable").alias("reason")))


# --- station climatology ------------------------------------------------------------

# The twenty text fields of a station-day record, in their published order.
STATION_FIELDS = (
    "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec", "tmin",
    "horatmin", "tmax", "horatmax", "dir", "velmedia", "racha", "horaracha", "sol",
    "presMax", "horaPresMax", "presMin", "horaPresMin",
)
STATION_SCHEMA = "array<struct<" + ", ".join(f"{f}: string" for f in STATION_FIELDS) + ">>"


def _is_json_array(body: Column) -> Column:
    return F.json_array_length(body).isNotNull()


def station_payloads(raw: DataFrame) -> DataFrame:
    """One text row per station and day of every response that is a JSON array."""
    rows = (raw.where(_is_json_array(F.col("body")))
            .select("fetched_at", F.explode(F.from_json("body", STATION_SCHEMA)).alias("s")))
    return rows.select("fetched_at", *[F.col(f"s.{f}").alias(f) for f in STATION_FIELDS])


def station_rejects(raw: DataFrame) -> DataFrame:
    """Station responses that are not a JSON array (error objects, truncated text)."""
    return (raw.where(~_is_json_array(F.col("body")))
            .select("source_id", "fetched_at", F.lit("not_array").alias("reason")))


# --- municipality forecasts ---------------------------------------------------------

_PERIOD_VALUE = "array<struct<value: string, periodo: string>>"
FORECAST_SCHEMA = (
    "array<struct<nombre: string, provincia: string, prediccion: struct<dia: array<struct<fecha: string, "
    f"estadoCielo: {_PERIOD_VALUE}, precipitacion: {_PERIOD_VALUE}, nieve: {_PERIOD_VALUE}, "
    f"temperatura: {_PERIOD_VALUE}, sensTermica: {_PERIOD_VALUE}, "
    f"humedadRelativa: {_PERIOD_VALUE}, "
    "vientoAndRachaMax: array<struct<value: string, periodo: string, direccion: string, "
    "velocidad: string>>>>>>>"
)
# Measure arrays joined to the sky state on the period, with their output names.
FORECAST_MEASURES = (
    ("humedadRelativa", "humedad"), ("nieve", "nieve"), ("precipitacion", "precipitacion"),
    ("sensTermica", "sens_termica"), ("temperatura", "temperatura"),
    ("vientoAndRachaMax", "racha"),
)
FORECAST_DAYS = 3


def _forecast_days(raw: DataFrame) -> DataFrame:
    doc = F.when(_is_json_array(F.col("body")), F.from_json("body", FORECAST_SCHEMA))
    first = F.try_element_at(doc, F.lit(1))
    return raw.select("source_id", "fetched_at", first["nombre"].alias("nombre"), first["provincia"].alias("provincia"),
                      first["prediccion"]["dia"].alias("dia"))


def forecast_payloads(raw: DataFrame, days: int = FORECAST_DAYS, named: bool = False) -> DataFrame:
    """Aligned hourly forecast rows for the first ``days`` days of each response.

    ``named`` adds the response's ``nombre`` (municipality) and ``provincia``.

    Per day the measure arrays are inner-joined to the sky states on the period
    without a shuffle: each sky entry explodes the matching entries of every
    other array, so a missing period drops the row and a repeated one
    multiplies it.
    """
    day_rows = (_forecast_days(raw).where(F.col("dia").isNotNull())
                .select("source_id", "fetched_at", "nombre", "provincia",
                        F.posexplode(F.slice("dia", 1, days)).alias("day_index", "d")))
    rows = day_rows.select("source_id", "fetched_at", "nombre", "provincia", "day_index",
                           F.col("d.fecha").alias("fecha_text"), "d",
                           F.explode("d.estadoCielo").alias("sky"))
    for array_name, out_name in FORECAST_MEASURES:
        matches = F.filter(F.col(f"d.{array_name}"),
                           lambda e: e["periodo"] == F.col("sky.periodo"))
        rows = rows.withColumn(f"_{out_name}", F.explode(matches))
    return rows.select(
        F.col("source_id").alias("municipality"), "fetched_at",
        F.col("day_index").cast("int").alias("day_index"),
        F.substring("fecha_text", 1, 10).try_cast("date").alias("fecha"),
        F.col("sky.periodo").try_cast("int").alias("periodo"),
        F.col("sky.value").alias("nubosidad"),
        *[F.col(f"_{out}.value").alias(out) for _, out in FORECAST_MEASURES],
        *(["nombre", "provincia"] if named else []))


def forecast_rejects(raw: DataFrame) -> DataFrame:
    """Forecast responses without a readable first element holding prediccion.dia."""
    return (_forecast_days(raw).where(F.col("dia").isNull())
            .select("source_id", "fetched_at", F.lit("unreadable").alias("reason")))


# --- inverter statistics ------------------------------------------------------------

INVERTER_SCHEMA = "success boolean, records map<string, string>"
POINTS_SCHEMA = "array<array<string>>"


def _inverter_codes(raw: DataFrame) -> DataFrame:
    doc = _parse_object(F.col("body"), INVERTER_SCHEMA)
    ok = (doc["success"] == F.lit(True)) & doc["records"].isNotNull()
    return raw.select("source_id", "fetched_at", "kind", F.when(ok, doc["records"]).alias("records"))


def _code_points(codes: DataFrame) -> DataFrame:
    exploded = (codes.where(F.col("records").isNotNull())
                .select("source_id", "fetched_at", "kind",
                        F.explode("records").alias("code", "series")))
    return exploded.withColumn("points", F.from_json("series", POINTS_SCHEMA))


def inverter_points(raw: DataFrame) -> DataFrame:
    """Every readable ``[epoch_ms, kWh]`` point with its response, before de-duplication."""
    rows = (_code_points(_inverter_codes(raw))
            .where(F.col("points").isNotNull())
            .select("source_id", "fetched_at", "kind", "code", F.explode("points").alias("p")))
    ms = F.try_element_at(F.col("p"), F.lit(1)).try_cast("bigint")
    value = F.try_element_at(F.col("p"), F.lit(2)).try_cast("double")
    return (rows.where((F.size("p") == 2) & ms.isNotNull() & value.isNotNull())
            .select(F.col("source_id").alias("inst"), "kind", "code",
                    from_epoch_millis(ms).alias("ts"), value.alias("value"), "fetched_at"))


def inverter_flows(raw: DataFrame) -> DataFrame:
    """One row per site, kind, code and time; repeats collapse, newest fetch wins.

    When the same point still carries different values, the latest ``fetched_at``
    wins, then the largest value: a decomposable ``max`` over a struct.
    """
    return (inverter_points(raw)
            .groupBy("inst", "kind", "code", "ts")
            .agg(F.max(F.struct("fetched_at", "value")).alias("w"))
            .select("inst", "kind", "code", "ts", F.col("w.value").alias("value")))


def inverter_rejects(raw: DataFrame) -> DataFrame:
    """Failure bodies and malformed code series, with the reason."""
    codes = _inverter_codes(raw)
    failed = (codes.where(F.col("records").isNull())
              .select("source_id", "fetched_at", "kind", F.lit(None).cast("string").alias("code"),
                      F.lit("failed_response").alias("reason")))
    malformed = (_code_points(codes).where(F.col("points").isNull())
                 .select("source_id", "fetched_at", "kind", "code",
                         F.lit("malformed_code").alias("reason")))
    return failed.unionByName(malformed)
