"""Runnable jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns the job's result as a
lazy DataFrame; nothing is collected to the driver.  Jobs that also persist
their result (upserts, exports) have a ``run_*`` or ``export_*`` variant taking the
target path, by default a new folder below the checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.operators import (battery, energy, evaluation, features, forecast, inverter, local_solar, models, plan_audit,
                                 price_model, prices, quality, state, weather)
from heliogrid.session import checkpoint_root, run_folder, use_utc
from heliogrid.sources import payloads, sinks, telemetry
from heliogrid.sources.tables import json_scan, read_table, spread_for_parsing


# --- shared inputs ------------------------------------------------------------------

def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed telemetry message, parsed once, with its quarantine reason."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "meter_messages").select("msg_id", "received_at", "body")
    return telemetry.parse_messages(spread_for_parsing(raw, "msg_id"))


def meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable readings, one per msg_id."""
    return telemetry.readings(parsed_messages(spark, tables_dir))


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.hourly_energy(meter_readings(spark, tables_dir))


def energy_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "energy_models")


def cloud_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "cloud_forecasts")


def _computed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once, for a job that both stores and returns them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _exported(rows: DataFrame, name: str, export_dir: str | None, **layout) -> DataFrame:
    """Export the rows as run-stamped CSV and return them."""
    rows = _computed(rows)
    sinks.write_csv(rows, export_dir or run_folder(rows.sparkSession, name), stamp=sinks.run_stamp(), **layout)
    return rows


# --- telemetry ----------------------------------------------------------------------

def parse_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed meter readings; unreadable messages go to the quarantine."""
    return meter_readings(spark, tables_dir)


def telemetry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable messages with msg_id, body and reason."""
    return telemetry.quarantine(parsed_messages(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_summary(parsed_messages(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resent_messages(parsed_messages(spark, tables_dir))


def installation_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.installation_data_quality(parsed_messages(spark, tables_dir))


def reading_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.reading_time_keys(meter_readings(spark, tables_dir))


# --- hourly and daily energy --------------------------------------------------------

def hourly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly(spark, tables_dir)


def hourly_energy_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.hourly_energy(meter_readings(spark, tables_dir), truncate=True)


def hourly_history_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.hourly_history_by_location(meter_readings(spark, tables_dir))


def installation_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.installation_list(meter_readings(spark, tables_dir))


def latest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.latest_hour(meter_readings(spark, tables_dir))


def daily_energy_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.daily_energy_balance(meter_readings(spark, tables_dir))


def incomplete_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.incomplete_hours(hourly(spark, tables_dir))


def location_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.location_hourly_profile(
        energy.hourly_history_by_location(meter_readings(spark, tables_dir)))


def fleet_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_hourly_totals(hourly(spark, tables_dir))


def approx_consumption_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.approx_consumption_percentiles(hourly(spark, tables_dir))


def approx_active_installations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.approx_active_installations(meter_readings(spark, tables_dir))


def complete_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installation hours with at least four readings (batch form of the stream)."""
    return energy.complete_hours(hourly(spark, tables_dir))


# --- battery ------------------------------------------------------------------------

def battery_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery.battery_history_replay(hourly(spark, tables_dir))


def battery_step_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery.battery_step_modes(battery.battery_history_replay(hourly(spark, tables_dir)))


# --- features and forecasts ---------------------------------------------------------

def consumption_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.consumption_features(hourly(spark, tables_dir))


def cloud_forecast_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.cloud_forecast_hours(cloud_forecasts(spark, tables_dir))


def cloud_forecast_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.cloud_forecast_pick(installation_list(spark, tables_dir),
                                        cloud_forecasts(spark, tables_dir))


def generation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.generation_forecast(cloud_forecast_hours(spark, tables_dir),
                                        energy_models(spark, tables_dir))


def consumption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.consumption_forecast(hourly(spark, tables_dir), energy_models(spark, tables_dir))


def consumption_forecast_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.consumption_forecast_map(consumption_forecast(spark, tables_dir))


def consumption_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the stored consumption models, replayed from every hour of the history."""
    return evaluation.forecast_errors(evaluation.replayed_forecasts(
        hourly(spark, tables_dir), energy_models(spark, tables_dir)))


def model_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.model_lookup(installation_list(spark, tables_dir), energy_models(spark, tables_dir))


def plan_inputs_from(spark: SparkSession, tables_dir: str, models: DataFrame) -> DataFrame:
    """Forecast consumption and generation per installation hour under ``models``."""
    fc = forecast.consumption_forecast(hourly(spark, tables_dir), models)
    return forecast.plan_inputs(fc, cloud_forecasts(spark, tables_dir), models)


def fleet_energy_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet's 24-hour battery and grid plan under the stored models."""
    return forecast.energy_plan(plan_inputs_from(spark, tables_dir, energy_models(spark, tables_dir)))


def fleet_plan_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installations left out of the plan, with the reason."""
    models = energy_models(spark, tables_dir)
    return forecast.plan_exclusions(installation_list(spark, tables_dir), models,
                                    plan_inputs_from(spark, tables_dir, models))


def fleet_grid_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.fleet_grid_demand(fleet_energy_plan(spark, tables_dir))


# --- hourly state store -------------------------------------------------------------

def hourly_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly state with every key produced from the readings replaced or added."""
    stored = read_table(spark, tables_dir, "hourly_state")
    return state.merge_hourly_state(stored, state.state_rows(hourly(spark, tables_dir)))


def run_hourly_state_upsert(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert the hourly totals of the readings into the state store; returns the store.

    A new store starts from the landed hourly state.  The store is partitioned by UTC
    day; only the days the readings touch are rewritten, and a replay leaves it unchanged.
    """
    path = store_path or os.path.join(run_folder(spark, "hourly-state"), "store")
    updates = state.state_rows(hourly(spark, tables_dir))
    if not sinks.store_exists(spark, path):
        updates = state.merge_hourly_state(read_table(spark, tables_dir, "hourly_state"), updates)
    stored = sinks.upsert(spark, updates.withColumn("day", F.to_date("event_time")), path,
                          list(state.STATE_KEY), "day")
    return stored.select(*state.STATE_COLUMNS)


def newest_state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.newest_state_rows(hourly_state_merge(spark, tables_dir))


# --- prices -------------------------------------------------------------------------

def price_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return payloads.price_payloads(read_table(spark, tables_dir, "price_responses"))


def price_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.price_rejects(read_table(spark, tables_dir, "price_responses"))


def daily_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.daily_price(price_payloads(spark, tables_dir))


def price_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_backfill(price_payloads(spark, tables_dir))


def export_price_backfill(spark: SparkSession, tables_dir: str, export_dir: str | None = None,
                          full_months: bool = True) -> DataFrame:
    """Export the backfilled daily prices as CSV with a header; returns them."""
    daily = prices.price_backfill(price_payloads(spark, tables_dir), full_months=full_months)
    return _exported(daily, "price-backfill", export_dir)


def energy_cost_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What electricity costs each installation per month, and what solar and battery save."""
    return plan_audit.energy_cost_savings(battery_history_replay(spark, tables_dir),
                                          price_payloads(spark, tables_dir))


# --- weather and price features -----------------------------------------------------

def station_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.station_payloads(read_table(spark, tables_dir, "station_responses"))


def station_days_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.station_days_clean(station_payloads(spark, tables_dir))


def export_station_days(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export clean station days as CSV with a header and decimal commas; returns them."""
    return _exported(station_days_clean(spark, tables_dir), "station-days", export_dir, decimal_comma=True)


def station_altitude_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.station_altitude_bands(station_payloads(spark, tables_dir))


def province_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.province_weather(station_days_clean(spark, tables_dir))


def weather_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_long(province_weather(spark, tables_dir))


def classifier_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nn_weights")


def weather_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_wide(weather_long(spark, tables_dir), classifier_weights(spark, tables_dir))


def price_level_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.price_level_features(weather_wide(spark, tables_dir), daily_price(spark, tables_dir))


def price_level_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_model.score_price_level(price_level_features(spark, tables_dir),
                                         classifier_weights(spark, tables_dir))


def price_level_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier on the labelled features and return its layers."""
    return price_model.train_price_level(price_level_features(spark, tables_dir))


# --- weather forecasts --------------------------------------------------------------

def weather_forecast_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return payloads.forecast_payloads(read_table(spark, tables_dir, "forecast_responses"))


def forecast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.forecast_rejects(read_table(spark, tables_dir, "forecast_responses"))


def run_weather_forecast_ingest(spark: SparkSession, tables_dir: str, export_dir: str,
                                stamp: str | None = None) -> str:
    """Export the aligned forecast rows as run-stamped CSV; returns the folder."""
    return sinks.write_csv(weather_forecast_ingest(spark, tables_dir), export_dir,
                           stamp=stamp or sinks.run_stamp())


def export_weather_forecasts(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the aligned forecast rows as run-stamped CSV; returns them."""
    return _exported(weather_forecast_ingest(spark, tables_dir), "weather-forecasts", export_dir)


# --- inverter statistics ------------------------------------------------------------

def inverter_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return payloads.inverter_flows(read_table(spark, tables_dir, "inverter_responses"))


def inverter_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.inverter_rejects(read_table(spark, tables_dir, "inverter_responses"))


def inverter_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverter.inverter_wide(inverter_flows(spark, tables_dir))


def run_inverter_ingest(spark: SparkSession, tables_dir: str, export_dir: str,
                        stamp: str | None = None) -> str:
    """Export the wide inverter rows as run-stamped CSV with three decimals."""
    return sinks.write_csv(inverter_ingest(spark, tables_dir), export_dir, scale=3,
                           stamp=stamp or sinks.run_stamp())


def export_inverter_flows(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the wide inverter rows as run-stamped CSV with three decimals; returns them."""
    return _exported(inverter_ingest(spark, tables_dir), "inverter-flows", export_dir, scale=3)


def inverter_range_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All series (no code, kind or range given); see the operator for parameters."""
    return inverter.inverter_range_select(inverter_flows(spark, tables_dir))


def inverter_counters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverter.inverter_counters(inverter_flows(spark, tables_dir), "days")


def inverter_counters_quarter_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverter.inverter_counters(inverter_flows(spark, tables_dir), "15mins")


def inverter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverter.inverter_totals(inverter_flows(spark, tables_dir))


def reporting_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverter.reporting_sites(read_table(spark, tables_dir, "sites"))


def reporting_site_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverter.reporting_site_daily_energy(reporting_sites(spark, tables_dir),
                                                inverter_counters_daily(spark, tables_dir))


# --- daily entry point --------------------------------------------------------------

def daily_ingest(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Run the weather forecast ingest, then the inverter ingest, each exporting CSV.

    Returns one row per export with its folder and the rows read back from it.
    """
    root = export_root or run_folder(spark, "daily-ingest")
    stamp = sinks.run_stamp()
    exports = [
        ("weather_forecast", run_weather_forecast_ingest(spark, tables_dir,
                                                         os.path.join(root, "weather"), stamp)),
        ("inverter", run_inverter_ingest(spark, tables_dir, os.path.join(root, "inverter"), stamp)),
    ]
    counts = [spark.read.option("header", True).csv(path).groupBy().count()
              .select(F.lit(name).alias("export"), F.lit(path).alias("path"),
                      F.col("count").alias("n_rows"))
              for name, path in exports]
    return counts[0].unionByName(counts[1])


# --- model training -----------------------------------------------------------------

MODEL_BUCKETS = 16


def _bucket(col: str, buckets: int = MODEL_BUCKETS):
    """Hash bucket used to partition keyed stores (models by key, plans by installation)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def generation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "generation_history")


def sky_state_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.sky_state_index(generation_history(spark, tables_dir))


def generation_features_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.generation_features_encoded(generation_history(spark, tables_dir))


def consumption_features_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.consumption_features_encoded(consumption_features(spark, tables_dir))


def generation_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted fleet-wide generation model (one row)."""
    return models.train_generation_model(generation_history(spark, tables_dir))


def fleet_consumption_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fitted consumption model per installation with usable rows."""
    return models.train_consumption_models(consumption_features(spark, tables_dir))


def run_consumption_training(spark: SparkSession, tables_dir: str, model_store: str | None = None) -> DataFrame:
    """Fit every consumption model and upsert them into the model store; returns the fits."""
    return _train_into_store(spark, fleet_consumption_training(spark, tables_dir), "consumption", model_store)


def run_generation_training(spark: SparkSession, tables_dir: str, model_store: str | None = None) -> DataFrame:
    """Fit the generation model and upsert it into the model store; returns the fit."""
    return _train_into_store(spark, generation_model_training(spark, tables_dir), "generation", model_store)


def _train_into_store(spark: SparkSession, fitted: DataFrame, kind: str, model_store: str | None) -> DataFrame:
    fitted = _computed(fitted)
    path = model_store or os.path.join(run_folder(spark, f"{kind}-models"), "store")
    sinks.upsert(spark, _stored(fitted, kind), path, ["model_key"], "bucket")
    return fitted


def untrainable_installations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installations skipped by the fleet training, reported instead of failing it."""
    readings = meter_readings(spark, tables_dir)
    return models.installations_without_training_rows(
        energy.installation_list(readings), features.consumption_features(energy.hourly_energy(readings)))


def _stored(fitted: DataFrame, kind: str) -> DataFrame:
    return models.as_stored_models(fitted, kind).withColumn("bucket", _bucket("model_key"))


def seed_model_store(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Start a model store from the landed model table."""
    seeded = energy_models(spark, tables_dir).withColumn("bucket", _bucket("model_key"))
    sinks.write_partitioned(seeded, store_path, "bucket")
    return spark.read.schema(seeded.schema).parquet(store_path)


def run_model_training(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Fit every consumption model and the generation model, upserting them by key.

    Installations without training rows keep whatever model the store holds.
    """
    fitted = _stored(fleet_consumption_training(spark, tables_dir), "consumption").unionByName(
        _stored(generation_model_training(spark, tables_dir), "generation"))
    return sinks.upsert(spark, fitted, store_path, ["model_key"], "bucket").drop("bucket")


def model_drift(spark: SparkSession, tables_dir: str, model_store: str | None = None) -> DataFrame:
    """Retrain the fleet and compare each model with the version the store held before.

    The store keeps every version under its training time.
    """
    path = model_store or os.path.join(run_folder(spark, "model-versions"), "store")
    seed_model_store(spark, tables_dir, path)
    started = dt.datetime.now(dt.timezone.utc)
    table = _computed(consumption_features(spark, tables_dir))
    retrained = _stored(models.train_consumption_models(table), "consumption")
    sinks.upsert(spark, retrained, path, ["model_key", "trained_at"], "bucket")
    return evaluation.model_drift(table, sinks.load_models(spark, path, before=started), sinks.load_models(spark, path))


# --- solar output by place ----------------------------------------------------------

def _forecast_skies(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return local_solar.forecast_skies(payloads.forecast_payloads(
        read_table(spark, tables_dir, "forecast_responses"), named=True))


def generation_history_build(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Build the generation model's training history and write it as JSON lines; returns its rows."""
    rows = _computed(local_solar.output_under_skies(meter_readings(spark, tables_dir), _forecast_skies(spark, tables_dir)))
    sinks.write_json_lines(rows.select("hora", "nub", "out"),
                           history_path or os.path.join(run_folder(spark, "generation-history"), "history"))
    return rows


def local_solar_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar output of every installation under the newest forecast for the place it stands in."""
    path = os.path.join(run_folder(spark, "generation-history"), "history")
    generation_history_build(spark, tables_dir, path)
    history = json_scan(spark, path, "hora string, nub string, out double").withColumn("obs_id", F.lit(None).cast("long"))
    model = models.train_generation_model(history)
    places = local_solar.installation_places(meter_readings(spark, tables_dir))
    return local_solar.local_forecast(places, _forecast_skies(spark, tables_dir), model)


def local_forecast_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installations without a local solar forecast, and why."""
    readings = meter_readings(spark, tables_dir)
    return local_solar.places_without_forecast(
        energy.installation_list(readings), local_solar.installation_places(readings), _forecast_skies(spark, tables_dir))


PLAN_COLUMNS = ("inst", "hour_ts", "hour", "gen", "consm", *battery.PLAN_VALUES)


def run_plan_upsert(spark: SparkSession, plan: DataFrame, store_path: str) -> DataFrame:
    """Upsert plan rows by installation and hour of day, so the newest plan replaces the old."""
    return sinks.upsert(spark, plan.withColumn("bucket", _bucket("inst")), store_path,
                        ["inst", "hour"], "bucket").select(*PLAN_COLUMNS)


def run_fleet_energy_plan(spark: SparkSession, tables_dir: str, plan_store: str | None = None) -> DataFrame:
    """Compute the fleet plan under the stored models and upsert it; returns the plan store."""
    return run_plan_upsert(spark, fleet_energy_plan(spark, tables_dir),
                           plan_store or os.path.join(run_folder(spark, "fleet-plan"), "store"))


def plan_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored plan version, and how the forecast of each hour changed."""
    use_utc(spark)
    return plan_audit.plan_store_history(read_table(spark, tables_dir, "energy_plans"))


def plan_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the stored plans against what was measured, by hours planned ahead."""
    return plan_audit.plan_accuracy(read_table(spark, tables_dir, "energy_plans"), hourly(spark, tables_dir))


def retrain_and_plan(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Retrain all models into the model store, then rebuild and upsert the fleet plan.

    The stores live below ``store_root`` (a fresh folder under the checkpoint root
    by default); the returned rows are the plan computed from the updated store.
    """
    root = store_root or run_folder(spark, "retrain-and-plan")
    model_store = os.path.join(root, "models")
    plan_store = os.path.join(root, "plan")
    seed_model_store(spark, tables_dir, model_store)
    updated = run_model_training(spark, tables_dir, model_store)
    plan = forecast.energy_plan(plan_inputs_from(spark, tables_dir, updated))
    return run_plan_upsert(spark, plan, plan_store)
