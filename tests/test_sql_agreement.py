"""Every job with a DuckDB statement of its result agrees with it on landed tables,
including the small tables full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from heliogrid.operators import energy_sql, evaluation_sql, forecast_sql, payload_jobs_sql, plan_audit_sql
from heliogrid.plans import jobs
from heliogrid.sources import payloads_sql, telemetry_sql
from tests.support import duckdb_frame, frame_differences

CASES = [
    ("parse_telemetry", telemetry_sql.READINGS_SQL, ["msg_id"]),
    ("quarantine_summary", telemetry_sql.QUARANTINE_SUMMARY_SQL, ["reason"]),
    ("resent_messages", telemetry_sql.RESENT_MESSAGES_SQL, ["msg_id"]),
    ("reading_time_keys", telemetry_sql.READING_TIME_KEYS_SQL, ["msg_id"]),
    ("installation_data_quality", telemetry_sql.INSTALLATION_DATA_QUALITY_SQL, ["inst"]),
    ("hourly_energy", energy_sql.HOURLY_ENERGY_SQL, ["inst", "hour_ts"]),
    ("hourly_energy_truncated", energy_sql.HOURLY_ENERGY_TRUNCATED_SQL, ["inst", "hour_ts"]),
    ("hourly_history_by_location", energy_sql.HOURLY_HISTORY_BY_LOCATION_SQL,
     ["inst", "location", "hour_ts"]),
    ("installation_list", energy_sql.INSTALLATION_LIST_SQL, ["inst"]),
    ("latest_hour", energy_sql.LATEST_HOUR_SQL, ["inst"]),
    ("daily_energy_balance", energy_sql.DAILY_ENERGY_BALANCE_SQL, ["inst", "day"]),
    ("incomplete_hours", energy_sql.INCOMPLETE_HOURS_SQL, ["inst", "hour_ts"]),
    ("location_hourly_profile", energy_sql.LOCATION_HOURLY_PROFILE_SQL, ["location", "hour"]),
    ("fleet_hourly_totals", energy_sql.FLEET_HOURLY_TOTALS_SQL, ["hour_ts"]),
    ("battery_history_replay", energy_sql.BATTERY_HISTORY_REPLAY_SQL, ["inst", "hour_ts"]),
    ("consumption_features", energy_sql.CONSUMPTION_FEATURES_SQL, ["inst", "hour_ts"]),
    ("hourly_state_merge", energy_sql.HOURLY_STATE_MERGE_SQL, ["inst", "event_time", "event_hour"]),
    ("newest_state_rows", energy_sql.NEWEST_STATE_ROWS_SQL, ["inst", "rank"]),
    ("cloud_forecast_hours", forecast_sql.CLOUD_FORECAST_HOURS_FULL_SQL, ["forecast_id", "hour"]),
    ("cloud_forecast_pick", forecast_sql.CLOUD_FORECAST_PICK_SQL, ["inst"]),
    ("generation_forecast", forecast_sql.GENERATION_FORECAST_SQL, ["forecast_id", "hour"]),
    ("model_lookup", forecast_sql.MODEL_LOOKUP_SQL, ["inst"]),
    ("consumption_forecast", forecast_sql.CONSUMPTION_FORECAST_SQL, ["inst", "step"]),
    ("consumption_backtest", evaluation_sql.CONSUMPTION_BACKTEST_SQL, ["inst", "step"]),
    ("price_payloads", payloads_sql.PRICE_PAYLOADS_SQL, ["source_id", "fetched_at", "ts"]),
    ("daily_price", payloads_sql.DAILY_PRICE_SQL, ["day", "geo_name"]),
    ("station_payloads", payloads_sql.STATION_PAYLOADS_SQL, ["fetched_at", "indicativo", "fecha"]),
    ("inverter_flows", payloads_sql.INVERTER_FLOWS_SQL, ["inst", "kind", "code", "ts"]),
    ("station_altitude_bands", payload_jobs_sql.STATION_ALTITUDE_BANDS_SQL, ["indicativo", "altitud"]),
    ("station_days_clean", payload_jobs_sql.STATION_DAYS_CLEAN_SQL,
     ["indicativo", "fecha", "prec", "presMax"]),
    ("province_weather", payload_jobs_sql.PROVINCE_WEATHER_SQL, ["provincia", "fecha"]),
    ("weather_long", payload_jobs_sql.WEATHER_LONG_SQL, ["fecha", "provincia", "variable"]),
    ("price_backfill", payload_jobs_sql.PRICE_BACKFILL_SQL, ["day", "geo_name"]),
    ("weather_wide", payload_jobs_sql.WEATHER_WIDE_SQL, ["day"]),
    ("price_level_features", payload_jobs_sql.PRICE_LEVEL_FEATURES_SQL, ["day", "geo_name"]),
    ("price_level_scoring", payload_jobs_sql.PRICE_LEVEL_SCORING_SQL, ["day", "geo_name"]),
    ("inverter_counters_daily", payload_jobs_sql.INVERTER_COUNTERS_DAILY_SQL, ["inst", "code", "day"]),
    ("inverter_counters_quarter_hour", payload_jobs_sql.INVERTER_COUNTERS_QUARTER_HOUR_SQL,
     ["inst", "code", "window_start"]),
    ("inverter_totals", payload_jobs_sql.INVERTER_TOTALS_SQL, ["inst", "kind", "code"]),
    ("reporting_sites", payload_jobs_sql.REPORTING_SITES_SQL, ["user_id", "inst"]),
    ("reporting_site_daily_energy", payload_jobs_sql.REPORTING_SITE_DAILY_ENERGY_SQL,
     ["user_id", "inst", "day", "code"]),
    ("energy_cost_savings", plan_audit_sql.ENERGY_COST_SAVINGS_SQL, ["inst", "month"]),
    ("plan_store_history", plan_audit_sql.PLAN_STORE_HISTORY_SQL, ["inst", "planned_at", "hour_ts"]),
    ("plan_accuracy", plan_audit_sql.PLAN_ACCURACY_SQL, ["inst", "lead_hours"]),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, data_root, dataset, job, sql, keys):
    tables_dir = os.path.join(data_root, dataset)
    actual = getattr(jobs, job)(spark, tables_dir).toPandas()
    expected = duckdb_frame(sql, tables_dir)
    assert frame_differences(actual, expected, keys) == []
