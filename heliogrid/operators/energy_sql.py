"""DuckDB statements stating what the energy, battery, feature and store jobs
return, over the landed tables; the tests compare the Spark jobs with them."""

from heliogrid.sources.telemetry_sql import READINGS_SQL

HOURLY_ENERGY_SQL = f"""
SELECT inst, date_trunc('hour', event_time) AS hour_ts,
       CAST(hour(date_trunc('hour', event_time)) AS INTEGER) AS hour,
       sum(consumed) AS consumed, sum(generated) AS generated, count(consumed) AS n_readings
FROM ({READINGS_SQL}) AS r
GROUP BY ALL
"""

HOURLY_ENERGY_TRUNCATED_SQL = f"""
SELECT inst, date_trunc('hour', event_time) AS hour_ts,
       CAST(hour(date_trunc('hour', event_time)) AS INTEGER) AS hour,
       CAST(sum(CAST(trunc(consumed) AS BIGINT)) AS BIGINT) AS consumed,
       CAST(sum(CAST(trunc(generated) AS BIGINT)) AS BIGINT) AS generated,
       count(consumed) AS n_readings
FROM ({READINGS_SQL}) AS r
GROUP BY ALL
"""

HOURLY_HISTORY_BY_LOCATION_SQL = f"""
SELECT inst, location, date_trunc('hour', event_time) AS hour_ts,
       sum(consumed) AS consumed, sum(generated) AS generated
FROM ({READINGS_SQL}) AS r
GROUP BY ALL
"""

INSTALLATION_LIST_SQL = f"""
SELECT inst, count(*) AS n_readings, min(event_time) AS first_event, max(event_time) AS last_event
FROM ({READINGS_SQL}) AS r GROUP BY inst
"""

LATEST_HOUR_SQL = f"""
SELECT inst, max(hour_ts) AS latest_hour_ts FROM ({HOURLY_ENERGY_SQL}) AS h GROUP BY inst
"""

DAILY_ENERGY_BALANCE_SQL = f"""
SELECT inst, CAST(event_time AS DATE) AS day,
       coalesce(sum(consumed), 0) AS consumed, coalesce(sum(generated), 0) AS generated,
       coalesce(sum(generated), 0) - coalesce(sum(consumed), 0) AS net,
       count(*) AS n_readings, CAST(count(DISTINCT hour(event_time)) AS INTEGER) AS hours_covered
FROM ({READINGS_SQL}) AS r GROUP BY ALL
"""

INCOMPLETE_HOURS_SQL = f"""
SELECT inst, hour_ts, n_readings, 4 - n_readings AS missing
FROM ({HOURLY_ENERGY_SQL}) AS h WHERE n_readings < 4
"""

LOCATION_HOURLY_PROFILE_SQL = f"""
SELECT lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location,
       CAST(hour(hour_ts) AS INTEGER) AS hour,
       avg(consumed) AS avg_consumed, avg(generated) AS avg_generated,
       count(consumed) AS n_hours, count(DISTINCT inst) AS n_installations
FROM ({HOURLY_HISTORY_BY_LOCATION_SQL}) AS l
WHERE location IS NOT NULL GROUP BY ALL
"""

FLEET_HOURLY_TOTALS_SQL = f"""
SELECT hour_ts, sum(consumed) AS consumed, sum(generated) AS generated,
       count(*) AS n_installations, CAST(sum(n_readings) AS BIGINT) AS n_readings
FROM ({HOURLY_ENERGY_SQL}) AS h GROUP BY hour_ts
"""

# The battery rule as the sequential recursion it is, one step per hour.
BATTERY_HISTORY_REPLAY_SQL = f"""
WITH RECURSIVE series AS (
    SELECT inst, hour_ts,
           CAST(round(coalesce(generated, 0), 6) AS DECIMAL(30, 6)) AS gen,
           CAST(round(coalesce(consumed, 0), 6) AS DECIMAL(30, 6)) AS consm,
           row_number() OVER (PARTITION BY inst ORDER BY hour_ts) AS t
    FROM ({HOURLY_ENERGY_SQL}) AS h
), walk AS (
    SELECT inst, hour_ts, t, gen, consm, CAST(0 AS DECIMAL(30, 6)) AS a,
           greatest(CAST(0 AS DECIMAL(30, 6)), 0 - (consm - gen)) AS bat_acc
    FROM series WHERE t = 1
    UNION ALL
    SELECT s.inst, s.hour_ts, s.t, s.gen, s.consm, w.bat_acc AS a,
           greatest(CAST(0 AS DECIMAL(30, 6)), w.bat_acc - (s.consm - s.gen)) AS bat_acc
    FROM walk AS w JOIN series AS s ON s.inst = w.inst AND s.t = w.t + 1
)
SELECT inst, hour_ts, CAST(gen AS DOUBLE) AS gen, CAST(consm AS DOUBLE) AS consm,
       CAST(bat_acc AS DOUBLE) AS bat_acc,
       CAST(greatest(0, gen - consm) AS DOUBLE) AS excess,
       CAST(CASE WHEN consm - gen - a > 0 THEN 0 ELSE abs(consm - gen) END AS DOUBLE) AS bat,
       CAST(greatest(0, consm - gen - a) AS DOUBLE) AS pool,
       CAST(bat_acc - a AS DOUBLE) AS bat_delta
FROM walk
"""

CONSUMPTION_FEATURES_SQL = f"""
SELECT inst, hour_ts, hour, consumed,
       strftime(hour_ts, '%a') AS weekday, epoch_ms(hour_ts) AS millis,
       strftime(hour_ts, '%Y-%m-%d:%H') AS day_hour,
       avg(consumed) OVER (PARTITION BY inst ORDER BY hour_ts
                           ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS avg_24,
       lag(consumed) OVER (PARTITION BY inst ORDER BY hour_ts) AS avg_1,
       avg(consumed) OVER (PARTITION BY inst ORDER BY hour_ts
                           ROWS BETWEEN 150 PRECEDING AND 1 PRECEDING) AS avg_7d
FROM ({HOURLY_ENERGY_SQL}) AS h
"""

HOURLY_STATE_MERGE_SQL = f"""
WITH updates AS (
    SELECT inst, hour_ts AS event_time, strftime(hour_ts, '%H') AS event_hour,
           generated, consumed
    FROM ({HOURLY_ENERGY_SQL}) AS h
), stored AS (
    SELECT DISTINCT inst, CAST(event_time AS TIMESTAMP) AS event_time, event_hour,
           CAST(generated AS DOUBLE) AS generated, CAST(consumed AS DOUBLE) AS consumed
    FROM hourly_state
)
SELECT * FROM stored
WHERE NOT EXISTS (SELECT 1 FROM updates AS u WHERE u.inst = stored.inst
                  AND u.event_time = stored.event_time AND u.event_hour = stored.event_hour)
UNION ALL
SELECT * FROM updates
"""

NEWEST_STATE_ROWS_SQL = f"""
SELECT * FROM (
    SELECT inst, CAST(row_number() OVER (PARTITION BY inst ORDER BY event_time DESC) AS INTEGER) AS rank,
           event_time, event_hour, generated, consumed
    FROM ({HOURLY_STATE_MERGE_SQL}) AS m
) WHERE rank <= 10
"""
