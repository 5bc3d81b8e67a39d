"""DuckDB statements stating what the forecast and model-lookup jobs return."""

from heliogrid.operators.energy_sql import HOURLY_ENERGY_SQL, INSTALLATION_LIST_SQL

CLOUD_FORECAST_HOURS_SQL = """
SELECT forecast_id, inst, CAST(issued_at AS TIMESTAMP) AS issued_at,
       CAST(substr(cell, 2) AS INTEGER) AS hour, sky
FROM (UNPIVOT (SELECT * FROM cloud_forecasts) ON COLUMNS('^h[0-9]+$') INTO NAME cell VALUE sky)
"""

# UNPIVOT drops null cells, so rebuild the full 24-hour grid and look cells up.
CLOUD_FORECAST_HOURS_FULL_SQL = """
SELECT f.forecast_id, f.inst, CAST(f.issued_at AS TIMESTAMP) AS issued_at,
       CAST(h.hour AS INTEGER) AS hour,
       CAST(list_extract([f.h0, f.h1, f.h2, f.h3, f.h4, f.h5, f.h6, f.h7, f.h8, f.h9, f.h10, f.h11,
                          f.h12, f.h13, f.h14, f.h15, f.h16, f.h17, f.h18, f.h19, f.h20, f.h21,
                          f.h22, f.h23], h.hour + 1) AS VARCHAR) AS sky
FROM cloud_forecasts AS f CROSS JOIN range(24) AS h(hour)
"""

CLOUD_FORECAST_PICK_SQL = f"""
WITH own AS (
    SELECT inst, arg_max(forecast_id, (issued_at, -forecast_id)) AS own_id
    FROM cloud_forecasts WHERE inst IS NOT NULL GROUP BY inst
), fleet AS (
    SELECT arg_max(forecast_id, (issued_at, -forecast_id)) AS fleet_id
    FROM cloud_forecasts WHERE inst IS NULL
)
SELECT i.inst, coalesce(o.own_id, f.fleet_id) AS forecast_id,
       CASE WHEN o.own_id IS NOT NULL THEN 'own' WHEN f.fleet_id IS NOT NULL THEN 'fleet' END AS source
FROM ({INSTALLATION_LIST_SQL}) AS i
LEFT JOIN own AS o ON o.inst = i.inst
LEFT JOIN fleet AS f ON TRUE
"""

GENERATION_FORECAST_SQL = f"""
WITH g AS (SELECT * FROM energy_models WHERE model_key = 'generation')
SELECT c.forecast_id, c.inst, c.hour, c.sky,
       CASE WHEN raw < 0 THEN 0.0 ELSE raw END AS gen
FROM (
    SELECT c.*, g.intercept
           + coalesce(g.weights[list_position(g.feature_names, 'sky=' || c.sky)], 0)
           + coalesce(g.weights[list_position(g.feature_names, 'hour=' || c.hour)], 0) AS raw
    FROM ({CLOUD_FORECAST_HOURS_FULL_SQL}) AS c LEFT JOIN g ON TRUE
) AS c
"""

MODEL_LOOKUP_SQL = f"""
SELECT i.inst, m.model_uid, CAST(len(m.feature_names) AS INTEGER) AS n_features,
       CASE WHEN m.model_key IS NULL THEN 'missing'
            WHEN m.intercept IS NULL THEN 'failed_fit' ELSE 'ok' END AS status
FROM ({INSTALLATION_LIST_SQL}) AS i
LEFT JOIN energy_models AS m ON m.model_key = i.inst AND m.kind = 'consumption'
"""

CONSUMPTION_FORECAST_SQL = f"""
WITH h AS (SELECT inst, hour_ts, consumed FROM ({HOURLY_ENERGY_SQL}) AS x),
anchor AS (SELECT inst, max(hour_ts) AS a FROM h GROUP BY inst),
frame AS (
    SELECT inst, hour_ts, consumed, 0 AS step FROM h
    UNION ALL
    SELECT inst, a + to_hours(s.step) AS hour_ts, 0.0 AS consumed, s.step
    FROM anchor CROSS JOIN range(1, 25) AS s(step)
), feats AS (
    SELECT *,
           lag(consumed) OVER w AS avg_1,
           avg(consumed) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS avg_24,
           avg(consumed) OVER (w ROWS BETWEEN 150 PRECEDING AND 1 PRECEDING) AS avg_7d
    FROM frame WINDOW w AS (PARTITION BY inst ORDER BY hour_ts)
), m AS (
    SELECT model_key, intercept, feature_names AS n, weights AS w FROM energy_models
    WHERE kind = 'consumption' AND intercept IS NOT NULL
)
SELECT f.inst, CAST(f.step AS INTEGER) AS step, f.hour_ts, strftime(f.hour_ts, '%a') AS weekday,
       CAST(hour(f.hour_ts) AS INTEGER) AS hour, f.avg_1, f.avg_24, f.avg_7d,
       m.intercept
       + coalesce(m.w[list_position(m.n, 'weekday=' || strftime(f.hour_ts, '%a'))], 0)
       + coalesce(m.w[list_position(m.n, 'hour=' || hour(f.hour_ts))], 0)
       + coalesce(m.w[list_position(m.n, 'avg_24')], 0) * f.avg_24
       + coalesce(m.w[list_position(m.n, 'avg_1')], 0) * f.avg_1
       + coalesce(m.w[list_position(m.n, 'avg_7d')], 0) * f.avg_7d AS consumed_forecast
FROM feats AS f JOIN m ON m.model_key = f.inst
WHERE f.step > 0
"""
