"""DuckDB statements that state what the model evaluation jobs return."""

from heliogrid.operators.energy_sql import CONSUMPTION_FEATURES_SQL, HOURLY_ENERGY_SQL

CONSUMPTION_BACKTEST_SQL = f"""
WITH h AS (
    SELECT inst, hour_ts, consumed, row_number() OVER (PARTITION BY inst ORDER BY hour_ts) AS r
    FROM ({HOURLY_ENERGY_SQL}) AS x
), m AS (
    SELECT model_key, intercept, feature_names AS n, weights AS w FROM energy_models
    WHERE kind = 'consumption' AND intercept IS NOT NULL
), pairs AS (
    SELECT a.inst, a.r, a.consumed AS last, t.hour_ts, t.consumed, date_diff('hour', a.hour_ts, t.hour_ts) AS step
    FROM h AS a JOIN h AS t ON t.inst = a.inst AND t.r > a.r AND t.r <= a.r + 24
        AND t.hour_ts <= a.hour_ts + INTERVAL 24 HOUR
    WHERE t.consumed IS NOT NULL
), averaged AS (
    SELECT p.inst, p.r, p.step, any_value(p.last) AS last, any_value(p.hour_ts) AS hour_ts, any_value(p.consumed) AS consumed,
           coalesce(sum(x.consumed) FILTER (x.r > p.r - 25 + p.step), 0)
               / nullif(count(x.consumed) FILTER (x.r > p.r - 25 + p.step) + p.step - 1, 0) AS avg_24,
           coalesce(sum(x.consumed), 0) / nullif(count(x.consumed) + p.step - 1, 0) AS avg_7d
    FROM pairs AS p JOIN h AS x ON x.inst = p.inst AND x.r <= p.r AND x.r > p.r - 151 + p.step
    GROUP BY p.inst, p.r, p.step
), errors AS (
    SELECT f.inst, f.step, m.intercept
           + coalesce(m.w[list_position(m.n, 'weekday=' || strftime(f.hour_ts, '%a'))], 0)
           + coalesce(m.w[list_position(m.n, 'hour=' || hour(f.hour_ts))], 0)
           + coalesce(m.w[list_position(m.n, 'avg_24')], 0) * f.avg_24
           + coalesce(m.w[list_position(m.n, 'avg_1')], 0) * CASE WHEN f.step = 1 THEN f.last ELSE 0 END
           + coalesce(m.w[list_position(m.n, 'avg_7d')], 0) * f.avg_7d - f.consumed AS e
    FROM averaged AS f JOIN m ON m.model_key = f.inst
)
SELECT inst, CAST(step AS INTEGER) AS step, count(*) AS n_forecasts, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias
FROM errors WHERE e IS NOT NULL GROUP BY inst, step
"""

# The previous models alone: how many training rows each installation has, and their error.
PREVIOUS_MODEL_ERROR_SQL = f"""
SELECT f.inst, count(*) AS n_hours, avg(abs(m.intercept
           + coalesce(m.weights[list_position(m.feature_names, 'weekday=' || f.weekday)], 0)
           + coalesce(m.weights[list_position(m.feature_names, 'hour=' || f.hour)], 0)
           + coalesce(m.weights[list_position(m.feature_names, 'avg_24')], 0) * f.avg_24
           + coalesce(m.weights[list_position(m.feature_names, 'avg_1')], 0) * f.avg_1
           + coalesce(m.weights[list_position(m.feature_names, 'avg_7d')], 0) * f.avg_7d - f.consumed)) AS previous_mae
FROM ({CONSUMPTION_FEATURES_SQL}) AS f
JOIN energy_models AS m ON m.model_key = f.inst AND m.kind = 'consumption' AND m.intercept IS NOT NULL
WHERE f.consumed + f.avg_24 + f.avg_1 + f.avg_7d IS NOT NULL
GROUP BY f.inst
"""
