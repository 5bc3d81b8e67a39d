"""DuckDB statements stating what the plan audits and the cost report return."""

from heliogrid.operators.energy_sql import BATTERY_HISTORY_REPLAY_SQL, HOURLY_ENERGY_SQL
from heliogrid.sources.payloads_sql import PRICE_PAYLOADS_SQL

PLAN_STORE_HISTORY_SQL = """
WITH plans AS (
    SELECT DISTINCT ON (inst, planned_at, hour_ts)
           inst, planned_at, hour_ts, gen, consm, bat_acc, excess, bat, pool
    FROM energy_plans
)
SELECT inst, planned_at, hour_ts,
       CAST(dense_rank() OVER (PARTITION BY inst ORDER BY planned_at) AS INTEGER) AS version,
       gen, consm, bat_acc, excess, bat, pool,
       lag(planned_at) OVER same_hour AS prev_planned_at,
       gen - lag(gen) OVER same_hour AS gen_change,
       consm - lag(consm) OVER same_hour AS consm_change,
       pool - lag(pool) OVER same_hour AS pool_change
FROM plans
WINDOW same_hour AS (PARTITION BY inst, hour_ts ORDER BY planned_at)
"""

PLAN_ACCURACY_SQL = f"""
WITH plans AS (
    SELECT DISTINCT ON (inst, planned_at, hour_ts) inst, planned_at, hour_ts, gen, consm
    FROM energy_plans
)
SELECT p.inst,
       CAST(date_diff('hour', date_trunc('hour', p.planned_at), p.hour_ts) AS INTEGER) AS lead_hours,
       count(*) AS n_planned,
       avg(abs(consm - consumed)) AS consm_mae, avg(consm - consumed) AS consm_bias,
       avg(abs(gen - generated)) AS gen_mae, avg(gen - generated) AS gen_bias
FROM plans AS p JOIN ({HOURLY_ENERGY_SQL}) AS h ON h.inst = p.inst AND h.hour_ts = p.hour_ts
WHERE h.n_readings >= 4
GROUP BY ALL
"""

ENERGY_COST_SAVINGS_SQL = f"""
WITH zones AS (
    SELECT date_trunc('hour', ts) AS hour_ts, geo_name, avg(value) AS price
    FROM ({PRICE_PAYLOADS_SQL}) AS p GROUP BY ALL
), market AS (
    SELECT hour_ts, avg(price) AS price FROM zones GROUP BY hour_ts
)
SELECT inst, CAST(date_trunc('month', r.hour_ts) AS DATE) AS month,
       count(*) AS n_hours, count(price) AS n_priced,
       sum(consm * price / 1000) AS cost_grid_only,
       sum(greatest(consm - gen, 0) * price / 1000) AS cost_solar,
       sum(pool * price / 1000) AS cost_battery,
       sum(consm * price / 1000) - sum(pool * price / 1000) AS savings
FROM ({BATTERY_HISTORY_REPLAY_SQL}) AS r LEFT JOIN market AS m ON m.hour_ts = r.hour_ts
GROUP BY ALL
"""
