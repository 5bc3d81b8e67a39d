"""DuckDB statements stating what the weather, price and inverter jobs return."""

from heliogrid.sources.payloads import STATION_FIELDS
from heliogrid.sources.payloads_sql import DAILY_PRICE_SQL, INVERTER_FLOWS_SQL, STATION_PAYLOADS_SQL

_MEASURES = ("prec", "presMax", "presMin", "sol", "tmax", "tmin", "velmedia")


def _band(alt: str) -> str:
    return (f"CASE WHEN {alt} IS NULL THEN NULL WHEN {alt} < 50 THEN 'a' "
            f"WHEN {alt} > 50 AND {alt} < 100 THEN 'b' WHEN {alt} > 100 AND {alt} < 200 THEN 'c' "
            f"WHEN {alt} > 200 AND {alt} < 500 THEN 'd' WHEN {alt} > 500 AND {alt} < 700 THEN 'e' "
            f"WHEN {alt} > 700 AND {alt} < 900 THEN 'e' WHEN {alt} > 900 THEN 'f' ELSE '0' END")


def _clean(x: str) -> str:
    return (f"CASE WHEN {x} IN ('Ip', 'lp', 'Acum') THEN 0.0 "
            f"ELSE TRY_CAST(replace({x}, ',', '.') AS DOUBLE) END")


STATION_ALTITUDE_BANDS_SQL = f"""
SELECT DISTINCT indicativo, TRY_CAST(altitud AS INTEGER) AS altitud,
       {_band("TRY_CAST(altitud AS INTEGER)")} AS band
FROM ({STATION_PAYLOADS_SQL}) AS s WHERE TRY_CAST(altitud AS INTEGER) IS NOT NULL
"""

STATION_DAYS_CLEAN_SQL = f"""
SELECT TRY_CAST(fecha AS DATE) AS fecha, indicativo, nombre, provincia,
       TRY_CAST(altitud AS INTEGER) AS altitud, {_band("TRY_CAST(altitud AS INTEGER)")} AS band,
       {", ".join(f"{_clean(m)} AS {m}" for m in _MEASURES)}
FROM ({STATION_PAYLOADS_SQL}) AS s
WHERE {" AND ".join(f"coalesce({f}, '') <> ''" for f in STATION_FIELDS)}
"""

PROVINCE_WEATHER_SQL = f"""
SELECT provincia, fecha, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)}, count(*) AS n_rows
FROM ({STATION_DAYS_CLEAN_SQL}) AS c GROUP BY provincia, fecha
"""

WEATHER_LONG_SQL = f"""
WITH pw AS ({PROVINCE_WEATHER_SQL})
SELECT fecha, provincia, variable, provincia || variable AS feature, CAST(value AS DOUBLE) AS value
FROM pw UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(_MEASURES)}))
"""

PRICE_BACKFILL_SQL = f"""
SELECT * FROM ({DAILY_PRICE_SQL}) AS d WHERE year(day) BETWEEN 2015 AND 2017
"""

INVERTER_COUNTERS_DAILY_SQL = f"""
SELECT inst, code, CAST(ts AS DATE) AS day, sum(value) AS energy, count(*) AS n_points
FROM ({INVERTER_FLOWS_SQL}) AS f GROUP BY ALL
"""

INVERTER_COUNTERS_QUARTER_HOUR_SQL = f"""
SELECT inst, code, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
       sum(value) AS energy, count(*) AS n_points
FROM ({INVERTER_FLOWS_SQL}) AS f GROUP BY ALL
"""

INVERTER_TOTALS_SQL = f"""
SELECT inst, kind, code, sum(value) AS total, count(*) AS n_points,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({INVERTER_FLOWS_SQL}) AS f GROUP BY ALL
"""

REPORTING_SITES_SQL = """
SELECT DISTINCT user_id, inst, site_name FROM sites WHERE reports_enabled
"""

REPORTING_SITE_DAILY_ENERGY_SQL = f"""
SELECT r.user_id, r.inst, d.day, d.code, d.energy, d.n_points
FROM ({REPORTING_SITES_SQL}) AS r JOIN ({INVERTER_COUNTERS_DAILY_SQL}) AS d ON d.inst = r.inst
"""

WEATHER_WIDE_SQL = f"""
WITH long AS ({WEATHER_LONG_SQL}),
names AS (
    SELECT unnest(feature_names) AS feature, unnest(range(len(feature_names))) AS pos
    FROM nn_weights WHERE layer = 1
),
width AS (SELECT len(feature_names) AS w FROM nn_weights WHERE layer = 1),
days AS (SELECT DISTINCT fecha FROM long),
hits AS (
    SELECT l.fecha, n.pos, max(l.value) AS v
    FROM long AS l JOIN names AS n ON n.feature = l.feature GROUP BY ALL
),
grid AS (
    SELECT d.fecha, p.pos FROM days AS d CROSS JOIN width CROSS JOIN range(width.w) AS p(pos)
)
SELECT g.fecha AS day, list(h.v ORDER BY g.pos) AS features,
       CAST(count(h.v) AS INTEGER) AS n_present
FROM grid AS g LEFT JOIN hits AS h ON h.fecha = g.fecha AND h.pos = g.pos
GROUP BY g.fecha
"""

PRICE_LEVEL_FEATURES_SQL = f"""
SELECT w.day, p.geo_name, p.price,
       CAST(CAST(trunc(p.price / 10.0) AS BIGINT) AS VARCHAR) AS price_level, w.features
FROM ({WEATHER_WIDE_SQL}) AS w JOIN ({DAILY_PRICE_SQL}) AS p ON p.day = w.day
"""


def _dense(x: str, w: str, b: str, act: str) -> str:
    """One network layer over DuckDB lists: activation(W x + b), a row of W per unit."""
    z = f"list_sum(list_transform(range(len({x})), lambda j: {w}[i + 1][j + 1] * {x}[j + 1])) + {b}[i + 1]"
    return (f"list_transform(range(len({w})), lambda i: CASE WHEN {act} = 'relu' THEN greatest({z}, 0.0) "
            f"WHEN {act} = 'sigmoid' THEN 1.0 / (1.0 + exp(-({z}))) ELSE {z} END)")


PRICE_LEVEL_SCORING_SQL = f"""
WITH f AS ({PRICE_LEVEL_FEATURES_SQL}),
net AS (
    SELECT l1.weights AS w1, l1.bias AS b1, l1.activation AS a1,
           l2.weights AS w2, l2.bias AS b2, l2.activation AS a2,
           l3.weights AS w3, l3.bias AS b3, l3.activation AS a3
    FROM nn_weights AS l1, nn_weights AS l2, nn_weights AS l3
    WHERE l1.layer = 1 AND l2.layer = 2 AND l3.layer = 3
),
h1 AS (
    SELECT f.day, f.geo_name, f.price_level, f.features AS x, net.*,
           len(f.features) = len(net.w1[1]) AND list_count(f.features) = len(f.features) AS ok
    FROM f, net
),
h2 AS (SELECT *, CASE WHEN ok THEN {_dense("x", "w1", "b1", "a1")} END AS v1 FROM h1),
h3 AS (SELECT *, CASE WHEN ok THEN {_dense("v1", "w2", "b2", "a2")} END AS v2 FROM h2),
h4 AS (SELECT *, CASE WHEN ok THEN {_dense("v2", "w3", "b3", "a3")} END AS z FROM h3)
SELECT day, geo_name, price_level,
       CAST(CASE WHEN ok THEN list_position(z, list_max(z)) - 1 END AS INTEGER) AS predicted_level
FROM h4
"""
