"""DuckDB statements stating what the payload flatteners return."""

from heliogrid.sources.payloads import STATION_FIELDS

PRICE_PAYLOADS_SQL = """
WITH docs AS (
    SELECT source_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                THEN CAST(body AS JSON) END AS doc
    FROM price_responses
), vals AS (
    SELECT source_id, fetched_at,
           unnest(CAST(doc -> 'indicator' -> 'values' AS JSON[])) AS v
    FROM docs WHERE json_type(doc -> 'indicator' -> 'values') = 'ARRAY'
)
SELECT source_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       timezone('UTC', TRY_CAST(v ->> 'datetime' AS TIMESTAMPTZ)) AS ts,
       TRY_CAST(v ->> 'geo_id' AS BIGINT) AS geo_id, v ->> 'geo_name' AS geo_name,
       TRY_CAST(v ->> 'value' AS DOUBLE) AS value
FROM vals
"""

DAILY_PRICE_SQL = f"""
SELECT CAST(ts AS DATE) AS day, geo_name, avg(value) AS price, count(value) AS n_values
FROM ({PRICE_PAYLOADS_SQL}) AS p GROUP BY ALL
"""

STATION_PAYLOADS_SQL = f"""
WITH items AS (
    SELECT fetched_at, unnest(CAST(CAST(body AS JSON) AS JSON[])) AS s
    FROM station_responses
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
)
SELECT CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       {", ".join(f"s ->> '{f}' AS {f}" for f in STATION_FIELDS)}
FROM items
"""

INVERTER_FLOWS_SQL = """
WITH docs AS (
    SELECT source_id, fetched_at, kind,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                THEN CAST(body AS JSON) END AS doc
    FROM inverter_responses
), ok AS (
    SELECT * FROM docs
    WHERE json_type(doc -> 'success') = 'BOOLEAN' AND (doc ->> 'success') = 'true'
      AND json_type(doc -> 'records') = 'OBJECT'
), codes AS (
    SELECT source_id, fetched_at, kind, doc, unnest(json_keys(doc -> 'records')) AS code FROM ok
), series AS (
    SELECT source_id, fetched_at, kind, code,
           doc -> 'records' -> ('$."' || code || '"') AS pts
    FROM codes
), points AS (
    SELECT source_id, fetched_at, kind, code, unnest(CAST(pts AS JSON[])) AS p
    FROM series WHERE json_type(pts) = 'ARRAY'
), typed AS (
    SELECT source_id AS inst, kind, code,
           TRY_CAST(p ->> 0 AS BIGINT) AS ms, TRY_CAST(p ->> 1 AS DOUBLE) AS value, fetched_at
    FROM points WHERE json_type(p) = 'ARRAY' AND json_array_length(p) = 2
)
SELECT inst, kind, code, epoch_ms(ms) AS ts, arg_max(value, (fetched_at, value)) AS value
FROM typed WHERE ms IS NOT NULL AND value IS NOT NULL
GROUP BY inst, kind, code, ms
"""
