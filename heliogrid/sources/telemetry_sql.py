"""DuckDB statements stating what the telemetry parser returns, over the landed
``meter_messages`` table; the tests compare the Spark jobs with them."""

# Each msg_id once, classified; `reason` is null for a readable reading.
PARSED_MESSAGES_SQL = r"""
WITH msgs AS (
    SELECT msg_id, any_value(received_at) AS received_at, any_value(body) AS body
    FROM meter_messages GROUP BY msg_id
), docs AS (
    SELECT msg_id, received_at, body,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                THEN CAST(body AS JSON) END AS doc
    FROM msgs
), fields AS (
    SELECT msg_id, received_at, body, doc,
           doc ->> 'guid' AS guid,
           doc ->> 'Location' AS location,
           doc ->> 'eventTime' AS event_text,
           coalesce(doc ->> 'consumed', doc -> 'payload' -> 'data' ->> 'consumed') AS consumed_text,
           coalesce(doc ->> 'generated', doc -> 'payload' -> 'data' ->> 'generated') AS generated_text
    FROM docs
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?')
                THEN try_strptime(substr(event_text, 1, 10) || ' ' || substr(event_text, 12, 8),
                                  '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM fields
)
SELECT msg_id, guid AS inst, location, event_time,
       TRY_CAST(consumed_text AS DOUBLE) AS consumed,
       TRY_CAST(generated_text AS DOUBLE) AS generated,
       CAST(received_at AS TIMESTAMP) AS received_at, body,
       CASE WHEN doc IS NULL THEN 'not_object'
            WHEN guid IS NULL OR guid = '' THEN 'missing_guid'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM typed
"""

# Readable readings, one row per msg_id.
READINGS_SQL = f"""
SELECT msg_id, inst, location, event_time, consumed, generated, received_at
FROM ({PARSED_MESSAGES_SQL}) AS parsed
WHERE reason IS NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, count(*) AS n_messages, min(msg_id) AS example_msg_id
FROM ({PARSED_MESSAGES_SQL}) AS parsed
WHERE reason IS NOT NULL
GROUP BY reason
"""

RESENT_MESSAGES_SQL = f"""
WITH accepted AS (
    SELECT msg_id, received_at, body FROM ({PARSED_MESSAGES_SQL}) AS parsed WHERE reason IS NULL
), ranked AS (
    SELECT msg_id, received_at,
           first_value(msg_id) OVER w AS original_msg_id,
           first_value(received_at) OVER w AS original_received_at
    FROM accepted
    WINDOW w AS (PARTITION BY body ORDER BY received_at, msg_id)
)
SELECT msg_id, original_msg_id,
       (epoch_us(received_at) - epoch_us(original_received_at)) / 1e6 AS delay_seconds
FROM ranked WHERE msg_id <> original_msg_id
"""

READING_TIME_KEYS_SQL = f"""
SELECT msg_id,
       date_trunc('hour', event_time) AS hour_ts,
       strftime(event_time, '%H') AS hour_text,
       strftime(event_time, '%a') AS weekday,
       epoch_ms(date_trunc('minute', event_time)) AS millis,
       strftime(event_time, '%Y-%m-%d:%H') AS day_hour,
       CAST(ceil(epoch_us(event_time) / 1000000.0) AS BIGINT) AS epoch_seconds_ceil
FROM ({READINGS_SQL}) AS r
"""

INSTALLATION_DATA_QUALITY_SQL = f"""
WITH r AS ({READINGS_SQL}), rs AS ({RESENT_MESSAGES_SQL}),
flagged AS (
    SELECT r.*, rs.msg_id IS NOT NULL AS resent,
           r.event_time < TIMESTAMP '2000-01-01 00:00:00'
           OR r.event_time > r.received_at + INTERVAL 1 DAY AS fault
    FROM r LEFT JOIN rs ON rs.msg_id = r.msg_id
)
SELECT inst, count(*) AS n_readings,
       count(*) FILTER (WHERE resent) AS n_resent,
       count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE consumed IS NULL) AS n_null_consumed,
       count(*) FILTER (WHERE generated IS NULL) AS n_null_generated,
       count(*) FILTER (WHERE fault) AS n_clock_fault,
       count(DISTINCT date_trunc('hour', event_time)) AS n_hours,
       min(event_time) FILTER (WHERE NOT fault) AS first_event,
       max(event_time) FILTER (WHERE NOT fault) AS last_event
FROM flagged GROUP BY inst
"""
