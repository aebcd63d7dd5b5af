"""Reference SQL (DuckDB dialect) for the topic and serving-table jobs.

Each constant states, over views named like the tables, what the job of the
same name in :mod:`eventflow.plans.topic` returns.  The tests run both and
compare.  DuckDB's own JSON functions do the decoding here, so the two sides
share no code.
"""

_CHECKED = r"""
raw AS (
    SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM event_messages
),
valid_json AS (
    SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt::JSON END AS j FROM raw
),
parsed AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM valid_json
),
typed AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(j, '$.user_id') END AS t_user,
        CASE WHEN is_obj THEN json_type(j, '$.value') END AS t_value,
        CASE WHEN is_obj THEN json_type(j, '$.event_type') END AS t_type,
        CASE WHEN is_obj THEN json_type(j, '$.event_time') END AS t_time
    FROM parsed
),
checked AS (
    SELECT *,
        CASE WHEN t_time = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS time_text,
        CASE WHEN t_user IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.user_id')::VARCHAR AS BIGINT) END AS user_long,
        CASE WHEN t_value IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.value')::VARCHAR AS BIGINT) END AS value_long
    FROM typed
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
             THEN try_strptime(regexp_replace(time_text, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS ts
    FROM checked
),
reasoned AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'not_json'
             WHEN t_user IS NULL OR t_user = 'NULL' OR t_value IS NULL OR t_value = 'NULL'
               OR t_type IS NULL OR t_type = 'NULL' OR t_time IS NULL OR t_time = 'NULL' THEN 'missing_field'
             WHEN user_long IS NULL OR user_long NOT BETWEEN -2147483648 AND 2147483647
               OR value_long IS NULL OR value_long NOT BETWEEN -2147483648 AND 2147483647
               OR t_type <> 'VARCHAR' OR t_time <> 'VARCHAR' THEN 'bad_type'
             WHEN ts IS NULL THEN 'bad_time' END AS reject_reason
    FROM timed
),
decoded AS (
    SELECT CAST(user_long AS INTEGER) AS user_id, json_extract_string(j, '$.event_type') AS event_type,
           CAST(value_long AS INTEGER) AS value, timezone('UTC', ts) AS event_time,
           "partition", "offset", strftime(timezone('UTC', ts), '%Y-%m-%d %H-%M-%S') AS event_date_time,
           "timestamp"
    FROM reasoned WHERE reject_reason IS NULL
),
totals AS (
    SELECT date_trunc('minute', event_time) AS window_start,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           user_id, event_type, CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total_value,
           count(*) AS events_count
    FROM decoded GROUP BY ALL
)"""

DECODE_EVENTS_SQL = "WITH " + _CHECKED + """
SELECT user_id, event_type, value, event_time, "partition", "offset", event_date_time FROM decoded
"""

DECODE_REJECTS_SQL = "WITH " + _CHECKED + """
SELECT reject_reason AS reason, count(*) AS messages FROM reasoned WHERE reject_reason IS NOT NULL GROUP BY 1
"""

WINDOW_TOTALS_SQL = "WITH " + _CHECKED + " SELECT * FROM totals"

TOTALS_INT_OVERFLOW_SQL = "WITH " + _CHECKED + """
SELECT window_start, user_id, event_type, total_value, events_count FROM totals
WHERE total_value NOT BETWEEN -2147483648 AND 2147483647 OR events_count NOT BETWEEN -2147483648 AND 2147483647
"""

LATE_MESSAGE_REPORT_SQL = "WITH " + _CHECKED + """,
marked AS (
    SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM decoded
),
flagged AS (
    SELECT *, high_water IS NOT NULL
              AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= high_water - INTERVAL 30 SECOND AS late
    FROM marked
)
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE late) AS late_events,
       CAST(max(CASE WHEN late THEN date_diff('second', event_time, high_water) END) AS BIGINT) AS max_delay_sec
FROM flagged GROUP BY 1
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT "partition") AS partitions
FROM event_messages GROUP BY value HAVING count(*) >= 2
"""

TOPIC_PARTITION_PROFILE_SQL = "WITH " + _CHECKED + """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(reject_reason) AS invalid
FROM reasoned GROUP BY ALL
"""

SESSIONS_FROM_ARCHIVE_SQL = "WITH " + _CHECKED + """,
gaps AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, "partition", "offset") AS prev
    FROM decoded
),
numbered AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, event_time) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_time, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
    FROM gaps
)
SELECT user_id, CAST(session_id AS BIGINT) AS session_id, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS total_events,
       count(DISTINCT event_type) AS unique_event_types,
       CAST(date_diff('second', min(event_time), max(event_time)) AS BIGINT) AS session_duration_sec,
       CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total_value,
       CAST(CASE WHEN count(DISTINCT event_type) = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_bounce
FROM numbered GROUP BY user_id, session_id
"""

PEAK_CONCURRENT_DEVICES_SQL = "WITH sessions AS (" + SESSIONS_FROM_ARCHIVE_SQL + """),
seconds AS (
    SELECT unnest(generate_series(session_start, session_end, INTERVAL 1 SECOND)) AS second FROM sessions
),
active AS (SELECT second, count(*) AS devices FROM seconds GROUP BY 1)
SELECT date_trunc('hour', second) AS hour_start, max(devices) AS peak_devices,
       arg_max(second, (devices, -epoch(second))) AS peak_time
FROM active GROUP BY 1
"""

PAYLOAD_FIELDS_SQL = "WITH " + _CHECKED + """,
fields AS (
    SELECT DISTINCT "partition", "offset", "timestamp", e.key AS field,
           CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'integer' END AS json_type
    FROM (SELECT * FROM parsed WHERE is_obj) p, json_each(p.j) e
)
SELECT field, json_type, count(*) AS messages, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       (field, json_type) IN (('user_id', 'integer'), ('value', 'integer'), ('event_type', 'string'), ('event_time', 'string')) AS declared
FROM fields GROUP BY 1, 2
"""

MINUTE_EVENTS_SQL = "WITH " + _CHECKED + """
SELECT date_trunc('minute', event_time) AS window_start, event_type, count(*) AS events,
       count(DISTINCT user_id) AS devices
FROM decoded GROUP BY ALL
"""

LATEST_WINDOWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, user_id, event_type) AS INTEGER) AS rank, *
FROM (SELECT * FROM minute_totals ORDER BY window_start DESC, user_id, event_type LIMIT 10)
"""

HOURLY_TOTALS_ROLLUP_SQL = """
SELECT date_trunc('hour', window_start) AS hour_start, user_id, event_type,
       CAST(sum(CAST(total_value AS BIGINT)) AS BIGINT) AS total_value,
       CAST(sum(CAST(event_count AS BIGINT)) AS BIGINT) AS event_count, count(*) AS windows
FROM minute_totals GROUP BY ALL
"""

TOP_DEVICES_DAILY_SQL = """
WITH daily AS (
    SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, user_id,
           CAST(sum(CAST(total_value AS BIGINT)) AS BIGINT) AS total_value,
           CAST(sum(CAST(event_count AS BIGINT)) AS BIGINT) AS events
    FROM minute_totals GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY total_value DESC, user_id) AS INTEGER) AS rank
    FROM daily
)
SELECT day, rank, user_id, total_value, events FROM ranked WHERE rank <= 3
"""

HISTORY_BOUNCE_DAILY_SQL = """
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE is_bounce = 1) AS bounces,
       count(*) FILTER (WHERE is_bounce IS NULL) AS unknown,
       CASE WHEN count(is_bounce) > 0 THEN count(*) FILTER (WHERE is_bounce = 1) / count(is_bounce) END AS bounce_rate,
       avg(session_duration_sec) AS avg_duration_sec
FROM session_history GROUP BY session_date
"""

HOURLY_ACTIVE_DEVICES_SQL = "WITH " + _CHECKED + """
SELECT date_trunc('hour', event_time) AS hour_start, count(DISTINCT user_id) AS devices, count(*) AS events
FROM decoded GROUP BY 1
"""
