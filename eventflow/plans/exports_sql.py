"""Reference SQL (DuckDB dialect) for the delivery jobs in :mod:`eventflow.plans.exports`.

Each constant states the contents the store must hold after the job.
"""

from eventflow.plans.clicks_sql import _SESSIONS, SESSION_EXPORT_SQL
from eventflow.plans.topic_sql import _CHECKED

_KEYED = _SESSIONS + """,
keyed AS (
    SELECT user_id, session_id, session_start, session_end, total_events, unique_event_types,
           session_duration_sec, CAST(is_bounce AS INTEGER) AS is_bounce,
           CAST(session_start AS DATE) AS session_date,
           user_id || '-' || session_id || '-' || strftime(session_start, '%Y-%m-%d') AS session_key
    FROM sessions
)"""

_HISTORY = """
history AS (
    SELECT user_id, session_id, timezone('UTC', session_start) AS session_start,
           timezone('UTC', session_end) AS session_end, total_events, unique_event_types,
           session_duration_sec, is_bounce, session_date, session_key
    FROM session_history
)"""

SESSION_BATCH_EXPORT_SQL = SESSION_EXPORT_SQL

SESSIONS_PARQUET_SQL = SESSION_EXPORT_SQL

SESSIONS_JDBC_SQL = "WITH " + _KEYED + " SELECT * FROM keyed"

SESSIONS_PARQUET_RERUN_SQL = "WITH " + _KEYED + "," + _HISTORY + """
SELECT * FROM history WHERE session_date NOT IN (SELECT session_date FROM keyed)
UNION ALL SELECT * FROM keyed
"""

SESSION_HISTORY_MERGE_SQL = "WITH " + _KEYED + "," + _HISTORY + """
SELECT * FROM history WHERE session_key NOT IN (SELECT session_key FROM keyed)
UNION ALL SELECT * FROM keyed
"""

SESSION_KEY_CONFLICTS_SQL = "WITH " + _KEYED + "," + _HISTORY + """
SELECT h.session_key, h.session_start AS old_session_start, k.session_start AS new_session_start,
       h.total_events AS old_total_events, k.total_events AS new_total_events,
       h.is_bounce AS old_is_bounce, k.is_bounce AS new_is_bounce
FROM history h JOIN keyed k ON h.session_key = k.session_key
WHERE h.session_start IS DISTINCT FROM k.session_start OR h.session_end IS DISTINCT FROM k.session_end
   OR h.total_events IS DISTINCT FROM k.total_events
   OR h.unique_event_types IS DISTINCT FROM k.unique_event_types
   OR h.is_bounce IS DISTINCT FROM k.is_bounce
"""

# Served totals after the upsert, without the generated id and audit times.
TOTALS_BATCH_UPSERT_SQL = "WITH " + _CHECKED + """
SELECT m.user_id, m.event_type, timezone('UTC', m.window_start) AS window_start,
       timezone('UTC', m.window_end) AS window_end,
       CAST(m.total_value AS BIGINT) AS total_value, CAST(m.event_count AS BIGINT) AS event_count
FROM minute_totals m
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.user_id = m.user_id AND t.event_type = m.event_type
                  AND t.window_start = timezone('UTC', m.window_start))
UNION ALL
SELECT user_id, event_type, window_start, window_end, total_value, events_count FROM totals
"""
