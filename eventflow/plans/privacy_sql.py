"""Reference SQL (DuckDB dialect) for the privacy jobs."""

DEPARTED_USER_ERASURE_SQL = """
WITH gone AS (SELECT trim(user_id, ' ') AS who FROM user_outcomes WHERE churned = 1 AND user_id IS NOT NULL),
lost AS (SELECT event_id FROM web_events WHERE trim(user_id, ' ') IN (SELECT who FROM gone)),
flags AS (
    SELECT 'web_events' AS table_name, coalesce(trim(user_id, ' ') IN (SELECT who FROM gone), false) AS erased FROM web_events
    UNION ALL
    SELECT 'page_views', event_id IS NOT NULL AND event_id IN (SELECT event_id FROM lost WHERE event_id IS NOT NULL) FROM page_views
    UNION ALL
    SELECT 'session_history', coalesce(trim(user_id, ' ') IN (SELECT who FROM gone), false) FROM session_history
)
SELECT table_name, count(*) FILTER (WHERE erased) AS erased_rows, count(*) FILTER (WHERE NOT erased) AS kept_rows
FROM flags GROUP BY 1
"""
