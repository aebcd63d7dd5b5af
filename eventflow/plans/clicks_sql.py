"""Reference SQL (DuckDB dialect) for the click-log jobs.

Each constant states, over a view ``web_events``, what the job of the same
name in :mod:`eventflow.plans.clicks` returns.  The tests run both and compare.
Sessions are computed the direct way here, with one window per user over the
whole sequence.
"""

# Usable rows: user present, time exactly yyyy-MM-dd HH:mm:ss and a real date.
_VALID = r"""
valid AS (
    SELECT event_id, user_id, event_type, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

# Previous time, gap, session starts and running session number per user.
_SEQUENCED = _VALID + r""",
gaps AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev_event_time
    FROM valid
),
marked AS (
    SELECT *,
           date_diff('second', prev_event_time, event_time) / 60.0 AS time_diff_min,
           CASE WHEN prev_event_time IS NULL
                  OR date_diff('second', prev_event_time, event_time) > 1800 THEN 1 ELSE 0 END AS new_session
    FROM gaps
),
sequenced AS (
    SELECT *, CAST(sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
    FROM marked
)"""

_SESSIONS = _SEQUENCED + r""",
sessions AS (
    SELECT user_id, session_id,
           min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS total_events, count(DISTINCT event_type) AS unique_event_types,
           CAST(date_diff('second', min(event_time), max(event_time)) AS BIGINT) AS session_duration_sec,
           CASE WHEN count(DISTINCT event_type) = 1 THEN 1 ELSE 0 END AS is_bounce,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS converted
    FROM sequenced GROUP BY user_id, session_id
)"""

FILTER_CLICKS_SQL = "SELECT * FROM web_events WHERE event_type = 'click'"

PROJECT_FILTERED_SQL = "SELECT user_id FROM web_events WHERE event_type = 'click'"

CLICK_COUNT_SQL = "SELECT count(*) AS clicks FROM web_events WHERE event_type = 'click'"

COUNT_BY_TYPE_SQL = "SELECT event_type, count(*) AS count FROM web_events GROUP BY event_type"

COUNT_BY_TYPE_CNT_SQL = "SELECT event_type, count(*) AS cnt FROM web_events GROUP BY event_type"

TAKE_CLICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS n, event_id, user_id, event_type, event_time
FROM (SELECT * FROM web_events WHERE event_type = 'click' ORDER BY event_id LIMIT 5)
"""

SCALE_VALUES_SQL = "SELECT event_id, event_id * 2 AS doubled FROM web_events"

EXTRACT_FIELD_SQL = "SELECT event_type FROM web_events"

QUARANTINE_SQL = r"""
SELECT event_id, user_id, event_type, event_time,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN event_time IS NULL THEN 'null_time'
            ELSE 'bad_time' END AS reason
FROM web_events
WHERE user_id IS NULL OR event_time IS NULL
   OR NOT regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   OR try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NULL
"""

EVENT_GAPS_SQL = "WITH " + _SEQUENCED + """
SELECT event_id, user_id, event_type, event_time, prev_event_time, time_diff_min FROM sequenced
"""

SESSIONIZE_SQL = "WITH " + _SEQUENCED + """
SELECT event_id, user_id, event_type, event_time, prev_event_time, time_diff_min,
       CAST(new_session AS INTEGER) AS new_session, session_id
FROM sequenced
"""

SESSION_METRICS_SQL = "WITH " + _SESSIONS + """
SELECT user_id, session_id, session_start, session_end, total_events, unique_event_types,
       session_duration_sec, CAST(is_bounce AS INTEGER) AS is_bounce
FROM sessions
"""

BOUNCE_SINGLE_EVENT_SQL = "WITH " + _SESSIONS + """
SELECT user_id, session_id, session_start, session_end, total_events, unique_event_types,
       session_duration_sec, CAST(CASE WHEN total_events = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_bounce
FROM sessions
"""

USER_SESSION_TOTALS_SQL = "WITH " + _SEQUENCED + """
SELECT event_id, user_id, event_type, event_time, CAST(new_session AS INTEGER) AS new_session,
       CAST(sum(new_session) OVER (PARTITION BY user_id) AS BIGINT) AS session_count
FROM sequenced
"""

USER_ACTIVITY_SQL = "WITH " + _SEQUENCED + """
SELECT user_id, CAST(sum(new_session) AS BIGINT) AS session_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS total_events, count(DISTINCT event_type) AS unique_event_types,
       CAST(date_diff('second', min(event_time), max(event_time)) AS BIGINT) AS span_sec
FROM sequenced GROUP BY user_id
"""

SESSION_DURATION_RANGE_SQL = "WITH " + _SESSIONS + """
SELECT min(session_duration_sec) AS min_session_duration, max(session_duration_sec) AS max_session_duration
FROM sessions
"""

SESSION_EXPORT_SQL = "WITH " + _SESSIONS + """
SELECT user_id, session_id,
       strftime(session_start, '%Y-%m-%d %H:%M:%S') AS session_start,
       strftime(session_end, '%Y-%m-%d %H:%M:%S') AS session_end,
       total_events, unique_event_types, session_duration_sec, CAST(is_bounce AS INTEGER) AS is_bounce,
       CAST(session_start AS DATE) AS session_date,
       user_id || '-' || session_id || '-' || strftime(session_start, '%Y-%m-%d') AS session_key
FROM sessions
"""

DAILY_SESSION_SUMMARY_SQL = "WITH " + _SESSIONS + """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       count(DISTINCT user_id) AS users, CAST(sum(is_bounce) AS BIGINT) AS bounces,
       sum(is_bounce) / count(*) AS bounce_rate, avg(session_duration_sec) AS avg_duration_sec,
       CAST(sum(total_events) AS BIGINT) AS total_events
FROM sessions GROUP BY 1
"""

SESSION_ENTRY_TYPES_SQL = "WITH " + _SEQUENCED + """
SELECT event_type AS entry_type, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM sequenced WHERE new_session = 1 GROUP BY event_type
"""

USER_BEHAVIOR_FEATURES_SQL = "WITH " + _SESSIONS + """
SELECT user_id, count(*) AS sessions, CAST(sum(total_events) AS BIGINT) AS total_events,
       sum(total_events) / count(*) AS avg_events_per_session,
       avg(session_duration_sec) AS avg_duration_sec, avg(is_bounce) AS bounce_rate,
       count(DISTINCT CAST(session_start AS DATE)) AS active_days,
       min(session_start) AS first_seen, max(session_end) AS last_seen
FROM sessions GROUP BY user_id
"""

CONVERSION_RATE_DAILY_SQL = "WITH " + _SESSIONS + """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       CAST(sum(converted) AS BIGINT) AS converted, sum(converted) / count(*) AS conversion_rate
FROM sessions GROUP BY 1
"""

FUNNEL_CONVERSION_SQL = "WITH " + _SEQUENCED + """,
s1 AS (SELECT user_id, session_id, min(event_time) AS t FROM sequenced
       WHERE event_type = 'view' GROUP BY ALL),
s2 AS (SELECT q.user_id, q.session_id, min(q.event_time) AS t FROM sequenced q JOIN s1 USING (user_id, session_id)
       WHERE q.event_type = 'click' AND q.event_time >= s1.t GROUP BY ALL),
s3 AS (SELECT q.user_id, q.session_id, min(q.event_time) AS t FROM sequenced q JOIN s2 USING (user_id, session_id)
       WHERE q.event_type = 'add_to_cart' AND q.event_time >= s2.t GROUP BY ALL),
s4 AS (SELECT q.user_id, q.session_id, min(q.event_time) AS t FROM sequenced q JOIN s3 USING (user_id, session_id)
       WHERE q.event_type = 'purchase' AND q.event_time >= s3.t GROUP BY ALL),
counts AS (
    SELECT 1 AS step, 'view' AS event_type, (SELECT count(*) FROM s1) AS sessions
    UNION ALL SELECT 2, 'click', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'add_to_cart', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
)
SELECT CAST(step AS INTEGER) AS step, event_type, CAST(sessions AS BIGINT) AS sessions,
       CASE WHEN (SELECT count(*) FROM s1) > 0 THEN sessions / (SELECT count(*) FROM s1) END AS rate
FROM counts
"""

SESSION_DURATION_COUNT_SQL = "WITH " + _SESSIONS + " SELECT count(*) AS sessions FROM sessions"

DAILY_EVENTS_EXACT_SQL = "WITH " + _VALID + """
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS users, count(*) AS events
FROM valid GROUP BY 1
"""

SESSION_LENGTH_HISTOGRAM_SQL = "WITH " + _SESSIONS + """,
banded AS (
    SELECT CAST(session_start AS DATE) AS session_date,
           CASE WHEN session_duration_sec < 1 THEN '0s'
                WHEN session_duration_sec < 60 THEN 'under_1m'
                WHEN session_duration_sec < 600 THEN '1m_10m'
                WHEN session_duration_sec <= 1800 THEN '10m_30m'
                ELSE 'over_30m' END AS band
    FROM sessions
)
SELECT session_date, band, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY session_date) AS share
FROM banded GROUP BY session_date, band
"""

WEEKLY_RETENTION_SQL = "WITH " + _VALID + """,
active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start FROM valid
),
weeks AS (
    SELECT a.week_start, count(*) AS active_users, count(b.user_id) AS returned
    FROM active a LEFT JOIN active b ON b.user_id = a.user_id AND b.week_start = a.week_start + 7
    GROUP BY a.week_start
)
SELECT week_start, active_users,
       CASE WHEN week_start < (SELECT max(week_start) FROM weeks) THEN returned END AS returned_users,
       CASE WHEN week_start < (SELECT max(week_start) FROM weeks) THEN returned / active_users END AS retention
FROM weeks
"""
