"""Reference SQL (DuckDB dialect) for the streaming jobs in :mod:`eventflow.plans.streams`.

The archive holds every message once; its contents do not depend on batch
boundaries, so they are stated exactly.  Watermarked totals do depend on
them; :data:`LATE_TOTAL_BOUNDS_SQL` gives, per window key, the totals over
all events and over the events no watermark may drop, which bound them.
"""

from eventflow.plans.topic_sql import _CHECKED

_ARCHIVE = _CHECKED + """,
archive AS (
    SELECT CASE WHEN reject_reason IS NULL THEN CAST(user_long AS INTEGER) END AS user_id,
           CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.event_type') END AS event_type,
           CASE WHEN reject_reason IS NULL THEN CAST(value_long AS INTEGER) END AS value,
           CASE WHEN reject_reason IS NULL THEN timezone('UTC', ts) END AS event_time,
           "partition", "offset",
           CASE WHEN reject_reason IS NULL THEN strftime(timezone('UTC', ts), '%Y-%m-%d %H-%M-%S') END
               AS event_date_time,
           reject_reason
    FROM reasoned
)"""

STREAM_ARCHIVE_SQL = "WITH " + _ARCHIVE + " SELECT * FROM archive"

ARCHIVE_PARTITION_READ_SQL = "WITH " + _ARCHIVE + """
SELECT * FROM archive WHERE event_date_time = '2026-03-15 12-00-00'
"""

ARCHIVE_TIME_RANGE_READ_SQL = "WITH " + _ARCHIVE + """
SELECT user_id, event_type, value, event_time, "partition", "offset", event_date_time FROM archive
WHERE reject_reason IS NULL
  AND event_time >= TIMESTAMP '2026-03-15 00:00:00' AND event_time < TIMESTAMP '2026-03-16 00:00:00'
"""

ARCHIVE_COMPACTION_DAILY_SQL = "WITH " + _ARCHIVE + """
SELECT *, CAST(event_time AS DATE) AS event_date FROM archive
"""

# Valid events in arrival order, with the ones that a 30-second watermark may drop.
_FLAGGED = _CHECKED + """,
marked AS (
    SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM decoded
),
flagged AS (
    SELECT *, coalesce(high_water IS NOT NULL
              AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= high_water - INTERVAL 30 SECOND, false)
              AS late
    FROM marked
)"""

_BOUNDS = """
SELECT date_trunc('minute', event_time) AS window_start, user_id, event_type,
       CAST(sum(value) AS BIGINT) AS all_value, count(*) AS all_events,
       CAST(coalesce(sum(value) FILTER (WHERE NOT late), 0) AS BIGINT) AS kept_value,
       count(*) FILTER (WHERE NOT late) AS kept_events
"""

LATE_TOTAL_BOUNDS_SQL = "WITH " + _FLAGGED + _BOUNDS + "FROM flagged GROUP BY ALL"

# The same where equal payloads are one event, which arrives with the first of them.
UNIQUE_TOTAL_BOUNDS_SQL = "WITH " + _FLAGGED + """,
firsts AS (
    SELECT flagged.* FROM flagged JOIN event_messages m USING ("partition", "offset")
    QUALIFY row_number() OVER (PARTITION BY m.value ORDER BY m."timestamp", "partition", "offset") = 1
)""" + _BOUNDS + "FROM firsts GROUP BY ALL"

# Plays and pauses with the seconds by which each arrived behind the latest event before it.
PLAYS_AND_PAUSES_SQL = "WITH " + _FLAGGED + """
SELECT user_id, event_type, epoch(event_time) AS at, coalesce(epoch(high_water) - epoch(event_time), 0) AS behind
FROM flagged WHERE event_type IN ('play', 'pause')
"""
