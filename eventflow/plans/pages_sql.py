"""Reference SQL (DuckDB dialect) for the page jobs in :mod:`eventflow.plans.pages`.

One window per user or session over the whole sequence, and a join of each
session's pages with themselves: the direct statement of each result.
"""

from eventflow.plans.clicks_sql import _SEQUENCED

PURCHASE_ATTRIBUTION_SQL = "WITH " + _SEQUENCED + r""",
hosts AS (
    SELECT event_id, nullif(lower(regexp_extract(referrer, '://([^/:?#]*)', 1)), '') AS source FROM page_views
),
events AS (
    SELECT DISTINCT event_id, user_id, event_type, event_time,
           CASE WHEN source <> 'www.shop.example' THEN {'source': source, 'at': event_time} END AS referral
    FROM sequenced LEFT JOIN hosts USING (event_id)
),
credited AS (
    SELECT *, last_value(referral IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY event_time, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS credit
    FROM events
)
SELECT event_id, user_id, event_time AS purchase_time, credit.source AS source, credit.at AS referred_at
FROM credited WHERE event_type = 'purchase'
"""

_VIEWS = _SEQUENCED + r""",
views AS (
    SELECT DISTINCT user_id, session_id, event_time, event_id, regexp_extract(page, '^[^?#]*') AS path
    FROM sequenced JOIN page_views USING (event_id) WHERE page IS NOT NULL
)"""

PAGE_FLOW_SQL = "WITH " + _VIEWS + """,
steps AS (
    SELECT path, lead(path) OVER (PARTITION BY user_id, session_id ORDER BY event_time, event_id) AS next_path FROM views
)
SELECT path, next_path, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY path) AS share
FROM steps GROUP BY path, next_path
"""

RELATED_PAGES_SQL = "WITH " + _VIEWS + """,
held AS (SELECT DISTINCT user_id, session_id, path FROM views),
sizes AS (SELECT path, count(*) AS n FROM held GROUP BY path),
together AS (
    SELECT a.path, b.path AS related_path, count(*) AS sessions
    FROM held a JOIN held b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.path <> b.path
    GROUP BY ALL
),
ranked AS (
    SELECT t.path, related_path, sessions, sessions / (s.n + r.n - sessions) AS similarity
    FROM together t JOIN sizes s ON s.path = t.path JOIN sizes r ON r.path = related_path
)
SELECT path, CAST(rank AS INTEGER) AS rank, related_path, sessions, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY similarity DESC, sessions DESC, encode(related_path)) AS rank FROM ranked)
WHERE rank <= 10
"""
