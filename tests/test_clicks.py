"""Click-log jobs against the direct SQL statement of each result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.plans import clicks as C
from eventflow.plans import clicks_sql as Q
from eventflow.sources.tables import WEB_EVENTS_SCHEMA
from tests.compare import assert_same, duck

CASES = [
    (C.clicks, Q.FILTER_CLICKS_SQL),
    (C.click_users, Q.PROJECT_FILTERED_SQL),
    (C.click_count, Q.CLICK_COUNT_SQL),
    (C.count_by_type, Q.COUNT_BY_TYPE_SQL),
    (C.count_by_type_sql, Q.COUNT_BY_TYPE_CNT_SQL),
    (C.first_clicks, Q.TAKE_CLICKS_SQL),
    (C.doubled_ids, Q.SCALE_VALUES_SQL),
    (C.event_types, Q.EXTRACT_FIELD_SQL),
    (C.quarantine, Q.QUARANTINE_SQL),
    (C.event_gaps, Q.EVENT_GAPS_SQL),
    (C.sessionize, Q.SESSIONIZE_SQL),
    (C.session_metrics, Q.SESSION_METRICS_SQL),
    (C.bounce_single_event, Q.BOUNCE_SINGLE_EVENT_SQL),
    (C.user_session_totals, Q.USER_SESSION_TOTALS_SQL),
    (C.user_activity, Q.USER_ACTIVITY_SQL),
    (C.session_duration_range, Q.SESSION_DURATION_RANGE_SQL),
    (C.session_export, Q.SESSION_EXPORT_SQL),
    (C.daily_session_summary, Q.DAILY_SESSION_SUMMARY_SQL),
    (C.session_entry_types, Q.SESSION_ENTRY_TYPES_SQL),
    (C.user_behavior_features, Q.USER_BEHAVIOR_FEATURES_SQL),
    (C.conversion_rate_daily, Q.CONVERSION_RATE_DAILY_SQL),
    (C.funnel_conversion, Q.FUNNEL_CONVERSION_SQL),
    (C.session_length_histogram, Q.SESSION_LENGTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_matches_sql(spark, job, sql, which):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), which)
    assert_same(job(spark, tables), duck(tables), sql)

def test_few_rows_reach_every_partition(spark, tmp_path):
    rows = spark.createDataFrame([(i, "u", "view", None) for i in range(4)], WEB_EVENTS_SCHEMA)
    rows.repartitionById(4, F.col("event_id").cast("int")).write.parquet(f"{tmp_path}/web_events.parquet")
    spread = C.partition_profile(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, spread)) == [(0, 1), (1, 1), (2, 1), (3, 1)]
