"""Topic and serving-table jobs against the direct SQL statement of each result."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventflow.operators.concurrency import hourly_peaks
from eventflow.operators.topic import payload_fields
from eventflow.plans import topic as P
from eventflow.plans import topic_sql as Q
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (P.decode_events, Q.DECODE_EVENTS_SQL),
    (P.decode_rejects, Q.DECODE_REJECTS_SQL),
    (P.window_totals, Q.WINDOW_TOTALS_SQL),
    (P.totals_int_overflow, Q.TOTALS_INT_OVERFLOW_SQL),
    (P.late_message_report, Q.LATE_MESSAGE_REPORT_SQL),
    (P.duplicate_message_report, Q.DUPLICATE_MESSAGE_REPORT_SQL),
    (P.topic_partition_profile, Q.TOPIC_PARTITION_PROFILE_SQL),
    (P.sessions_from_archive, Q.SESSIONS_FROM_ARCHIVE_SQL),
    (P.peak_concurrent_devices, Q.PEAK_CONCURRENT_DEVICES_SQL),
    (P.payload_fields, Q.PAYLOAD_FIELDS_SQL),
    (P.latest_windows, Q.LATEST_WINDOWS_SQL),
    (P.hourly_totals_rollup, Q.HOURLY_TOTALS_ROLLUP_SQL),
    (P.top_devices_daily, Q.TOP_DEVICES_DAILY_SQL),
    (P.history_bounce_daily, Q.HISTORY_BOUNCE_DAILY_SQL),
    (P.hourly_active_devices, Q.HOURLY_ACTIVE_DEVICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_matches_sql(spark, job, sql, which):
    tables = os.path.join(data_root(), which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_json_types_as_written(spark):
    text = '{"a": 2.0, "b": 1e2, "c": %s, "d": -12345678901234567890, "": null, "a b": [1], "\\u00e9": true, "value": "1"} ' % ("1" * 45)
    rows = [(bytearray(text.encode()), None), (bytearray(b'{"a": 1} {'), None), (None, None), (bytearray(b"[1]"), None)]
    found = payload_fields(spark.createDataFrame(rows, "value binary, timestamp timestamp")).collect()
    assert {r["field"]: r["json_type"] for r in found} == {
        "a": "number", "b": "number", "c": "integer", "d": "integer", "": "null", "a b": "array", "\u00e9": "boolean", "value": "string",
    }
    assert not any(r["declared"] for r in found)


def test_peaks_of_sessions_over_hours(spark):
    at = lambda h, m=0, s=0: dt.datetime(2026, 3, 1, h, m, s, tzinfo=dt.timezone.utc)
    rows = [(at(0, 59, 59), at(2)), (at(1), at(1)), (at(1), at(1, 0, 1)), (at(2, 0, 1), at(2, 59, 59)), (None, at(5)), (at(4), at(4))]
    found = hourly_peaks(spark.createDataFrame(rows, "session_start timestamp, session_end timestamp")).orderBy("hour_start").collect()
    seconds = [(r["hour_start"].timestamp(), r["peak"], r["peak_time"].timestamp()) for r in found]
    assert seconds == [(at(0).timestamp(), 1, at(0, 59, 59).timestamp()), (at(1).timestamp(), 3, at(1).timestamp()),
                       (at(2).timestamp(), 1, at(2).timestamp()), (at(4).timestamp(), 1, at(4).timestamp())]


def test_choosing_valid_messages_does_not_repeat_the_decoding(spark, tiny_dir):
    plan = P.decode_events(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("variant" in line for line in filters)
