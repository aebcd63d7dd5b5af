"""Physical plans: pushdown, pruning, and no per-key sort of all events."""

from __future__ import annotations

import os

from eventflow.plans import clicks as C
from eventflow.plans import streams as S
from eventflow.plans import topic as P
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_scan(spark, tiny_dir):
    text = plan(C.clicks(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,click)]" in text


def test_projection_prunes_columns(spark, tiny_dir):
    text = plan(C.click_users(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:string,event_type:string>" in text


def test_session_metrics_sorts_no_events(spark, tiny_dir):
    # Only the per-(user, bucket) summary is sorted, never the events by time.
    text = plan(C.session_metrics(spark, tiny_dir))
    for line in text.splitlines():
        if "Sort [" in line:
            assert "event_time" not in line, line
    assert text.count("FileScan") == 1 and "Join" not in text


def test_event_gaps_windows_per_bucket(spark, tiny_dir):
    text = plan(C.event_gaps(spark, tiny_dir))
    windows = [line for line in text.splitlines() if "Window [lag(event_time" in line]
    assert windows and all("_sess_bucket" in line for line in windows)


def test_decode_parses_once(spark, tiny_dir):
    text = plan(P.decode_events(spark, tiny_dir))
    assert text.count("parseJson") == 2


def test_archive_range_read_prunes_partitions(spark):
    tables = os.path.join(data_root(), "sf0.001")
    df = S.archive_time_range_read(spark, tables)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(event_hour" in text
