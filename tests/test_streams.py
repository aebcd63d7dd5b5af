"""Streaming jobs: exact archive contents, bounded watermarked totals, fan-out."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from eventflow.plans import streams as S
from eventflow.plans import streams_sql as Q
from eventflow.sources.tables import read_table
from tests.compare import _norm, assert_same, duck
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (S.stream_archive, Q.STREAM_ARCHIVE_SQL),
        (S.archive_glob_read, Q.STREAM_ARCHIVE_SQL),
        (S.archive_partition_read, Q.ARCHIVE_PARTITION_READ_SQL),
        (S.archive_time_range_read, Q.ARCHIVE_TIME_RANGE_READ_SQL),
        (S.archive_compaction_daily, Q.ARCHIVE_COMPACTION_DAILY_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_archive_contents(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


def bounds(tables, sql=Q.LATE_TOTAL_BOUNDS_SQL):
    rel = duck(tables).sql(sql)
    out = {}
    for row in rel.fetchall():
        key = (_norm(row[0]), row[1], row[2])
        out[key] = row[3:]
    return out


def check_bounded(rows, bound, value_col, count_col, allow_absent_old=None):
    seen = set()
    for r in rows:
        key = (_norm(r["window_start"]), r["user_id"], r["event_type"])
        seen.add(key)
        if key not in bound:
            assert allow_absent_old is not None and key in allow_absent_old, key
            continue
        all_v, all_n, kept_v, kept_n = bound[key]
        if allow_absent_old is not None and key in allow_absent_old and kept_n == 0:
            continue
        assert kept_v <= r[value_col] <= all_v or all_v <= r[value_col] <= kept_v, (key, r)
        assert kept_n <= r[count_col] <= all_n, (key, r)
    for key, (_, _, _, kept_n) in bound.items():
        if kept_n > 0:
            assert key in seen, key


def test_late_data_bounds(spark, tables):
    rows = S.stream_late_data(spark, tables).collect()
    check_bounded(rows, bounds(tables), "total_value", "events_count")


def test_repeated_messages_count_once(spark, tables):
    rows = S.stream_unique_totals(spark, tables).collect()
    check_bounded(rows, bounds(tables, Q.UNIQUE_TOTAL_BOUNDS_SQL), "total_value", "events_count")


def test_play_times_equal_a_batch_computation(spark, tables):
    found = {(r["user_id"], int(r["play_start"].timestamp())): r for r in S.stream_play_time(spark, tables).collect()}
    events = duck(tables).sql(Q.PLAYS_AND_PAUSES_SQL).fetchall()
    newest = max(at for _, _, at, _ in events)
    of_device = {}
    for user, kind, at, behind in events:
        of_device.setdefault(user, []).append((int(at), kind, behind < 30))
    exact = 0
    for user, rows in of_device.items():
        times = sorted({at for at, _, _ in rows})
        for start in {at for at, kind, _ in rows if kind == "play"}:
            later = [t for t in times if start < t <= start + 1800]
            row = found.pop((user, start), None)
            if row is not None:
                assert int(row["play_end"].timestamp()) in later and row["play_sec"] == int(row["play_end"].timestamp()) - start
            if later and start <= newest - 1830 and all(on_time for at, _, on_time in rows if start <= at <= later[0]):
                assert row is not None and row["play_sec"] == later[0] - start
                exact += 1
    assert not found and exact > 0


def test_window_upsert_bounds(spark, tables):
    from eventflow.sources.tables import read_table

    rows = S.stream_window_upsert(spark, tables).collect()
    old = {
        (_norm(r["window_start"]), r["user_id"], r["event_type"]): r
        for r in read_table(spark, tables, "minute_totals").collect()
    }
    check_bounded(rows, bounds(tables), "total_value", "event_count", allow_absent_old=old)
    for r in rows:
        key = (_norm(r["window_start"]), r["user_id"], r["event_type"])
        if key in old:
            assert r["id"] == old[key]["id"] and r["created_at"] == old[key]["created_at"]
        assert r["updated_at"] >= r["created_at"]
    assert len({r["id"] for r in rows}) == len(rows)


def test_fanout_agrees(spark, tables):
    rows = {r["event_type"]: r for r in S.stream_fanout(spark, tables).collect()}
    con = duck(tables)
    from eventflow.plans.topic_sql import DECODE_EVENTS_SQL

    per_type = dict(con.sql(f"SELECT event_type, count(*) FROM ({DECODE_EVENTS_SQL}) GROUP BY 1").fetchall())
    kept = {}
    for (_, _, etype), (_, _, _, kept_n) in bounds(tables).items():
        kept[etype] = kept.get(etype, 0) + kept_n
    assert set(rows) == set(per_type)
    for etype, r in rows.items():
        assert r["archived"] == per_type[etype]
        assert kept[etype] <= r["counted"] <= r["archived"]


def test_streaming_sessions_cover_valid_events(spark, tables):
    sessions = S.streaming_sessions(spark, tables)
    con = duck(tables)
    from eventflow.plans.topic_sql import DECODE_EVENTS_SQL

    total = con.sql(f"SELECT count(*) FROM ({DECODE_EVENTS_SQL})").fetchall()[0][0]
    emitted = sessions.groupBy().sum("total_events").collect()[0][0] or 0
    assert 0 < emitted <= total
    assert sessions.where("session_end < session_start").count() == 0


def test_reconcile_accounts_for_every_batch_event(spark, tables):
    rows = S.stream_vs_batch_reconcile(spark, tables).collect()
    bound = bounds(tables)
    assert len(rows) == len(bound)
    for r in rows:
        all_v, all_n, kept_v, kept_n = bound[(_norm(r["window_start"]), r["user_id"], r["event_type"])]
        assert r["batch_events"] == all_n and r["batch_total_value"] == all_v
        # what the watermark dropped is at most the late events of the key
        assert 0 <= r["dropped_events"] <= all_n - kept_n


def test_archive_runs_after_another_query_failed(spark, tiny_dir, tmp_path):
    # A stream that fails on purpose must not stop later ones of the session.
    broken = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    failing = broken.select(F.raise_error(F.lit("made up for the test")).alias("x")).writeStream.format("noop")
    query = failing.option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    with pytest.raises(Exception):
        query.awaitTermination(60)
    assert S.stream_archive(spark, tiny_dir).count() == read_table(spark, tiny_dir, "event_messages").count()
