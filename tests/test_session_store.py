"""Sessions updated load by load against sessions over all messages at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventflow.operators import session_store as store
from eventflow.plans import topic as P
from tests.conftest import data_root

METRICS = ["session_end", "total_events", "unique_event_types", "session_duration_sec", "total_value", "is_bounce"]


def applied(rows, until=None) -> dict:
    table = {}
    for r in sorted(rows, key=lambda r: r["load_date"]):
        if until and r["load_date"] > until:
            break
        key = (r["user_id"], r["session_start"])
        if r["change"] == "delete":
            assert all(r[c] is None for c in METRICS)
            del table[key]
        else:
            new = tuple(r[c] for c in METRICS)
            assert (r["change"] == "update") == (key in table) and table.get(key) != new
            table[key] = new
    return table


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_changes_add_up_to_all_sessions(spark, tmp_path, which):
    tables, log = os.path.join(data_root(), which), f"{tmp_path}/log"
    rows = P.device_session_changes(spark, tables, log).collect()
    assert len(rows) == len({(r["load_date"], r["user_id"], r["session_start"]) for r in rows})
    whole = {(r["user_id"], r["session_start"]): tuple(r[c] for c in METRICS) for r in P.sessions_from_archive(spark, tables).collect()}
    assert applied(rows) == whole


def test_late_events_join_sessions_and_reruns_change_nothing(spark, tmp_path):
    at = lambda minute: dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    loads = {
        dt.date(2026, 3, 1): [(1, at(0), "play", 1), (1, at(60), "stop", 2), (2, at(0), "", 5), (3, at(0), "play", 1)],
        # made up for the test: an event between two sessions, one before a session, one equal to a stored event
        dt.date(2026, 3, 2): [(1, at(30), "seek", 4), (2, at(-30), "", 1), (3, at(0), "play", 1), (4, at(0), "play", -1)],
        dt.date(2026, 3, 3): [(1, at(91), "play", 2**31 - 1), (5, at(-100_000), "play", 1)],
    }
    path = str(tmp_path)
    frame = lambda day: spark.createDataFrame(loads[day], "user_id int, event_time timestamp, event_type string, value int")
    state = lambda: sorted(store.session_changes(spark, path).collect(), key=str)
    for day in loads:
        store.load_sessions(frame(day), path, day)
    first = state()
    changes = {(r["load_date"].day, r["user_id"], r["session_start"].hour * 60 + r["session_start"].minute - 720): r["change"] for r in first}
    assert changes == {
        (1, 1, 0): "insert", (1, 1, 60): "insert", (1, 2, 0): "insert", (1, 3, 0): "insert",
        (2, 1, 0): "update", (2, 1, 60): "delete", (2, 2, -30): "insert", (2, 2, 0): "delete", (2, 3, 0): "update", (2, 4, 0): "insert",
        (3, 1, 91): "insert", (3, 5, -640): "insert",
    }
    for day in [dt.date(2026, 3, 3), dt.date(2026, 3, 2), dt.date(2026, 3, 1)]:
        store.load_sessions(frame(day), path, day)
    assert state() == first
    store.load_sessions(frame(dt.date(2026, 3, 1)).limit(0), path, dt.date(2026, 3, 4))
    assert state() == first
