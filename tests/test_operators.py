"""Operators on small frames built here, including edge rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventflow.config import use_utc
from eventflow.functions.payload import decode_payload
from eventflow.operators import sessions as S
from eventflow.operators.validate import rejected_rows, valid_events


def frame(spark, rows):
    use_utc(spark)
    return spark.createDataFrame(rows, "event_id long, user_id string, event_type string, event_time string")


def metrics(spark, rows):
    out = S.session_metrics(valid_events(frame(spark, rows)), "user_id", "event_time", "event_type")
    return sorted(
        (r["user_id"], r["session_id"], r["total_events"], r["unique_event_types"], r["session_duration_sec"], r["is_bounce"])
        for r in out.collect()
    )


def test_worked_example(spark):
    rows = [
        (1, "u1", "click", "2025-12-27 10:00:00"),
        (2, "u1", "view", "2025-12-27 10:05:00"),
        (3, "u1", "click", "2025-12-27 10:45:00"),
        (4, "u2", "view", "2025-12-27 11:00:00"),
        (5, "u2", "click", "2025-12-27 11:20:00"),
    ]
    assert metrics(spark, rows) == [("u1", 1, 2, 2, 300, 0), ("u1", 2, 1, 1, 0, 1), ("u2", 1, 2, 2, 1200, 0)]


def test_gap_edges_ties_and_midnight(spark):
    rows = [
        (1, "a", "click", "2024-01-01 00:00:00"),
        (2, "a", "click", "2024-01-01 00:30:00"),  # exactly 1800 s: same session
        (3, "a", "view", "2024-01-01 01:00:01"),  # 1801 s: new session
        (4, "b", "click", "2024-01-01 00:00:00"),
        (5, "b", "view", "2024-01-01 02:00:00"),
        (6, "b", "click", "2024-01-01 02:00:00"),  # tie at a session start
        (7, "c", "view", "2024-01-01 23:50:00"),
        (8, "c", "click", "2024-01-02 00:10:00"),  # midnight does not split
        (9, "d", None, "2024-01-01 00:00:00"),  # null type is no type
        (10, "a", "view", "2024-01-01 01:00:01"),
        (10, "a", "view", "2024-01-01 01:00:01"),  # a repeated row counts twice
    ]
    assert metrics(spark, rows) == [
        ("a", 1, 2, 1, 1800, 1),
        ("a", 2, 3, 1, 0, 1),
        ("b", 1, 1, 1, 0, 1),
        ("b", 2, 2, 2, 0, 0),
        ("c", 1, 2, 2, 1200, 0),
        ("d", 1, 1, 0, 0, 0),
    ]


def brute_force_sessions(rows, gap=1800):
    """Sessions by one ordered pass per user, for comparison."""
    by_user = {}
    for event_id, user, kind, text in rows:
        by_user.setdefault(user, []).append((dt.datetime.fromisoformat(text), event_id, kind))
    out = []
    for user, events in by_user.items():
        events.sort(key=lambda e: (e[0], e[1]))
        sessions = []
        for e in events:
            if not sessions or (e[0] - sessions[-1][-1][0]).total_seconds() > gap:
                sessions.append([])
            sessions[-1].append(e)
        for n, sess in enumerate(sessions, start=1):
            kinds = {k for _, _, k in sess if k is not None}
            span = int((sess[-1][0] - sess[0][0]).total_seconds())
            out.append((user, n, len(sess), len(kinds), span, 1 if len(kinds) == 1 else 0))
    return sorted(out)


def test_bucket_size_does_not_change_sessions(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        user = "hot" if i % 3 else f"u{i % 7}"
        t = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.choice([0, 1799, 1800, 1801, 3600, 7200]) * rng.randint(0, 30))
        rows.append((i, user, rng.choice(["view", "click", None]), t.strftime("%Y-%m-%d %H:%M:%S")))
    rows.append(rows[10])  # a repeated row
    expected = brute_force_sessions(rows)
    assert metrics(spark, rows) == expected
    sessions = {r[:2]: r[2] for r in expected}
    valid = valid_events(frame(spark, rows))
    for size in (1, 60, 600, 1799, 1800):
        counts = S.assign_sessions(valid, "user_id", "event_time", bucket_seconds=size).groupBy("user_id", "session_id").count()
        assert {(r[0], r[1]): r[2] for r in counts.collect()} == sessions


def test_validation_reasons(spark):
    rows = [
        (1, None, "view", "2024-01-01 00:00:00"),
        (2, "u", "view", None),
        (3, "u", "view", "0000-00-00 00:00:00"),
        (4, "u", "view", "2024-01-01 00:00:00.123"),
        (5, "u", "view", "2024-01-01T00:00:00Z"),
        (6, "u", "view", "2024-02-30 00:00:00"),
        (7, "u", "view", ""),
        (8, "u", None, "2024-01-01 00:00:00"),
        (9, "u ", "view", "2024-01-01 00:00:00"),
    ]
    df = frame(spark, rows)
    reasons = {r["event_id"]: r["reason"] for r in rejected_rows(df).collect()}
    assert reasons == {1: "null_user", 2: "null_time", 3: "bad_time", 4: "bad_time", 5: "bad_time",
                       6: "bad_time", 7: "bad_time"}
    valid = valid_events(df).collect()
    assert sorted(r["event_id"] for r in valid) == [8, 9]
    assert valid[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0)


def test_payload_reasons(spark):
    # Payloads below are made up for this test, including the broken ones.
    cases = {
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"}': None,
        b'{"event_type": "p\xe2\x80\x8by ", "value": -2, "user_id": 1, "x": [1], "event_time": "2024-03-01T08:00:00+02:00"}': None,
        b"{oops": "not_json",
        b"": "not_json",
        b"[1, 2]": "not_json",
        b"null": "not_json",
        b'{"user_id": 1} trailing': "not_json",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"} garbage}': "not_json",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"}] x]': "not_json",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"} {"a": 1}': "not_json",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"}, {"a": 1}': "not_json",
        b'{"x": 1, "user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play", "x": 2}': None,
        b"\xff\xfe": "not_json",
        b'{"user_id": 7, "value": 3, "event_type": "play"}': "missing_field",
        b'{"user_id": null, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"}': "missing_field",
        b'{"user_id": "7", "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": "play"}': "bad_type",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 2.5, "event_type": "play"}': "bad_type",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3000000000, "event_type": "play"}': "bad_type",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00Z", "value": 3, "event_type": 5}': "bad_type",
        b'{"user_id": 7, "event_time": "x", "value": 3, "event_type": "play"}': "bad_time",
        b'{"user_id": 7, "event_time": "2024-03-01 08:00:00", "value": 3, "event_type": "play"}': "bad_time",
        b'{"user_id": 7, "event_time": "2024-03-01T08:00:00.5Z", "value": 3, "event_type": "play"}': "bad_time",
        b'{"user_id": 7, "event_time": "2024-02-30T08:00:00Z", "value": 3, "event_type": "play"}': "bad_time",
    }
    use_utc(spark)
    df = spark.createDataFrame([(bytearray(k),) for k in cases], "value binary").withColumn("k", F.col("value"))
    out = decode_payload(df, "value", keep=("k",)).collect()
    got = {bytes(r["k"]): r["reject_reason"] for r in out}
    assert got == cases
    ok = {bytes(r["k"]): r for r in out if r["reject_reason"] is None}
    second = ok[list(cases)[1]]
    assert second["event_type"] == "p​y " and second["value"] == -2
    assert second["event_time"] == dt.datetime(2024, 3, 1, 6, 0)


def test_salted_top_k_matches_brute_force(spark):
    from eventflow.operators.serving import top_k_per_group

    rng = random.Random(11)
    rows = [(f"g{i % 3}", i, rng.randint(0, 40)) for i in range(3000)]  # many ties on value
    df = spark.createDataFrame(rows, "g string, item long, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("item").asc()], 3, salt_column="item", salt_buckets=16)
    got = sorted((r["g"], r["rank"], r["item"]) for r in got.collect())
    expected = []
    for g in ("g0", "g1", "g2"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, n, r[1]) for n, r in enumerate(ranked, start=1)]
    assert got == sorted(expected)


def test_weekly_retention(spark):
    from eventflow.operators.session_reports import weekly_retention

    rng = random.Random(3)
    days = [(f"u{rng.randrange(12)}", dt.date(2024, 1, 1) + dt.timedelta(days=rng.choice([0, 3, 6, 7, 15, 27, 28]))) for _ in range(90)]
    df = spark.createDataFrame([(u, dt.datetime(d.year, d.month, d.day, 23, 59)) for u, d in days], "user_id string, event_time timestamp")
    weeks: dict = {}
    for user, day in days:
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), set()).add(user)
    expected = {w: (len(u), None if w == max(weeks) else len(u & weeks.get(w + dt.timedelta(days=7), set()))) for w, u in weeks.items()}
    assert {r["week_start"]: (r["active_users"], r["returned_users"]) for r in weekly_retention(df).collect()} == expected


def test_empty_user_id_counts(spark):
    from eventflow.operators.session_reports import approx_distinct

    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "user_id string")
    assert df.agg(approx_distinct("user_id")).first()[0] == 3
