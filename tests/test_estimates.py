"""Approximate and learned results against exact computations and held-out labels."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import clicks as C
from eventflow.plans import clicks_sql as CQ
from eventflow.plans import topic as P
from eventflow.plans import topic_sql as TQ
from tests.compare import _norm, duck
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return os.path.join(data_root(), request.param)


def within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_daily_active_users(spark, tables):
    exact = {_norm(d): (u, e) for d, u, e in duck(tables).sql(CQ.DAILY_EVENTS_EXACT_SQL).fetchall()}
    got = C.daily_active_users_approx(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        users, events = exact[_norm(r["event_date"])]
        assert r["events"] == events and within(r["users"], users)


def test_minute_unique_devices(spark, tables):
    exact = {(_norm(w), t): (e, d) for w, t, e, d in duck(tables).sql(TQ.MINUTE_EVENTS_SQL).fetchall()}
    got = P.minute_unique_users_approx(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        events, devices = exact[(_norm(r["window_start"]), r["event_type"])]
        assert r["events"] == events and within(r["devices"], devices)


def test_duration_quantiles(spark, tables):
    durations = sorted(
        r[0] for r in duck(tables).sql(f"SELECT session_duration_sec FROM ({CQ.SESSION_METRICS_SQL})").fetchall()
    )
    n = len(durations)
    row = C.session_duration_quantiles(spark, tables).collect()[0]
    assert row["sessions"] == n
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = row[col]
        assert value in durations
        lo = sum(1 for d in durations if d < value)
        hi = sum(1 for d in durations if d <= value)
        # some rank of this value lies within 1% of n of the target rank
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_churn_scores_rank_labels(spark, tables):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from eventflow.sources.tables import read_table

    scores = C.churn_prediction(spark, tables)
    labels = read_table(spark, tables, "user_outcomes").where(F.col("churned").isNotNull())
    features = C.user_behavior_features(spark, tables).select("user_id")
    expected = labels.join(features, "user_id").count()
    assert scores.count() == expected == scores.select("user_id").distinct().count()
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    joined = scores.join(labels, "user_id").select(
        F.col("churn_score").alias("rawPrediction"), F.col("churned").cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.68


def test_encoded_payloads_decode_back(spark, tables):
    from eventflow.operators.topic import decode_messages

    encoded = P.encoded_events(spark, tables)
    as_messages = encoded.select("partition", "offset", F.encode("payload", "UTF-8").alias("value"))
    back = decode_messages(as_messages)
    original = P.decode_events(spark, tables)
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    cols = ["partition", "offset", "user_id", "event_type", "value", "event_time"]
    diff = back.select(*cols).exceptAll(original.select(*cols))
    assert diff.count() == 0 and back.count() == original.count()


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_summaries_of_hours_and_days(spark, which):
    tables = os.path.join(data_root(), which)
    periods = {}
    for user, at, delay in duck(tables).sql("WITH " + TQ._CHECKED + """
        SELECT user_id, event_time, CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000) AS BIGINT) FROM decoded
    """).fetchall():
        for period, start in (("hour", at.replace(minute=0, second=0)), ("day", at.replace(hour=0, minute=0, second=0))):
            periods.setdefault((period, start), []).append((user, delay))
    rows = P.activity_summary_rollup(spark, tables).collect()
    assert len(rows) == len(periods)
    for r in rows:
        events = periods[r["period"], dt.datetime.fromisoformat(_norm(r["period_start"]))]
        exact, delays = len({user for user, _ in events}), [delay for _, delay in events]
        assert r["events"] == len(events) and abs(r["devices"] - exact) <= (0.05 * exact if exact >= 100 else 0)
        for q, value in ((0.5, r["delay_p50_ms"]), (0.95, r["delay_p95_ms"])):
            assert sum(d < value for d in delays) <= (q + 0.01) * len(delays)
            assert sum(d <= value for d in delays) >= (q - 0.01) * len(delays)
