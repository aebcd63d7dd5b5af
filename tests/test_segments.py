"""Segments against the properties that define them, recomputed with numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from eventflow.operators.segments import user_segments
from eventflow.plans import clicks
from tests.conftest import data_root

LOGGED = ["sessions", "avg_events_per_session", "avg_duration_sec", "active_days"]


@pytest.mark.parametrize("which", ["odd", "sf0.001", "sf0.01"])
def test_users_are_with_the_nearest_centre(spark, which):
    tables = os.path.join(data_root(), which)
    features = clicks.user_behavior_features(spark, tables).toPandas()
    found = clicks.user_segments(spark, tables).toPandas()
    assert len(found) == len(features) and found["user_id"].is_unique
    rows = features.merge(found, on="user_id")
    points = np.column_stack([*(np.log1p(rows[c].astype(float)) for c in LOGGED), rows["bounce_rate"]])
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    segment = rows["segment"].to_numpy()
    centres = np.array([points[segment == s].mean(axis=0) for s in range(1, 6)])
    far = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = far[np.arange(len(points)), segment - 1]
    assert np.mean(own <= far.min(axis=1) + 1e-9) >= 0.99
    assert own.sum() <= 0.3 * (points ** 2).sum()
    assert rows.groupby("segment")["total_events"].mean().is_monotonic_increasing


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_few_different_points_are_segments_of_their_own(spark, kinds):
    rows = [(f"{i}-{n}", i + 1, 10 * i, float(i), 1.0, 0.5, 1) for i in range(kinds) for n in range(2)]
    schema = "user_id string, sessions long, total_events long, avg_events_per_session double, avg_duration_sec double, bounce_rate double, active_days long"
    found = user_segments(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["user_id"], r["segment"]) for r in found) == [(f"{i}-{n}", i + 1) for i in range(kinds) for n in range(2)]
