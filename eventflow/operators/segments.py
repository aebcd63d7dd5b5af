"""Segments of users with similar behaviour, by k-means over their standardized features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.config import shared_dir

#: Counts and durations, which enter by their logarithm, and shares, which enter as they are.
LOGGED = ("sessions", "avg_events_per_session", "avg_duration_sec", "active_days")
PLAIN = ("bounce_rate",)


def standardized(features: DataFrame, columns: dict[str, Column]) -> Column:
    """An array of ``columns``, each with mean 0 and deviation 1 over ``features``, or 0 where it never varies."""
    facts = [f(c).alias(f"{f.__name__}_{n}") for n, c in columns.items() for f in (F.avg, F.stddev_pop, F.min, F.max)]
    known = features.agg(*facts).first()
    scaled = []
    for name, column in columns.items():
        mean, deviation, low, high = (known[f"{f}_{name}"] for f in ("avg", "stddev_pop", "min", "max"))
        scaled.append(F.lit(0.0) if low == high or not deviation else (column - mean) / deviation)
    return F.array(*scaled)


def user_segments(features: DataFrame, key: str = "user_id", segments: int = 5, starts: int = 5, seed: int = 11) -> DataFrame:
    """``key`` and ``segment``, from 1 for the users with the fewest events on average.

    ``features`` are those of :func:`eventflow.operators.session_reports.user_features`.
    Of several ``starts`` of k-means the closest fit counts.  With fewer than
    ``segments`` different points, each point is a segment; without users
    there is none.
    """
    shared_dir(features.sparkSession)
    features = features.checkpoint()  # one row a user; training passes over it many times
    columns = {c: F.log1p(c) for c in LOGGED} | {c: F.col(c).cast("double") for c in PLAIN}
    points = features.select(key, "total_events", standardized(features, columns).alias("point"))
    different = [r["point"] for r in points.select("point").distinct().limit(segments).collect()]
    if len(different) < segments:
        grouped = points.withColumn("group", F.xxhash64("point"))
    else:
        data = points.withColumn("features", array_to_vector("point")).checkpoint()
        models = [KMeans(k=segments, maxIter=200, tol=1e-7, seed=seed + n, predictionCol="group").fit(data) for n in range(starts)]
        best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
        grouped = best.transform(data)
    order = Window.orderBy("events", "group")  # one row a segment
    ranked = grouped.groupBy("group").agg(F.avg("total_events").alias("events")).select("group", F.row_number().over(order).alias("segment"))
    return grouped.join(F.broadcast(ranked), "group").select(key, "segment")
