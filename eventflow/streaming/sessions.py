"""Sessions over an event stream, emitted once they close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def streaming_sessions(
    decoded: DataFrame,
    key: str = "user_id",
    time: str = "event_time",
    gap: str = "30 minutes",
    watermark: str = "30 seconds",
) -> DataFrame:
    """Per key, sessions of the valid events split at inactivity ``gap``.

    Uses Spark's session windows; in append mode a session is emitted once
    the watermark passes its end (last event + gap), and its state is then
    dropped.  Distinct event types are estimated with an HLL sketch, whose
    state stays small however busy a session is.
    """
    valid = decoded.where(F.col("reject_reason").isNull()).withWatermark(time, watermark)
    grouped = valid.groupBy(F.session_window(time, gap).alias("s"), key).agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
        F.sum(F.col("value").cast("bigint")).alias("total_value"),
        F.approx_count_distinct("event_type").alias("event_types"),
    )
    return grouped.select(
        key,
        "session_start",
        "session_end",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("session_duration_sec"),
        "total_events",
        "event_types",
        "total_value",
    )
