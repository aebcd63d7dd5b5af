"""Sessionization of per-key event sequences.

A key's events, ordered by time and then by tie-breaker columns, are split into
sessions wherever the gap to the previous event exceeds ``gap_seconds``; a gap
of exactly ``gap_seconds`` stays in the session.  Times are compared in whole
seconds.

Scale design.  A single window partitioned by key would put all events of one
key into one task, and one account (a crawler, a test device) can hold a large
share of all rows.  Time is therefore cut into buckets no longer than the gap
(``bucket_seconds <= gap_seconds``).  Two events in one bucket are less than a
gap apart, so a session can only start at the first event of a bucket, and
everything about session boundaries follows from a per-(key, bucket) summary:

1. an aggregation (with map-side partial aggregation) gives each (key,
   bucket) its first and last time; it has at most one row per bucket a key
   is active in, so it is bounded by the time span, not by the event count;
2. a window over that summary, per key in bucket order, marks buckets whose
   first event starts a session and numbers the sessions;
3. session metrics aggregate such a summary, kept apart by event type, in one
   pass over the events; where each event needs its session number, it gets it
   by a join on (key, bucket), whose keys are spread over time.

No step sorts all events of a key in one task.  Per-event outputs (the
previous event's time) add one window per (key, bucket).  The result equals a
single ordered pass over each key's whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800

_B = "_sess_bucket"


def _seconds(col: Column) -> Column:
    return F.unix_seconds(col)


def _bucketed(events: DataFrame, key: str, time: str, bucket_seconds: int) -> DataFrame:
    valid = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    return valid.withColumn(_B, F.floor(_seconds(F.col(time)) / F.lit(bucket_seconds)))


def session_buckets(
    bucketed: DataFrame,
    key: str,
    time: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    with_key_totals: bool = False,
    first_values: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Per (key, bucket): ``_first``/``_last`` time, ``_prev_last`` (last time
    of the key's previous active bucket), ``_starts`` (1 when the bucket's
    first event starts a session) and ``session_id``.  ``first_values``
    columns are taken from the bucket's first event in (time, ``order``)."""
    aggs = [F.min(time).alias("_first"), F.max(time).alias("_last")]
    first_row = F.struct(F.col(time), *[F.col(c) for c in order])
    aggs += [F.min_by(F.col(c), first_row).alias(f"_first_{c}") for c in first_values]
    summary = bucketed.groupBy(key, _B).agg(*aggs)
    by_bucket = Window.partitionBy(key).orderBy(_B)
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_bucket))
    starts = F.when(
        F.col("_prev_last").isNull()
        | ((_seconds(F.col("_first")) - _seconds(F.col("_prev_last"))) > F.lit(gap_seconds)),
        1,
    ).otherwise(0)
    summary = summary.withColumn("_starts", starts)
    running = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("session_id", F.sum("_starts").over(running).cast("bigint"))
    if with_key_totals:
        summary = summary.withColumn(
            "session_count", F.sum("_starts").over(Window.partitionBy(key)).cast("bigint")
        )
    return summary


def _check(gap_seconds: int, bucket_seconds: int | None) -> int:
    bucket = bucket_seconds or gap_seconds
    if not 0 < bucket <= gap_seconds:
        raise ValueError("bucket_seconds must be positive and at most gap_seconds")
    return bucket


def assign_sessions(
    events: DataFrame,
    key: str,
    time: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int | None = None,
    number: DataFrame | None = None,
) -> DataFrame:
    """``events`` (rows with a null key or time dropped) plus ``session_id``.

    With ``number``, some of the events in any form, only those are returned;
    the sessions are still those of all ``events``."""
    bucket = _check(gap_seconds, bucket_seconds)
    summary = session_buckets(_bucketed(events, key, time, bucket), key, time, gap_seconds).select(key, _B, "session_id")
    rows = events if number is None else number
    return _bucketed(rows, key, time, bucket).join(summary, [key, _B]).select(*rows.columns, "session_id")


def sequence_events(
    events: DataFrame,
    key: str,
    time: str,
    tiebreak: Sequence[str] = (),
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int | None = None,
    with_key_totals: bool = False,
) -> DataFrame:
    """Add ``prev_event_time``, ``time_diff_min``, ``new_session`` and ``session_id``.

    ``prev_event_time`` is the time of the key's preceding event in
    (``time``, ``*tiebreak``) order, null for the first; ``time_diff_min`` is
    the gap in seconds divided by 60; ``new_session`` is 1 on a session's first
    event, else 0; ``session_id`` numbers a key's sessions 1, 2, ... in time
    order.  With ``with_key_totals`` the key's number of sessions is added as
    ``session_count``.  Rows with a null key or time are dropped.
    """
    bucket = _check(gap_seconds, bucket_seconds)
    bucketed = _bucketed(events, key, time, bucket)
    summary = session_buckets(bucketed, key, time, gap_seconds, with_key_totals)
    carry = [key, _B, "_prev_last", "_starts", "session_id"] + (["session_count"] if with_key_totals else [])

    in_bucket = Window.partitionBy(key, _B).orderBy(F.col(time), *[F.col(c) for c in tiebreak])
    df = bucketed.withColumn("_lag", F.lag(time).over(in_bucket))
    out = df.join(summary.select(*carry), [key, _B])

    is_first = F.col("_lag").isNull()
    prev = F.when(is_first, F.col("_prev_last")).otherwise(F.col("_lag"))
    extra = [
        prev.alias("prev_event_time"),
        ((_seconds(F.col(time)) - _seconds(prev)) / F.lit(60.0)).alias("time_diff_min"),
        F.when(is_first, F.col("_starts")).otherwise(0).cast("int").alias("new_session"),
        F.col("session_id"),
    ]
    if with_key_totals:
        extra.append(F.col("session_count"))
    return out.select(*events.columns, *extra)


def session_starts(
    events: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    order: Sequence[str] = (),
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """One row per session: key, ``session_id`` and the ``values`` columns of
    the session's first event in (time, ``order``) order."""
    bucket = _check(gap_seconds, bucket_seconds)
    summary = session_buckets(
        _bucketed(events, key, time, bucket), key, time, gap_seconds, first_values=values, order=order
    )
    return summary.where(F.col("_starts") == 1).select(
        key, "session_id", *[F.col(f"_first_{c}").alias(c) for c in values]
    )


def typed_buckets(
    events: DataFrame, key: str, time: str, kind: str, gap_seconds: int = DEFAULT_GAP_SECONDS, sums: dict[str, Column] | None = None
) -> DataFrame:
    """One row per (key, bucket, ``kind``) with its ``session_id``, events, first and last time and ``sums``.

    A bucket holds no session break, so these rows are all that sessions need:
    events are read and shuffled once, after map-side aggregation.
    """
    totals = [F.sum(value).alias(name) for name, value in (sums or {}).items()]
    rows = _bucketed(events, key, time, gap_seconds).groupBy(key, _B, kind).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_events"), *totals
    )
    by_bucket = Window.partitionBy(key).orderBy(_B)
    earlier = F.max("_last").over(by_bucket.rangeBetween(Window.unboundedPreceding, -1))
    here = F.min("_first").over(by_bucket.rangeBetween(0, 0))
    opens = earlier.isNull() | (_seconds(here) - _seconds(earlier) > gap_seconds)
    rows = rows.withColumn("_opens", F.when(opens, F.col(_B)))
    # A bucket's rows all carry its number if it opens a session, so each session has a greatest one.
    rows = rows.withColumn("_opened", F.max("_opens").over(by_bucket))
    return rows.withColumn("session_id", F.dense_rank().over(Window.partitionBy(key).orderBy("_opened")).cast("bigint"))


def session_metrics(
    events: DataFrame,
    key: str,
    time: str,
    kind: str = "event_type",
    bounce_rule: str = "single_type",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per session of ``events`` (rows with a null key or time are left out).

    ``session_start``/``session_end`` are the least and greatest time,
    ``total_events`` counts rows (repeats included), ``unique_event_types``
    counts distinct non-null ``kind`` values, ``session_duration_sec`` is end
    minus start in whole seconds.  ``is_bounce`` follows ``bounce_rule``:
    ``"single_type"`` (one distinct type) or ``"single_event"`` (one event).
    ``sums`` adds sums of expressions over a session's events, by name.
    """
    out = typed_buckets(events, key, time, kind, gap_seconds, sums).groupBy(key, "session_id").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("total_events"),
        F.count_distinct(F.col(kind)).alias("unique_event_types"),
        *[F.sum(name).alias(name) for name in sums or {}],
    )
    duration = _seconds(F.col("session_end")) - _seconds(F.col("session_start"))
    return with_bounce(out.withColumn("session_duration_sec", duration.cast("bigint")), bounce_rule)


def with_bounce(sessions: DataFrame, rule: str = "single_type") -> DataFrame:
    """Add ``is_bounce`` (0/1): one distinct event type, or one event."""
    if rule == "single_type":
        flag = F.col("unique_event_types") == 1
    elif rule == "single_event":
        flag = F.col("total_events") == 1
    else:
        raise ValueError(f"unknown bounce rule {rule!r}")
    return sessions.withColumn("is_bounce", F.when(flag, 1).otherwise(0).cast("int"))


def with_session_key(sessions: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``session_date`` (date of ``session_start``) and ``session_key``
    (key, session number and date joined with ``-``)."""
    date = F.to_date("session_start")
    return sessions.withColumn("session_date", date).withColumn(
        "session_key",
        F.concat_ws("-", F.col(key), F.col("session_id").cast("string"), F.date_format(date, "yyyy-MM-dd")),
    )


def format_session_times(sessions: DataFrame) -> DataFrame:
    """Render ``session_start`` and ``session_end`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return sessions.withColumn("session_start", F.date_format("session_start", fmt)).withColumn(
        "session_end", F.date_format("session_end", fmt)
    )


def user_activity(
    events: DataFrame, key: str, time: str, kind: str = "event_type", gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """One summary row per key: ``session_count``, ``first_event_time``,
    ``last_event_time``, ``total_events``, ``unique_event_types`` and
    ``span_sec``."""
    out = typed_buckets(events, key, time, kind, gap_seconds).groupBy(key).agg(
        F.max("session_id").alias("session_count"),
        F.min("_first").alias("first_event_time"),
        F.max("_last").alias("last_event_time"),
        F.sum("_events").alias("total_events"),
        F.count_distinct(F.col(kind)).alias("unique_event_types"),
    )
    span = _seconds(F.col("last_event_time")) - _seconds(F.col("first_event_time"))
    return out.withColumn("span_sec", span.cast("bigint"))
