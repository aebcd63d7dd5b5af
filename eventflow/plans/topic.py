"""Batch jobs over the message topic dump (``event_messages``) and the
per-minute totals serving table (``minute_totals``).

``event_messages`` has the columns of Spark's Kafka source, so every job here
runs unchanged on ``spark.read.format("kafka")`` output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import run_dir, use_utc
from eventflow.operators import concurrency, serving, session_store, summaries
from eventflow.operators import sessions as S
from eventflow.operators import topic as T
from eventflow.sinks.parquet import write_partitioned
from eventflow.sources.tables import read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic dump."""
    use_utc(spark)
    return read_table(spark, tables_dir, "event_messages")


def minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "minute_totals")


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages decoded into typed events with partition and offset."""
    return T.valid_decoded(messages(spark, tables_dir))


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason."""
    return T.reject_counts(messages(spark, tables_dir))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute totals per device and type over all valid events."""
    return T.window_totals(decode_events(spark, tables_dir))


def totals_int_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute totals that do not fit the serving table's 32-bit columns."""
    return T.int32_overflow(window_totals(spark, tables_dir))


def encoded_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid events re-encoded as unkeyed JSON messages for replay into a topic.

    The messages (null ``key``, UTF-8 JSON ``value``) are written to a
    Parquet topic folder with Kafka's columns; the payloads are returned from
    that folder by source partition and offset.  To publish to Kafka instead,
    write :func:`eventflow.operators.topic.encode_events` output with
    ``format("kafka")``."""
    out = out_dir or f"{run_dir(spark, 'encoded')}/topic"
    messages = T.encode_events(decode_events(spark, tables_dir))
    messages.write.mode("append").parquet(out)
    written = spark.read.parquet(out)
    return written.select("partition", "offset", F.col("value").cast("string").alias("payload"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, events a 30-second watermark on one-minute windows could drop."""
    events = T.valid_decoded(messages(spark, tables_dir), keep=("timestamp",))
    return T.late_report(events)


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return T.duplicate_payloads(messages(spark, tables_dir))


def topic_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset and time range, invalid messages."""
    return T.partition_profile(messages(spark, tables_dir))


def minute_unique_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute and type: events and estimated distinct devices."""
    return T.minute_unique_devices(decode_events(spark, tables_dir))


def sessions_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device sessions (30-minute gap) over the decoded stream events, in batch."""
    events = decode_events(spark, tables_dir)
    value = {"total_value": F.col("value").cast("bigint")}
    out = S.session_metrics(events, "user_id", "event_time", "event_type", sums=value)
    return out.select(
        "user_id", "session_id", "session_start", "session_end", "total_events",
        "unique_event_types", "session_duration_sec", "total_value", "is_bounce",
    )


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that producers send, with their types, to find those that the archive would lose."""
    return T.payload_fields(messages(spark, tables_dir))


def peak_concurrent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most devices active in the same second of each hour, for capacity planning."""
    peaks = concurrency.hourly_peaks(sessions_from_archive(spark, tables_dir))
    return peaks.select("hour_start", F.col("peak").alias("peak_devices"), "peak_time")


def device_session_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring a store of device sessions up to date day by day, and report what each day's messages changed.

    A load holds the messages of one broker date.  The store is a new folder by
    default; with a given one, its earlier loads are run again and stay as they
    were."""
    run = run_dir(spark, "device-sessions")
    path = store or f"{run}/log"
    arrived = T.valid_decoded(messages(spark, tables_dir), keep=("timestamp",)).withColumn("load_date", F.to_date("timestamp"))
    write_partitioned(arrived.select("user_id", "event_time", "event_type", "value", "load_date"), f"{run}/arrived", ["load_date"])
    arrived = spark.read.parquet(f"{run}/arrived")
    for (day,) in sorted(arrived.select("load_date").distinct().collect()):
        session_store.load_sessions(arrived.where(F.col("load_date") == F.lit(day)), path, day)
    return session_store.session_changes(spark, path)


def activity_summary_rollup(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Events, distinct devices and delivery delay per hour and day, from a stored table of minute summaries."""
    path = store or f"{run_dir(spark, 'activity')}/minutes"
    minutes = summaries.minute_summaries(T.valid_decoded(messages(spark, tables_dir), keep=("timestamp",)))
    write_partitioned(minutes.withColumn("day", F.to_date("minute")), path, ["day"], mode="overwrite_partitions")
    return summaries.rolled_up(spark.read.parquet(path))


def latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten serving-table rows with the latest window start."""
    return serving.latest_windows(minute_totals(spark, tables_dir))


def hourly_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.hourly_rollup(minute_totals(spark, tables_dir))


def top_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.top_devices_daily(minute_totals(spark, tables_dir))


def history_bounce_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, bounces and bounce rate per date of the session serving table."""
    from eventflow.operators.session_reports import history_bounce_daily as report

    use_utc(spark)
    return report(read_table(spark, tables_dir, "session_history"))


def hourly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices and events per UTC hour of the decoded topic.

    A reference for the per-minute sketches and a capacity figure for the
    serving table."""
    events = decode_events(spark, tables_dir)
    return events.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count_distinct("user_id").alias("devices"),
        F.count(F.lit(1)).alias("events"),
    )
