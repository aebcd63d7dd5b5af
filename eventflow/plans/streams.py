"""Streaming jobs over the message topic, run to completion on a replay.

A live deployment reads Kafka (:func:`eventflow.sources.topic.kafka_stream`)
with a processing-time trigger.  These jobs replay the dumped topic
``event_messages`` instead: the dump is written as files in arrival order
(:func:`eventflow.sources.topic.replay_topic`) and streamed one file per
micro-batch with an ``availableNow`` trigger, so each job runs the same
streaming plan to the end of the topic and then returns what its sinks hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import run_dir, use_utc
from eventflow.operators.topic import decode_messages
from eventflow.plans import exports as E
from eventflow.plans import topic as P
from eventflow.sinks import jdbc
from eventflow.sources.tables import read_table
from eventflow.sources.topic import file_topic_stream, replay_topic
from eventflow.streaming import archive as A
from eventflow.streaming import totals as TT
from eventflow.streaming.live import start_live
from eventflow.streaming.play_time import play_times
from eventflow.streaming.sessions import streaming_sessions as session_stream
from eventflow.streaming.supervise import await_all, start_with_partitions

#: Micro-batches of a replay, at least; a larger topic gets more of them.
REPLAY_CHUNKS = 6
#: Messages of one micro-batch, about, for each core.
BATCH_MESSAGES = 1_000_000
REPLAY = {"availableNow": True}


@dataclass
class Run:
    """Folders of one streaming run."""

    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def changelog(self) -> str:
        return f"{self.root}/totals-changelog"

    @property
    def db(self) -> jdbc.Database:
        return jdbc.derby_database(f"{self.root}/db")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def files_per_batch(spark: SparkSession) -> int:
    """Replay files per micro-batch: one per core, so each batch decodes in parallel."""
    return spark.sparkContext.defaultParallelism


def new_run(spark: SparkSession, tables_dir: str, name: str) -> Run:
    """A fresh run folder holding the topic dump as replay files."""
    use_utc(spark)
    run = Run(run_dir(spark, name))
    messages = read_table(spark, tables_dir, "event_messages").count()
    chunks = max(REPLAY_CHUNKS, -(-messages // (BATCH_MESSAGES * files_per_batch(spark))))
    replay(spark, tables_dir, run, 0, chunks - 1, chunks)
    return run


def replay(spark: SparkSession, tables_dir: str, run: Run, first: int, last: int, chunks: int = REPLAY_CHUNKS) -> None:
    """Write replay slices ``first`` to ``last`` of the topic dump into the run's topic folder."""
    dump = read_table(spark, tables_dir, "event_messages")
    replay_topic(dump, run.topic, chunks, first, last, files_per_chunk=files_per_batch(spark))


def topic_stream(spark: SparkSession, run: Run) -> DataFrame:
    return file_topic_stream(spark, run.topic, max_files_per_trigger=files_per_batch(spark))


def decoded_stream(spark: SparkSession, run: Run) -> DataFrame:
    return decode_messages(topic_stream(spark, run))


def run_archive(spark: SparkSession, run: Run) -> None:
    q = A.start_archive(decoded_stream(spark, run), run.archive, run.checkpoint("archive"), trigger=REPLAY)
    await_all([q])


def build_archive(spark: SparkSession, tables_dir: str) -> Run:
    run = new_run(spark, tables_dir, "archive")
    run_archive(spark, run)
    return run


def stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message of the topic; return the archive read through its log."""
    run = build_archive(spark, tables_dir)
    return A.read_archive(spark, run.archive)


def archive_partition_read(spark: SparkSession, tables_dir: str, label: str = "2026-03-15 12-00-00") -> DataFrame:
    """One event-time partition of the archive, partition column kept."""
    run = build_archive(spark, tables_dir)
    return A.read_archive_second(spark, run.archive, label)


def archive_glob_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole archive read through a pattern over its partition folders."""
    run = build_archive(spark, tables_dir)
    return A.read_archive_glob(spark, run.archive)


def archive_time_range_read(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-15 00:00:00", end: str = "2026-03-16 00:00:00"
) -> DataFrame:
    """Valid archived events with ``start <= event_time < end`` (UTC), pruned by partition."""
    run = build_archive(spark, tables_dir)
    return A.read_archive(spark, run.archive, start=start, end=end, valid_only=True).drop("reject_reason")


def archive_compaction_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second archive rewritten as one partition per UTC day."""
    run = build_archive(spark, tables_dir)
    return A.compact_daily(spark, A.read_archive(spark, run.archive), f"{run.root}/archive-daily")


def run_totals(
    spark: SparkSession, run: Run, serving: jdbc.Upsert | None = None, totals: DataFrame | None = None, compact_every: int | None = None,
) -> None:
    q = TT.start_totals(
        TT.streaming_totals(decoded_stream(spark, run)) if totals is None else totals,
        TT.TotalsSink(run.changelog, serving, compact_every), run.checkpoint("totals"), trigger=REPLAY,
        state_partitions=files_per_batch(spark),
    )
    await_all([q])


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final streamed totals per minute window, device and type (30-second watermark)."""
    run = new_run(spark, tables_dir, "late-data")
    run_totals(spark, run)
    return TT.latest_totals(spark, run.changelog)


def stream_unique_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final streamed totals per minute, device and type, with messages that were sent again counted once."""
    run = new_run(spark, tables_dir, "unique-totals")
    run_totals(spark, run, totals=TT.unique_totals(topic_stream(spark, run)))
    return TT.latest_totals(spark, run.changelog)


def totals_log_compaction(spark: SparkSession, tables_dir: str, every: int = 2) -> DataFrame:
    """The streamed totals from a log that is compacted every few batches, read from snapshot and tail."""
    run = new_run(spark, tables_dir, "compacted-totals")
    run_totals(spark, run, compact_every=every)
    return TT.latest_totals(spark, run.changelog)


def stream_play_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each device plays media, from every play to the event that ends it."""
    run = new_run(spark, tables_dir, "play-time")
    return appended(spark, run, play_times(decoded_stream(spark, run)), "play-times")


def serving_totals(spark: SparkSession, tables_dir: str, run: Run) -> jdbc.Upsert:
    return E.load_minute_totals(spark, tables_dir, run.db)


def stream_window_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals serving table after the stream upserted every batch into it."""
    run = new_run(spark, tables_dir, "window-upsert")
    serving = serving_totals(spark, tables_dir, run)
    run_totals(spark, run, serving)
    return jdbc.read(spark, serving.db, serving.table, split_by="id").select(*E.SERVED_TOTALS_SCHEMA.fieldNames())


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and totals upsert as two queries on one decoded stream.

    Both run until the topic is read; if either fails, both stop and the error
    is raised.  Returns, per event type, valid archived events and events the
    totals counted."""
    run = new_run(spark, tables_dir, "fanout")
    serving = serving_totals(spark, tables_dir, run)
    sink = TT.TotalsSink(run.changelog, serving)
    await_all(start_live(topic_stream(spark, run), run.archive, sink, f"{run.root}/checkpoints", REPLAY, files_per_batch(spark)))
    archived = (
        A.read_archive(spark, run.archive, valid_only=True)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("archived"))
    )
    counted = TT.latest_totals(spark, run.changelog).groupBy("event_type").agg(
        F.sum("events_count").cast("bigint").alias("counted")
    )
    return archived.join(counted, "event_type", "left").select(
        "event_type", "archived", F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted")
    )


def stream_vs_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window key of the batch totals: batch and served totals, and what
    the watermark dropped (batch minus streamed events).

    Served values are the totals that the stream gives the serving table; they
    are null for a key whose events it dropped entirely."""
    run = new_run(spark, tables_dir, "reconcile")
    run_totals(spark, run)
    served = TT.latest_totals(spark, run.changelog)
    batch = P.window_totals(spark, tables_dir)
    s = served.select(
        "window_start", "user_id", "event_type",
        F.col("total_value").alias("served_total_value"), F.col("events_count").alias("served_events"),
    )
    out = batch.join(s, ["window_start", "user_id", "event_type"], "left")
    return out.select(
        "window_start", "user_id", "event_type",
        F.col("total_value").alias("batch_total_value"),
        F.col("events_count").alias("batch_events"),
        "served_total_value", "served_events",
        (F.col("events_count") - F.coalesce("served_events", F.lit(0))).alias("dropped_events"),
    )


def appended(spark: SparkSession, run: Run, rows: DataFrame, name: str) -> DataFrame:
    """Run an append-mode stream to the end of the topic; return the rows that it gave."""
    out = f"{run.root}/{name}"
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", run.checkpoint(name)).trigger(**REPLAY)
    await_all([start_with_partitions(spark, files_per_batch(spark), lambda: writer.start(out))])
    return spark.read.schema(rows.schema).parquet(out)


def streaming_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device sessions (30-minute gap) emitted by the stream as they close."""
    run = new_run(spark, tables_dir, "sessions")
    # Merge a device's session windows inside each task before the shuffle,
    # so a busy device does not send every event to one state partition.
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return appended(spark, run, session_stream(decoded_stream(spark, run)), "sessions")
    finally:
        spark.conf.set(setting, before)
