"""Operators over message topics with Kafka's columns (value, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.payload import PAYLOAD_TYPES, decode_payload, encode_payload, json_type, parse_payload
from eventflow.functions.times import minute_start, second_label

DECODED_COLUMNS = ("user_id", "event_type", "value", "event_time", "partition", "offset", "event_date_time")
ARCHIVE_COLUMNS = DECODED_COLUMNS + ("reject_reason",)

# Arrival order of messages: broker time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message decoded, with ``reject_reason`` null exactly for valid ones.

    Columns: :data:`ARCHIVE_COLUMNS`, then the message columns named in
    ``keep``; decoded fields are null on rejected rows.  Works on batch and
    streaming frames alike.
    """
    decoded = decode_payload(messages, "value", keep=("partition", "offset", *keep))
    return decoded.select(
        "user_id", "event_type", "value", "event_time", "partition", "offset",
        second_label(F.col("event_time")).alias("event_date_time"),
        "reject_reason",
        *keep,
    )


def valid_decoded(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded events of valid messages only (:data:`DECODED_COLUMNS` and ``keep``)."""
    decoded = decode_messages(messages, keep)
    return decoded.where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS, *keep)


def reject_counts(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason."""
    return (
        decode_messages(messages)
        .where(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def payload_fields(messages: DataFrame) -> DataFrame:
    """Top-level fields of all JSON object payloads by name and JSON type: ``messages`` that hold them, and when.

    ``declared`` tells whether decoding expects the field with that type.  A
    name that an object repeats counts once, with its last value.
    """
    docs = parse_payload(messages, "value", keep=("timestamp", "value")).where("_object")
    fields = docs.select("timestamp", "value", F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")).alias("field", "held"))
    texts = F.from_json(F.col("value").cast("string"), "map<string,string>")
    kind = json_type(F.col("held"), F.try_element_at(texts, F.col("field"))).alias("json_type")
    found = fields.select("field", kind, "timestamp").groupBy("field", "json_type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    )
    expected = [f"{name} {of}" for name, of in PAYLOAD_TYPES.items()]
    return found.withColumn("declared", F.concat_ws(" ", "field", "json_type").isin(expected))


def encode_events(decoded: DataFrame) -> DataFrame:
    """Unkeyed JSON messages for decoded events: ``partition``, ``offset`` of
    the source message, ``key`` (null) and ``value`` (UTF-8 JSON bytes)."""
    return decoded.select(
        "partition",
        "offset",
        F.lit(None).cast("binary").alias("key"),
        encode_payload(F.col("user_id"), F.col("event_time"), F.col("value"), F.col("event_type")).alias("value"),
    )


def window_totals(
    events: DataFrame,
    time: str = "event_time",
    keys: tuple[str, ...] = ("user_id", "event_type"),
    value: str = "value",
    size: str = "1 minute",
    watermark: str | None = None,
) -> DataFrame:
    """Tumbling-window totals: ``window_start``, ``window_end``, keys,
    ``total_value`` (64-bit sum) and ``events_count``.

    With ``watermark`` the frame is watermarked on ``time`` first, so on a
    stream late rows are dropped and closed windows leave the state store.
    """
    if watermark is not None:
        events = events.withWatermark(time, watermark)
    grouped = events.groupBy(F.window(time, size).alias("w"), *keys).agg(
        F.sum(F.col(value).cast("bigint")).alias("total_value"),
        F.count(F.lit(1)).alias("events_count"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
        "total_value", "events_count",
    )


def int32_overflow(totals: DataFrame) -> DataFrame:
    """Totals whose ``total_value`` or ``events_count`` does not fit in 32 bits."""
    lo, hi = -(2 ** 31), 2 ** 31 - 1
    out_of_range = ~F.col("total_value").between(lo, hi) | ~F.col("events_count").between(lo, hi)
    return totals.where(out_of_range).select(
        "window_start", "user_id", "event_type", "total_value", "events_count"
    )


def arrival_high_water(
    events: DataFrame, time: str = "event_time", bucket_seconds: int = 60
) -> DataFrame:
    """Add ``high_water``: the greatest ``time`` among rows arriving strictly
    before each row (null for the first), in :data:`ARRIVAL_ORDER`.

    A running maximum over one global order would run in a single task.  Rows
    are cut into arrival-time buckets instead: a window per bucket gives the
    in-bucket running maximum, and a running maximum over the per-bucket
    maxima (one row per bucket) gives what arrived in earlier buckets.
    """
    bucket = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(bucket_seconds * 1_000_000))
    df = events.withColumn("_ab", bucket)
    order = [F.col(c) for c in ARRIVAL_ORDER]
    earlier_in_bucket = Window.partitionBy("_ab").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_bucket", F.max(time).over(earlier_in_bucket))
    per_bucket = df.groupBy("_ab").agg(F.max(time).alias("_bucket_max"))
    # The bucket summary holds one row per arrival bucket, so this running
    # maximum is over a small table bounded by the time span.
    before = Window.orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_ab", F.max("_bucket_max").over(before).alias("_before_bucket"))
    out = df.join(per_bucket, "_ab")
    high = F.greatest(F.col("_in_bucket"), F.col("_before_bucket"))
    return out.withColumn("high_water", high).drop("_ab", "_in_bucket", "_before_bucket")


def late_report(
    events: DataFrame,
    window_seconds: int = 60,
    watermark_seconds: int = 30,
    time: str = "event_time",
) -> DataFrame:
    """Per UTC date of ``time``: events, events a watermark of
    ``watermark_seconds`` behind the highest time seen so far would drop
    (window end at or before it), and the largest delay of those."""
    marked = arrival_high_water(events, time)
    win_end = F.timestamp_seconds(
        (F.floor(F.unix_seconds(F.col(time)) / F.lit(window_seconds)) + 1) * F.lit(window_seconds)
    )
    wm = F.col("high_water") - F.expr(f"INTERVAL {watermark_seconds} SECONDS")
    late = F.col("high_water").isNotNull() & (win_end <= wm)
    delay = F.unix_seconds(F.col("high_water")) - F.unix_seconds(F.col(time))
    return marked.groupBy(F.to_date(time).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(late, 1)).alias("late_events"),
        F.max(F.when(late, delay)).cast("bigint").alias("max_delay_sec"),
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads (compared byte for byte) delivered two or more times."""
    return (
        messages.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_distinct("partition").alias("partitions"),
        )
        .where(F.col("copies") >= 2)
    )


def partition_profile(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset and time range, invalid messages."""
    decoded = decode_payload(messages, "value", keep=("topic", "partition", "offset", "timestamp")).withColumnRenamed(
        "reject_reason", "_reason"
    )
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.col("_reason")).alias("invalid"),
    )


def minute_unique_devices(decoded: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per minute window and event type: exact events, estimated distinct devices."""
    return decoded.groupBy(minute_start(F.col("event_time")).alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("bigint").alias("devices"),
    )
