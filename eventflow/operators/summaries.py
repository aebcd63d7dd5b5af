"""Summaries of the topic that can be added up: minutes to hours, days or any other period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the distinct-count sketch (log2 of its buckets): about 0.8% standard error, exact for small counts.
LG_K = 14
#: Size of the quantile sketch: under 0.3% error in rank, exact for small counts.
K = 1000


def minute_summaries(events: DataFrame) -> DataFrame:
    """One row per minute of ``event_time``: number of events, and sketches of their devices and delays.

    The delay is from ``event_time`` to the message's ``timestamp``, in whole
    milliseconds, rounded down."""
    delay = F.unix_millis("timestamp") - F.unix_millis("event_time")
    return events.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("user_id", LG_K).alias("devices"), F.kll_sketch_agg_bigint(delay, K).alias("delays")
    )


def rolled_up(minutes: DataFrame, periods: tuple[str, ...] = ("hour", "day")) -> DataFrame:
    """Events, estimated distinct devices and delay quantiles per period, from minute summaries alone."""
    starts = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "minute").alias("period_start")) for p in periods]))
    merged = minutes.select(starts, "events", "devices", "delays").groupBy("period", "period_start").agg(
        F.sum("events").alias("events"), F.hll_union_agg("devices").alias("devices"), F.kll_merge_agg_bigint("delays", K).alias("delays")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("delays", F.lit(q))
    return merged.select(
        "period", "period_start", "events", F.hll_sketch_estimate("devices").cast("long").alias("devices"),
        quantile(0.5).alias("delay_p50_ms"), quantile(0.95).alias("delay_p95_ms"),
    )
