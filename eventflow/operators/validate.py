"""Validation of the raw click log before sessionization.

A row is usable when ``user_id`` is not null and ``event_time`` is exactly
``yyyy-MM-dd HH:mm:ss`` with a real calendar date and time.  Rejected rows
keep their original columns and get the first matching reason.  A null
``event_type`` is not a reason: such an event still extends a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.times import parse_click_time

NULL_USER = "null_user"
NULL_TIME = "null_time"
BAD_TIME = "bad_time"


def with_reject_reason(raw: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Add ``reason`` (null for usable rows) and ``_parsed_time`` (the UTC instant)."""
    parsed = parse_click_time(F.col(time))
    reason = (
        F.when(F.col(key).isNull(), F.lit(NULL_USER))
        .when(F.col(time).isNull(), F.lit(NULL_TIME))
        .when(parsed.isNull(), F.lit(BAD_TIME))
    )
    return raw.withColumn("_parsed_time", parsed).withColumn("reason", reason)


def rejected_rows(raw: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Rows that sessionization cannot use, unchanged, with their ``reason``."""
    marked = with_reject_reason(raw, key, time)
    return marked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def valid_events(raw: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Usable rows, with ``time`` replaced by its parsed UTC timestamp."""
    parsed = parse_click_time(F.col(time))
    return raw.where(F.col(key).isNotNull() & parsed.isNotNull()).withColumn(time, parsed)


def quarantine_split(raw: DataFrame, quarantine_path: str, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Write the rejected rows of ``raw`` (with ``reason``) to ``quarantine_path``
    as Parquet and return the usable rows, columns unchanged."""
    rejected_rows(raw, key, time).write.mode("append").parquet(quarantine_path)
    marked = with_reject_reason(raw, key, time)
    return marked.where(F.col("reason").isNull()).select(*raw.columns)
