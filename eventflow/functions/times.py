"""Strict, zone-explicit time parsing and formatting.

Every function here returns null instead of failing on bad input (Spark's
``try_`` functions), so one malformed row cannot stop a job.  Formatting
functions render in the session time zone, which eventflow jobs pin to UTC
(:func:`eventflow.config.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click-log times: exactly yyyy-MM-dd HH:mm:ss, whole seconds, UTC.
CLICK_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
CLICK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Payload times: yyyy-MM-ddTHH:mm:ss followed by Z or a +HH:MM / -HH:MM offset.
PAYLOAD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Archive partition label of an event time, one folder per second.
SECOND_LABEL_FORMAT = "yyyy-MM-dd HH-mm-ss"


def parse_click_time(text: Column) -> Column:
    """Timestamp of a click-log time string, or null unless it is exactly
    ``yyyy-MM-dd HH:mm:ss`` with a real calendar date and time, read as UTC."""
    utc = F.concat(text, F.lit("Z"))
    parsed = F.try_to_timestamp(utc, F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(CLICK_TIME_PATTERN), parsed)


def parse_payload_time(text: Column) -> Column:
    """Instant of a payload time ``yyyy-MM-ddTHH:mm:ss`` + ``Z``/offset, else null."""
    parsed = F.try_to_timestamp(text, F.lit(PAYLOAD_TIME_FORMAT))
    return F.when(text.rlike(PAYLOAD_TIME_PATTERN), parsed)


def second_label(ts: Column) -> Column:
    """The archive partition label ``yyyy-MM-dd HH-mm-ss`` of a timestamp."""
    return F.date_format(ts, SECOND_LABEL_FORMAT)


def minute_start(ts: Column) -> Column:
    """Start of the whole minute holding ``ts``."""
    return F.date_trunc("minute", ts)
