"""Declared schemas of the input and serving tables, and a schema-checked reader.

Reading with a declared schema (instead of trusting file footers) fixes the
column types a job relies on and lets Spark prune every column a query does
not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw click log: one row per captured web event.  event_time is text
# (yyyy-MM-dd HH:mm:ss, UTC) and is validated before use.
WEB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

# Page and referrer of the click log's view events, unique on event_id.
PAGE_VIEWS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("page", T.StringType()),
    T.StructField("referrer", T.StringType()),
])

# A message topic with the columns of Spark's Kafka source.
EVENT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Per-minute totals serving table, unique on (user_id, event_type, window_start, window_end).
MINUTE_TOTALS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_value", T.IntegerType()),
    T.StructField("event_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Session serving table, primary key session_key.
SESSION_HISTORY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("unique_event_types", T.LongType()),
    T.StructField("session_duration_sec", T.LongType()),
    T.StructField("is_bounce", T.IntegerType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("session_key", T.StringType()),
])

# Churn labels per account.
USER_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("churned", T.IntegerType()),
    T.StructField("label_date", T.DateType()),
])

SCHEMAS = {
    "web_events": WEB_EVENTS_SCHEMA,
    "page_views": PAGE_VIEWS_SCHEMA,
    "event_messages": EVENT_MESSAGES_SCHEMA,
    "minute_totals": MINUTE_TOTALS_SCHEMA,
    "session_history": SESSION_HISTORY_SCHEMA,
    "user_outcomes": USER_OUTCOMES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
