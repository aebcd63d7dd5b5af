"""Readers for the event tables, topic dumps, Kafka and the event archive."""

from eventflow.sources.tables import (
    EVENT_MESSAGES_SCHEMA,
    MINUTE_TOTALS_SCHEMA,
    SESSION_HISTORY_SCHEMA,
    USER_OUTCOMES_SCHEMA,
    WEB_EVENTS_SCHEMA,
    read_table,
)

__all__ = [
    "EVENT_MESSAGES_SCHEMA",
    "MINUTE_TOTALS_SCHEMA",
    "SESSION_HISTORY_SCHEMA",
    "USER_OUTCOMES_SCHEMA",
    "WEB_EVENTS_SCHEMA",
    "read_table",
]
