"""Column expressions: strict time parsing and JSON payload decoding and encoding."""

from eventflow.functions.payload import decode_payload, encode_payload
from eventflow.functions.times import (
    minute_start,
    parse_click_time,
    parse_payload_time,
    second_label,
)

__all__ = [
    "decode_payload",
    "encode_payload",
    "minute_start",
    "parse_click_time",
    "parse_payload_time",
    "second_label",
]
