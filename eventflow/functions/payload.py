"""Decoding and encoding of JSON event payloads.

A payload is valid when it is UTF-8 text holding one JSON object whose
``user_id`` and ``value`` are JSON integers in 32-bit range, ``event_type`` is
a JSON string and ``event_time`` is a string ``yyyy-MM-ddTHH:mm:ss`` followed
by ``Z`` or an offset.  Other fields are ignored.  Decoding goes through
Spark's VARIANT type, which keeps each JSON value's own type, so a quoted
number or a fraction is told apart from an integer without any Python code.

Rejected payloads get the first matching reason, in this order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.times import PAYLOAD_TIME_PATTERN, parse_payload_time

# Reject reasons, in the order they are tested.
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
BAD_TIME = "bad_time"
REJECT_REASONS = (NOT_JSON, MISSING_FIELD, BAD_TYPE, BAD_TIME)

PAYLOAD_TYPES = {"user_id": "integer", "event_time": "string", "value": "integer", "event_type": "string"}
PAYLOAD_FIELDS = tuple(PAYLOAD_TYPES)
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_payload(frame: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the parsed payload ``_doc`` (variant) and whether it is one JSON object (``_object``)."""
    text = F.col(value).cast("string")
    # The parse is the output of a one-row generator: a later filter on the
    # reject reason stops there instead of being pushed down to the scan with
    # every JSON parse inlined into it.
    # try_parse_json accepts a valid prefix.  What follows a value shows when it
    # is parsed inside an object and inside an array: no text closes both early.
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.when(F.is_valid_utf8(text), text), F.lit(after)))
    parsed = frame.select(
        *keep, F.inline(F.array(F.struct(inside('{"d":', "}").alias("_one"), inside("[", "]").alias("_list"))))
    ).withColumn("_doc", F.try_variant_get("_one", "$.d", "variant"))
    alone = F.col("_one").isNotNull() & F.col("_list").isNotNull() & F.try_variant_get("_list", "$[1]", "variant").isNull()
    is_object = F.coalesce(alone & F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False))
    return parsed.select(*keep, "_doc", is_object.alias("_object"))


def json_type(value: Column, written: Column) -> Column:
    """The JSON type of a variant: string, integer, number, boolean, null, object or array.

    An integer is written without fraction and exponent.  Where the variant
    doesn't tell, for whole numbers like ``2.0`` and very long ones, the text
    ``written`` decides.
    """
    name = F.schema_of_variant(value)
    unclear = (name == "DOUBLE") | name.rlike(r"^DECIMAL\(\d+,0\)$")
    return (
        F.when(name == "STRING", "string").when(name == "BIGINT", "integer").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
        .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
        .when(unclear, F.when(written.rlike(r"^-?\d+$"), "integer").otherwise("number")).otherwise("number")
    )


def decode_payload(frame: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode the binary JSON payload column ``value`` of ``frame``.

    Returns ``keep`` columns plus ``user_id`` int, ``event_type`` string,
    ``value`` int, ``event_time`` timestamp and ``reject_reason`` string,
    which is null exactly when the payload is valid.  Decoded fields of
    rejected payloads are null.

    The work is staged in successive projections (parse once, then pick
    fields, then test them) so that Spark evaluates each JSON parse a single
    time per row instead of once per use.  The result is the output of a
    one-row generator, so that a filter on the reject reason tests that column
    and isn't pushed down as a repetition of all these steps.
    """
    keep = list(keep)
    picked = parse_payload(frame, value, keep).select(
        *keep,
        "_object",
        *[F.try_variant_get("_doc", f"$.{name}", "variant").alias(f"_v_{name}") for name in PAYLOAD_FIELDS],
    )
    missing = None
    for name in PAYLOAD_FIELDS:
        field = F.col(f"_v_{name}")
        absent = field.isNull() | F.is_variant_null(field)
        missing = absent if missing is None else (missing | absent)

    def int32(name: str) -> Column:
        field = F.col(f"_v_{name}")
        as_long = F.try_variant_get(field, "$", "bigint")
        return (F.schema_of_variant(field) == "BIGINT") & as_long.between(INT_MIN, INT_MAX)

    typed = (
        int32("user_id")
        & int32("value")
        & (F.schema_of_variant(F.col("_v_event_type")) == "STRING")
        & (F.schema_of_variant(F.col("_v_event_time")) == "STRING")
    )
    checked = picked.select(
        *keep,
        *[F.col(f"_v_{name}") for name in PAYLOAD_FIELDS],
        F.when(~F.col("_object"), F.lit(NOT_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~typed, F.lit(BAD_TYPE))
        .alias("_early_reason"),
        parse_payload_time(F.try_variant_get("_v_event_time", "$", "string")).alias("_time"),
    )
    reason = F.coalesce(F.col("_early_reason"), F.when(F.col("_time").isNull(), F.lit(BAD_TIME)))
    reasoned = checked.select(*keep, *[F.col(f"_v_{n}") for n in PAYLOAD_FIELDS], "_time", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    decoded = F.struct(
        F.when(ok, F.try_variant_get("_v_user_id", "$", "int")).alias("user_id"),
        F.when(ok, F.try_variant_get("_v_event_type", "$", "string")).alias("event_type"),
        F.when(ok, F.try_variant_get("_v_value", "$", "int")).alias("value"),
        F.when(ok, F.col("_time")).alias("event_time"),
        "reject_reason",
    )
    return reasoned.select(*keep, F.inline(F.array(decoded)))


def encode_payload(user_id: Column, event_time: Column, value: Column, event_type: Column) -> Column:
    """UTF-8 JSON bytes of one event, with ``event_time`` as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    doc = F.struct(
        user_id.alias("user_id"),
        F.date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("event_time"),
        value.alias("value"),
        event_type.alias("event_type"),
    )
    return F.encode(F.to_json(doc), "UTF-8")


__all__ = [
    "BAD_TIME",
    "BAD_TYPE",
    "MISSING_FIELD",
    "NOT_JSON",
    "PAYLOAD_TIME_PATTERN",
    "REJECT_REASONS",
    "decode_payload",
    "encode_payload",
    "json_type",
    "parse_payload",
]
