"""Carrying a value along each key's timeline to the rows that follow or precede it.

A plain window per key would sort a busy key's whole history in one task.
Here a window only covers one bucket of time, and a summary with one row per
key and bucket takes values across bucket borders.  The summary is bounded by
the time span, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    ahead: bool = False,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the same ``keys`` up to and including each row.

    With ``ahead`` it is the next non-null ``value`` after the row, the row's
    own left out.  ``order`` starts with a timestamp and must tell a key's rows
    apart.  It is null where there is no such value.  Rows with a null key or
    timestamp are left out.
    """
    keys, order = list(keys), list(order)
    bucketed = rows.where(F.col(order[0]).isNotNull()).withColumn("_bucket", F.floor(F.unix_seconds(order[0]) / bucket_seconds))
    sign = F.desc if ahead else F.asc
    here = Window.partitionBy(*keys, "_bucket").orderBy(*map(sign, order)).rowsBetween(Window.unboundedPreceding, -1 if ahead else 0)
    at = F.when(F.col(value).isNotNull(), F.struct(*order))
    edge = F.min_by(value, at) if ahead else F.max_by(value, at)
    summary = bucketed.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    beyond = Window.partitionBy(*keys).orderBy(sign("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", F.last("_edge", ignorenulls=True).over(beyond).alias("_beyond"))
    out = bucketed.withColumn("_here", F.last(value, ignorenulls=True).over(here)).join(summary, [*keys, "_bucket"])
    return out.select(*rows.columns, F.coalesce("_here", "_beyond").alias(name))
