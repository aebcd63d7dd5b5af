"""How many sessions run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_peaks(sessions: DataFrame, start: str = "session_start", end: str = "session_end") -> DataFrame:
    """The greatest number of ``sessions`` active in one second of each hour, and the first such second.

    A session is active from ``start`` to ``end``, both included.  It is cut at
    the hours it reaches over, and each piece counts up where it starts and
    down where it is over.  These changes are added up by second before the
    running sum, so an hour sorts at most 3,600 rows, however many sessions it has.

    Returns ``hour_start``, ``peak`` and ``peak_time``; hours without a session
    have no row, nor do sessions that lack a time.
    """
    first, last = F.unix_seconds(start), F.unix_seconds(end)
    hours = F.sequence(F.floor(first / 3600), F.floor(last / 3600))
    pieces = sessions.where(F.col(start) <= F.col(end)).select(first.alias("first"), last.alias("last"), F.explode(hours).alias("hour"))
    up = F.struct(F.greatest("first", F.col("hour") * 3600).alias("second"), F.lit(1).alias("change"))
    down = F.struct((F.col("last") + 1).alias("second"), F.lit(-1).alias("change"))
    changes = pieces.select("hour", F.inline(F.array(up, down))).where("second < (hour + 1) * 3600")
    changes = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    active = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    peak = F.max(F.struct("active", (-F.col("second")).alias("before"))).alias("peak")
    found = changes.withColumn("active", active).groupBy("hour").agg(peak)
    return found.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.col("peak.active").alias("peak"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_time"),
    )
