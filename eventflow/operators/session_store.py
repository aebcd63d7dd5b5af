"""Stored sessions that are brought up to date load by load.

A session is kept as totals that can be added up: first and last event, number
of events, sum of values and the set of types.  A load adds up its own events
alone and joins them with the stored sessions they touch, so neither the
events of earlier loads nor sessions out of reach are read again.

The store is the log of its changes, one folder a load.  A load reads only the
loads before it and replaces its own folder, so running it again, also after
it broke off midway, gives the same store.  Sessions only grow, split never,
and a start that is gone never returns; the last change of a
(user, start) is therefore its present state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.sessions import DEFAULT_GAP_SECONDS, with_bounce

LOG_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("change", T.StringType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("total_value", T.LongType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])
SESSION = ["user_id", "session_start", "session_end", "total_events", "total_value", "types"]


def partial_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Totals of ``events`` (``user_id``, ``event_time``, ``event_type``, ``value``) by user and slice of time.

    A slice is no longer than the gap, so all its events are in one session."""
    part = F.floor(F.unix_seconds("event_time") / gap_seconds).alias("slice")
    return events.groupBy("user_id", part).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("total_events"),
        F.sum(F.col("value").cast("long")).alias("total_value"), F.collect_set("event_type").alias("types"),
    ).select(SESSION)


def changed_sessions(stored: DataFrame, new: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """What joining ``new`` parts of sessions to the ``stored`` ones changes, as rows of the log without their date.

    The changed session stands under its present start.  Every other start that
    a stored session had becomes a ``delete``, which keeps the end of the
    session it went into.
    """
    rows = stored.select(*SESSION, F.lit(False).alias("new")).union(new.select(*SESSION, F.lit(True)))
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")  # one row a session, not an event
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reach.isNull() | (F.unix_seconds("session_start") - F.unix_seconds(reach) > gap_seconds)
    rows = rows.withColumn("opens", opens.cast("int")).withColumn("joined", F.sum("opens").over(in_order))
    joined = rows.groupBy("user_id", "joined").agg(
        F.min("session_start").alias("start"), F.max("session_end").alias("session_end"), F.sum("total_events").alias("total_events"),
        F.sum("total_value").alias("total_value"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("types"),
        F.collect_list(F.when(~F.col("new"), F.col("session_start"))).alias("before"), F.max("new").alias("touched"),
    ).where("touched")
    change = lambda start, name: F.struct(start.alias("session_start"), name.alias("change"))
    present = change(F.col("start"), F.when(F.array_contains("before", F.col("start")), "update").otherwise("insert"))
    gone = F.transform(F.filter("before", lambda s: s != F.col("start")), lambda s: change(s, F.lit("delete")))
    rows = joined.select("*", F.inline(F.concat(F.array(present), gone)))
    still = F.col("change") != "delete"
    return rows.select(
        "user_id", "session_start", "change", "session_end", *[F.when(still, F.col(c)).alias(c) for c in ("total_events", "total_value", "types")],
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def stored_sessions(log: DataFrame) -> DataFrame:
    """The sessions that stand after all changes of ``log``."""
    rest = [c for c in LOG_SCHEMA.fieldNames() if c not in ("load_date", "user_id", "session_start")]
    last = log.groupBy("user_id", "session_start").agg(F.max_by(F.struct(*rest), "load_date").alias("last"))
    return last.where(F.col("last.change") != "delete").select("user_id", "session_start", *[F.col(f"last.{c}").alias(c) for c in SESSION[2:]])


def load_sessions(events: DataFrame, path: str, load_date: dt.date, gap_seconds: int = DEFAULT_GAP_SECONDS) -> None:
    """Bring the store at ``path`` up to date with the events of ``load_date``.

    Loads run in order of their dates.  Without events nothing changes.
    """
    spark = events.sparkSession
    low, high = events.agg(F.min("event_time"), F.max("event_time")).first()
    if low is None:
        return
    new = partial_sessions(events, gap_seconds)
    stored = new.limit(0)
    if loaded_before(spark, path, load_date):
        gap = dt.timedelta(seconds=gap_seconds)
        # A session's end never moves back, so its last change is within reach if any is.
        near = read_log(spark, path).where((F.col("load_date") < F.lit(load_date)) & (F.col("session_end") >= F.lit(low - gap)))
        stored = stored_sessions(near).where(F.col("session_start") <= F.lit(high + gap))
    changed_sessions(stored, new, gap_seconds).write.mode("overwrite").parquet(f"{path}/load_date={load_date.isoformat()}")


def loaded_before(spark: SparkSession, path: str, load_date: dt.date) -> bool:
    """Whether the store holds a load of an earlier date."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return any(n.startswith("load_date=") and n < f"load_date={load_date.isoformat()}" for n in names)


def session_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every change of the store by load date, with the columns of session metrics; null in deleted rows."""
    log = with_bounce(read_log(spark, path).withColumn("unique_event_types", F.size("types").cast("long")))
    still = F.col("change") != "delete"
    length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    shown = log.withColumn("session_duration_sec", length)
    columns = ["session_end", "total_events", "unique_event_types", "session_duration_sec", "total_value", "is_bounce"]
    return shown.select("load_date", "user_id", "session_start", "change", *[F.when(still, F.col(c)).alias(c) for c in columns])
