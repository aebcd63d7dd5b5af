"""Erasing people from the website's stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def person(user_id: Column) -> Column:
    """A user id as people are matched: without blanks at its ends, in the given case."""
    return F.trim(user_id)


def marked(rows: DataFrame, gone: DataFrame, key: Column) -> DataFrame:
    """``rows`` as the struct ``row``, and whether its ``key`` is among those of ``gone`` (one column, ``key``).

    A null key is never among them.  ``gone`` is reduced to distinct keys, so
    no row is doubled.
    """
    known = gone.where(F.col("key").isNotNull()).distinct().withColumn("erased", F.lit(True))
    held = rows.select(F.struct("*").alias("row"), key.alias("key"))
    return held.join(known, "key", "left").select("row", F.coalesce("erased", F.lit(False)).alias("erased"))


def erase(stores: dict[str, DataFrame], departed: DataFrame, out: str) -> DataFrame:
    """Rewrite ``stores`` under the new folder ``out`` without the users in ``departed`` (``user_id``), and count.

    ``stores`` holds ``web_events``, ``page_views`` and ``session_history``.
    Page views name no user and go with their event.  All three are judged on
    the given stores, and those are only read: a run that broke off leaves them
    whole and is repeated into another folder.  Put the rewritten stores in
    place once all three are there, as page views can't be traced any more
    after their events are gone.

    Returns ``table_name``, ``erased_rows`` and ``kept_rows``, the latter
    counted in the rewritten store.  Raises if one still names such a user.
    """
    spark = departed.sparkSession
    gone = departed.select(person(F.col("user_id")).alias("key"))
    events = stores["web_events"]
    lost = events.select("event_id", person(F.col("user_id")).alias("key")).join(gone, "key", "left_semi")
    by_user = person(F.col("user_id"))
    plans = {
        "web_events": (gone, by_user),
        "page_views": (lost.select(F.col("event_id").alias("key")), F.col("event_id")),
        "session_history": (gone, by_user),
    }
    counts = None
    for name, (keys, key) in plans.items():
        path = f"{out}/{name}.parquet"
        rows = stores[name]
        marked(rows, keys, key).where("not erased").select("row.*").write.parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path)
        left = marked(kept, keys, key).agg(F.count("*").alias("kept_rows"), F.count_if("erased").alias("left")).first()
        if left["left"]:
            raise RuntimeError(f"{left['left']} rows of departed users are left in {path}")
        removed = marked(rows, keys, key).agg(F.count_if("erased").alias("erased_rows"))
        row = removed.select(F.lit(name).alias("table_name"), "erased_rows", F.lit(left["kept_rows"]).cast("long").alias("kept_rows"))
        counts = row if counts is None else counts.union(row)
    return counts
