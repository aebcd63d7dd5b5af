"""Pages of the website: referrals, paths through the site, and pages viewed together.

A click-log event and its page are two rows with the same ``event_id``.  The
log may deliver an event more than once; copies count as one event here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.sessions import assign_sessions
from eventflow.operators.timeline import carried

#: Pages of one session that meet at a time when pairs are formed.
BLOCK = 500


def host(url: Column) -> Column:
    """Host of a full URL in lower case, without port; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))
    return F.when(found != "", found)


def path(page: Column) -> Column:
    """A page without query and fragment."""
    return F.regexp_extract(page, r"^[^?#]*", 0)


def purchase_sources(events: DataFrame, pages: DataFrame, own_host: str) -> DataFrame:
    """Credit each purchase to the outside site that last referred its buyer.

    ``events`` are valid click-log rows and ``pages`` their pages.  An event of
    any type whose page was reached from another host than ``own_host`` is a
    referral, the purchase itself included.  Ties in time go by event id.

    Returns ``event_id``, ``user_id``, ``purchase_time``, ``source`` and
    ``referred_at``; the last two are null for a buyer whom no site referred.
    """
    referrals = pages.select("event_id", host(F.col("referrer")).alias("source")).where(F.col("source") != own_host)
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    rows = events.dropDuplicates(["event_id"]).join(referrals, "event_id", "left").where(bought | F.col("source").isNotNull())
    referral = F.when(F.col("source").isNotNull(), F.struct("source", "event_time"))
    rows = rows.select("event_id", "user_id", "event_time", bought.alias("bought"), referral.alias("referral"))
    credited = carried(rows, ["user_id"], ["event_time", "event_id"], "referral", "credit")
    return credited.where("bought").select(
        "event_id", "user_id", F.col("event_time").alias("purchase_time"),
        F.col("credit.source").alias("source"), F.col("credit.event_time").alias("referred_at"),
    )


def page_views(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Views of pages with their session: ``user_id``, ``session_id``, ``event_time``, ``event_id``, ``path``.

    Sessions are those of all ``events``, with or without a page.  Events whose
    page is missing or null are no views.
    """
    seen = pages.where(F.col("page").isNotNull()).select("event_id", path(F.col("page")).alias("path"))
    views = events.dropDuplicates(["event_id"]).join(seen, "event_id")
    return assign_sessions(events, "user_id", "event_time", number=views).select("user_id", "session_id", "event_time", "event_id", "path")


def page_flow(views: DataFrame) -> DataFrame:
    """How often each path leads to each next path within a session, and its share of the path's views.

    ``next_path`` is null where the visitor leaves.
    """
    steps = carried(views, ["user_id", "session_id"], ["event_time", "event_id"], "path", "next_path", ahead=True)
    flow = steps.groupBy("path", "next_path").agg(F.count("*").alias("transitions"))
    of_path = flow.groupBy("path").agg(F.sum("transitions").alias("views"))
    return flow.join(of_path, "path").select("path", "next_path", "transitions", (F.col("transitions") / F.col("views")).alias("share"))


def related_pages(views: DataFrame, most: int = 10) -> DataFrame:
    """For each path, the ``most`` paths with the greatest Jaccard similarity of their sets of sessions.

    A session with many paths is cut into blocks; each pair of blocks forms
    its pairs of paths in a group of its own.  Ties go to the pair in more
    sessions, then to the path that is first in byte order.
    """
    session = ["user_id", "session_id"]
    held = views.select(*session, "path").distinct()
    busy = held.groupBy(*session).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    held = held.join(busy, session, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    held = held.withColumn("block", F.pmod(F.xxhash64("path"), "blocks").cast("int"))
    low = held.select(*session, F.col("path").alias("a"), F.col("block").alias("low"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("high"))
    high = held.select(*session, F.col("path").alias("b"), F.col("block").alias("high"), F.explode(F.expr("sequence(0, block)")).alias("low"))
    pairs = low.join(high, [*session, "low", "high"]).where("low < high or a < b")
    together = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("sessions"))
    each = held.groupBy("path").agg(F.count("*").alias("n"))
    known = together.join(each.select(F.col("path").alias("a"), F.col("n").alias("n_a")), "a").join(
        each.select(F.col("path").alias("b"), F.col("n").alias("n_b")), "b"
    )
    known = known.withColumn("similarity", F.col("sessions") / (F.col("n_a") + F.col("n_b") - F.col("sessions")))
    sides = F.array(F.struct(F.col("a").alias("path"), F.col("b").alias("related_path")), F.struct(F.col("b").alias("path"), F.col("a").alias("related_path")))
    both = known.select(F.inline(sides), "sessions", "similarity")
    best = Window.partitionBy("path").orderBy(F.desc("similarity"), F.desc("sessions"), "related_path")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("path", "rank", "related_path", "sessions", "similarity")
