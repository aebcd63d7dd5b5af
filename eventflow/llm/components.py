"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    ``links`` has two columns of ids.  Each round hangs every node's larger
    neighbours, then the node and its smaller neighbours, on the smallest of
    them.  The links so turn into stars around the smallest ids in a number of
    rounds that grows with the logarithm of a component's width.  A node with
    very many links costs no more than others, since only minima are grouped.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        now = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
