"""Mixing sources to target weights, spread over output shards.

Each source gives the mix a number of words that its weight sets.  Its
documents are put in a random order and cut into blocks of words.  A binary
tree over the output shards then splits the sources' block counts: at each
node the left half draws its blocks from those at hand without looking at
their source, so the counts follow a multivariate hypergeometric
distribution and always add up.  A shard takes the next blocks of each source
that the tree gives it, and orders its documents at random.

All steps are Spark SQL expressions.  No step handles the documents of one
source in one task: they are ordered within ``BINS`` bins, and the bins'
totals place each bin in the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import WORD

#: Parts of a source that are ordered apart.
BINS = 4096


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row a source (``source``, ``words``).

    Sources in order of code points, null last, weigh ``weights``, repeating.
    They share ``share`` times all words by weight, but none gets over
    ``most`` times its own; the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy(F.col("room") / F.col("weight"), "place")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    pick = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    level = (share * F.sum("words").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    out = (
        sources.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", pick.cast("double"))
        .withColumn("room", F.col("words") * F.lit(float(most)))
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
    )
    # Sources fill up in order of room by weight; the level of the first that doesn't is that of the rest.
    last = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "place", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("room")).otherwise(last * F.col("weight"))
    return out.select("source", "words", target.alias("target"))


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """The ``u``-quantile of how many of ``drawn`` items are marked, out of ``total`` with ``marked`` marked ones."""
    part = marked / F.greatest(total, F.lit(1))
    spread = 10 * F.sqrt(drawn * part * (1 - part)) + 10
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(drawn * part - spread)).cast("long")
    high = F.greatest(low, F.least(drawn, marked, F.ceil(drawn * part + spread))).cast("long")
    steps, zero, one = F.sequence(low, high), F.lit(0.0), F.lit(1.0)
    # The chance of x + 1 by that of x; chances are taken relative to that of the lowest x.
    ratio = lambda x: ((marked - x) * (drawn - x)).cast("double") / ((x + 1) * (total - marked - drawn + x + 1))
    weighed = F.aggregate(
        steps, F.struct(one.alias("w"), zero.alias("sum")),
        lambda a, x: F.struct(F.coalesce(a["w"] * ratio(x), zero).alias("w"), (a["sum"] + a["w"]).alias("sum")),
    )["sum"]
    start = F.struct(one.alias("w"), zero.alias("sum"), low.alias("at"), (u * weighed).alias("need"))
    return F.aggregate(
        steps, start,
        lambda a, x: F.struct(
            F.coalesce(a["w"] * ratio(x), zero).alias("w"), (a["sum"] + a["w"]).alias("sum"),
            F.when(a["sum"] <= a["need"], x).otherwise(a["at"]).alias("at"), a["need"].alias("need"),
        ),
    )["at"]


def split_counts(counts: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's ``blocks`` (rows ``name``, ``blocks``) over ``2 ** levels`` shards.

    Returns ``name`` and ``ends``: for each shard, how many of the source's
    blocks it and the shards before it get.
    """
    # One array entry a source: sources are few next to documents.
    nodes = counts.groupBy().agg(F.sort_array(F.collect_list(F.struct("name", "blocks"))).alias("left")).withColumn("node", F.lit(1).cast("long"))
    for _ in range(levels):
        total = F.aggregate("left", F.lit(0).cast("long"), lambda a, s: a + s["blocks"])

        def draw(state: Column, s: Column) -> Column:
            u = F.xxhash64(F.lit(seed), state["node"], s["name"]) / F.lit(2.0**64) + 0.5
            n = hypergeometric(u, state["total"], s["blocks"], state["drawn"])
            return F.struct(
                state["node"].alias("node"), (state["total"] - s["blocks"]).alias("total"), (state["drawn"] - n).alias("drawn"),
                F.concat(state["out"], F.array(n)).alias("out"),
            )

        start = F.struct(F.col("node"), total.alias("total"), F.floor(total / 2).cast("long").alias("drawn"), F.array().cast("array<long>").alias("out"))
        halves = nodes.select("node", "left", F.aggregate("left", start, draw, lambda a: a["out"]).alias("first"))
        side = lambda f: F.zip_with("left", "first", lambda s, n: F.struct(s["name"].alias("name"), f(s["blocks"], n).alias("blocks")))
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), side(lambda all_, n: n).alias("left")),
            F.struct((F.col("node") * 2 + 1).alias("node"), side(lambda all_, n: all_ - n).alias("left")),
        )).alias("half")).select("half.*")
    leaves = nodes.select("node", F.explode("left").alias("s")).select("node", "s.*")
    ends = F.sum("blocks").over(Window.partitionBy("name").orderBy("node"))
    return leaves.withColumn("end", ends).groupBy("name").agg(F.sort_array(F.collect_list("end")).alias("ends"))


def mix(
    docs: DataFrame, keep: list[str] | None = None, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
    most: int = 2, levels: int = 6, block_words: int = 10_000, seed: int = 17,
) -> DataFrame:
    """Plan a mix of the rows of ``docs`` (``doc_id``, ``source``, ``text``) over ``2 ** levels`` shards.

    A document is taken whole, up to ``most`` times.  Within
    ``block_words`` of where a source's target ends, long documents are tried
    first, so that short ones fill what is left.  Unused ones from the rest of
    the source then fill the gap that a long text leaves there; it ends less
    than twice as long as the shortest document still unused.
    A null text has no words, a null source is a source of its own, and rows
    that share a ``doc_id`` are drawn apart.

    Returns for each row ``document`` (a struct of its ``keep`` columns, all by
    default), ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words, repeats counted) and ``shards`` (one for each copy).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("document"), F.col("source").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"),
        size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
    ).withColumn("bin", F.pmod("order", F.lit(BINS))).withColumn("digits", F.length(F.bin("size")))

    sizes = [F.sum("size").alias("words"), F.max("size").alias("longest")]
    parts = rows.groupBy("name", "bin", "digits").agg(*sizes, F.first("source").alias("source"))
    bins = parts.groupBy("name", "bin").agg(F.sum("words").alias("words"), F.max("longest").alias("longest"), F.first("source").alias("source"))
    before = Window.partitionBy("name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    sources = bins.groupBy("name").agg(F.sum("words").alias("words"), F.max("longest").alias("longest"), F.first("source").alias("source"))
    blocks_of = lambda words: F.ceil(words / block_words).cast("long")
    sources = (
        sources.join(targets(sources.select("source", "words"), weights, share, most).select(
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"), "target"), "name")
        .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "words")), F.lit(0)).cast("long"))
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("words")).cast("long"))
        .withColumn("blocks", F.col("passes") * blocks_of(F.col("words")) + blocks_of(F.col("rest")))
    )
    within = Window.partitionBy("name", "bin").orderBy("order", "size")
    placed = (
        rows.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(bins.select("name", "bin", "before"), ["name", "bin"])
        .withColumn("end", F.col("end") + F.col("before"))
        .withColumn("start", F.col("end") - F.col("size"))
    )
    facts = sources.select("name", F.col("words").alias("source_size"), "target", "passes", "rest", "longest")
    ends = split_counts(sources.select("name", "blocks"), levels, seed)

    # What is missing before the border is at most a block and the longest document.  So many words of later documents
    # are at hand for it, from the source's end on, for each number of binary digits that sizes have.
    surely = F.col("end") <= F.col("rest") - block_words
    near = F.col("start") < F.col("rest") + block_words
    from_end = lambda *keys: Window.partitionBy("name", *keys).rowsBetween(Window.unboundedPreceding, -1)
    after = F.coalesce(F.sum("words").over(from_end("digits").orderBy(F.desc("bin"))), F.lit(0))
    after_in_bin = F.coalesce(F.sum("size").over(from_end("bin", "digits").orderBy(F.desc("start"))), F.lit(0))
    at_hand = near | (F.col("after") < F.col("longest") + block_words)
    unused = (
        placed.select("name", "bin", "digits", "start", "end", "size").join(facts, "name").where((F.col("size") > 0) & ~surely)
        .join(parts.select("name", "bin", "digits", after.alias("after")), ["name", "bin", "digits"]).where(at_hand)
        .withColumn("after", F.col("after") + after_in_bin).where(at_hand)
        .groupBy("name", "rest", near.alias("near"), "size").agg(F.sort_array(F.collect_list("start"), asc=False).alias("starts"))
    )

    def take(a: Column, d: Column) -> Column:
        n = F.least(F.size(d["starts"]), F.floor(a["room"] / d["size"])).cast("int")
        last = F.struct(d["near"].alias("near"), d["size"].alias("size"), F.get(d["starts"], n - 1).alias("start"))
        return F.struct((a["room"] - n * d["size"]).alias("room"), F.when(n > 0, F.concat(a["out"], F.array(last))).otherwise(a["out"]).alias("out"))

    none = F.array().cast("array<struct<near:boolean,size:bigint,start:bigint>>")
    border = (
        unused.groupBy("name", "rest")
        .agg(F.sort_array(F.collect_list(F.struct("near", "size", "starts")), asc=False).alias("next"), F.min(F.array_min("starts")).alias("gap"))
        .select("name", "gap", F.aggregate("next", F.struct((F.col("rest") - F.col("gap")).alias("room"), none.alias("out")), take, lambda a: a["out"]).alias("fill"))
    )
    sources = facts.join(ends, "name").join(border, "name", "left")
    fills = F.exists("fill", lambda f: (f["near"] == near) & (f["size"] == F.col("size")) & (f["start"] <= F.col("start")))
    in_rest = surely | (F.col("size") > 0) & F.coalesce(fills, F.lit(False))
    # Documents from beyond the border are spread over the gap.
    spread = F.col("gap") + F.pmod(F.xxhash64("order"), F.greatest(F.col("rest") - F.col("gap"), F.lit(1)))
    place = F.when(F.col("start") < F.col("rest"), F.col("start")).otherwise(spread)
    last_block = F.greatest(blocks_of(F.col("rest")) - 1, F.lit(0))
    block = lambda at: F.floor(at / block_words)
    copies = F.col("passes") + in_rest.cast("long")
    rank = lambda c: c * blocks_of(F.col("source_size")) + F.when(c < F.col("passes"), F.least(block(F.col("start")), blocks_of(F.col("source_size")) - 1)).otherwise(F.least(block(place), last_block))
    shard = lambda c: F.least(F.size(F.filter("ends", lambda e: e <= rank(c))), F.lit(2**levels - 1))
    numbers = F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<long>"))
    return placed.join(sources, "name").select(
        "document", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), F.transform(numbers, shard).alias("shards"),
    )


def mixed_rows(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: a row for each copy, shard by shard, in random order within each."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row"))
    plan = mix(rows.select("doc_id", "source", "text", "row"), ["row"], **settings).where(F.size("shards") > 0)
    plan = plan.groupBy("document.row").agg(F.max("shards").alias("shards"))  # equal rows share one plan
    taken = rows.select("document", "row").join(plan, "row").select("document", "row", F.posexplode("shards").alias("copy", "shard"))
    taken = taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64("row", "copy"))
    return taken.select([F.col(f"document.`{c}`") for c in docs.columns])
