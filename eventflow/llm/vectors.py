"""Near-duplicate vectors: sign hashing, exact verification, components.

In each of several tables a vector's bucket is the signs of its products with
random directions; vectors at a small angle often share one.  Pairs that share
a bucket are compared exactly.  A pair that shares buckets in several tables
counts in the first of them only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import saved
from eventflow.llm.components import components

#: Vectors of a bucket that are compared at a time.
BLOCK = 1000
#: Vectors of small buckets that share a task's group.
LOT = 250
#: Vectors of random data that a bucket should hold.
BUCKET = 32


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sizes(n: int, cosine: float, missed: float) -> tuple[int, int]:
    """Signs in a bucket and number of tables, for ``n`` vectors and the share of pairs at ``cosine`` that may be missed."""
    signs = min(62, max(4, round(math.log2(max(n, 1) / BUCKET))))
    shared = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(missed) / math.log(1 - shared))


def buckets(unit: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """The bucket of each row in each table."""
    directions = np.random.default_rng(11).standard_normal((unit.shape[1], tables * signs))
    bits = (unit @ directions > 0).reshape(len(unit), tables, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column whose lists are equally long, scaled to length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def alike(column: pa.Array, unit: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of rows have at least ``cosine``; ``unit`` is the :func:`matrix` of ``column``.

    Pairs too close to the limit for a matrix product are decided by sums without rounding errors.
    """
    products = unit @ unit.T
    linked = products >= cosine
    rows = np.asarray(column.flatten(), np.float64).reshape(unit.shape)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])  # exact, and keeps squares in range
    for i, j in zip(*np.nonzero(np.abs(products - cosine) <= 1e-12)):
        a, b = rows[i], rows[j]
        linked[i, j] = math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b)) >= cosine
    return linked


def joined_up(linked: np.ndarray) -> np.ndarray:
    """For each row of a square matrix of links, the first row that it can reach."""
    roots = np.arange(len(linked))
    while True:
        new = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1, initial=len(roots)))
        new = np.minimum(new, new[new])
        if (new == roots).all():
            return roots
        roots = new


def linked_vectors(vectors: DataFrame, key: str, vector: str, cosine: float = 0.9, missed: float = 1e-3) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Vectors that are null, zero or hold null or non-finite components link with
    nothing, and vectors of different lengths don't link.  Pairs right at
    ``cosine`` are missed with a chance of ``missed``, closer ones more rarely.

    Returns for each row ``id``, ``n_links`` and ``component`` (the smallest id
    within reach, its own included).  Rows that share a key count as one vector
    each, and their component is the same.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.withColumn("usable", usable(F.col("vector")))
    # Equal vectors link with each other and with the same others: one of each is compared.
    same = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    rows = rows.select("*", *same)
    classes = saved(
        rows.where("usable and id is not null").groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first("vector").alias("vector")),
        "vectors",
    )
    n_classes = classes.count()
    signs, tables = sizes(n_classes, cosine, missed)

    @F.arrow_udf("array<long>")
    def hashed(column: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        lengths = np.asarray(column.value_lengths())
        for size in np.unique(lengths):
            of = np.flatnonzero(lengths == size)
            for i, codes in zip(of, buckets(matrix(column.take(pa.array(of))), signs, tables)):
                out[i] = codes
        return pa.array(out, pa.list_(pa.int64()))

    found = classes.select("first", "n", "vector", F.size("vector").alias("size"), F.posexplode(hashed("vector")).alias("table", "bucket"))
    place = ["table", "bucket", "size"]
    crowded = found.groupBy(place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    # A crowded bucket is cut into blocks, and each block meets each other in a group of its own.
    dealt = found.join(crowded, place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("first", "table"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shared = F.pmod(F.xxhash64("bucket"), F.lit(max(1, n_classes // LOT)))
    dealt = dealt.withColumn("lot", F.when(F.col("blocks") > 1, -1 - F.col("bucket")).otherwise(shared))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, n, block = (np.asarray(group[c]) for c in ("first", "n", "block"))
        column = group["vector"].combine_chunks()
        unit = matrix(column)
        linked = alike(column, unit, cosine)
        np.fill_diagonal(linked, False)
        bucket = np.asarray(group["bucket"])
        linked &= bucket[:, None] == bucket[None, :]
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        if linked.any():
            codes, table = buckets(unit, signs, tables), group["table"][0].as_py()
            x, y = np.nonzero(linked)
            linked[x, y] = ~(codes[x, :table] == codes[y, :table]).any(axis=1)
        some = linked.any(axis=1)
        order = np.argsort(ids)
        roots = np.empty(len(ids), np.int64)
        roots[order] = ids[order][joined_up(linked[np.ix_(order, order)])]
        return pa.table({"id": ids[some], "links": (linked @ n)[some].astype(np.int64), "root": roots[some]})

    links = saved(dealt.groupBy("table", "lot", "size", "low", "high").applyInArrow(compare, "id long, links long, root long"), "vector-links")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    reach = components(links.select("id", "root")).withColumnRenamed("id", "first")
    classes = classes.drop("vector").join(totals.withColumnRenamed("id", "first"), "first", "left").join(reach, "first", "left")
    classes = classes.select("h1", "h2", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "first").alias("reached"))
    known = F.col("usable") & F.col("id").isNotNull()
    return rows.select("id", "usable", "h1", "h2").join(classes, ["h1", "h2"], "left").select(
        "id", F.when(known, F.col("links")).otherwise(0).alias("n_links"), F.when(known, F.col("reached")).otherwise(F.col("id")).alias("component"),
    )
