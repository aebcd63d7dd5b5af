"""Nearest vectors by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample: k-means splits the sample into a few
cells, each cell into a few more, down to the leaves.  Every vector then goes
to the leaf it descends to.  A query keeps a priority queue of cells, best
first: it takes the best one, and either puts its parts into the queue or, at
a leaf, visits it.  How many leaves a query visits is set by widening until a
sample of queries finds the wanted share of its true nearest vectors.

For inner products, vectors get one more component that makes them equally
long, and queries a zero there; the largest product then is the smallest
distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import saved
from eventflow.llm.vectors import usable

#: Vectors of a leaf that are searched in one task.
BLOCK = 20_000


@dataclass(frozen=True)
class Settings:
    sample: int = 20_000  # vectors used to fit the tree, at most
    parts: int = 8  # of each cell
    leaf: int = 40  # sampled vectors under which a cell is not split
    calibration: int = 200  # queries used to set the number of visits, at most
    recall: float = 0.97


class Tree:
    """Cells' centres; ``children`` of a leaf are empty, and ``leaf`` numbers the leaves."""

    def __init__(self, points: np.ndarray, settings: Settings):
        self.centres, self.children, self.leaf, self.leaves = [points.mean(axis=0)], [[]], [-1], 0
        rng, todo = np.random.default_rng(7), [(0, points)]
        while todo:
            cell, own = todo.pop()
            label = self._split(own, settings.parts, rng) if len(own) > settings.leaf else np.zeros(len(own), int)
            if not label.any():
                self.leaf[cell], self.leaves = self.leaves, self.leaves + 1
                continue
            for part in np.unique(label):
                some = own[label == part]
                self.children[cell].append(len(self.centres))
                todo.append((len(self.centres), some))
                self.centres.append(some.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(12):
            label = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            centres = np.array([points[label == i].mean(axis=0) if (label == i).any() else centres[i] for i in range(k)])
        return label

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        out, todo = np.empty(len(points), np.int32), [(0, np.arange(len(points)))]
        while todo:
            cell, rows = todo.pop()
            if self.leaf[cell] >= 0:
                out[rows] = self.leaf[cell]
            elif len(rows):
                parts = self.centres[self.children[cell]]
                label = ((parts**2).sum(axis=1) - 2 * points[rows] @ parts.T).argmin(axis=1)
                todo += [(child, rows[label == i]) for i, child in enumerate(self.children[cell])]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, cell = heapq.heappop(queue)
            if self.leaf[cell] >= 0:
                yield self.leaf[cell]
            elif self.children[cell]:
                away = ((self.centres[self.children[cell]] - query) ** 2).sum(axis=1)
                for item in zip(away.tolist(), self.children[cell]):
                    heapq.heappush(queue, item)


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def best(ids: np.ndarray, points: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest products of ``query`` with others' ``points``; ties to smaller ids."""
    score = np.einsum("ij,j->i", points, query)
    score[ids == query_id] = -np.inf
    if len(ids) > k + 1:
        near = np.flatnonzero(score >= np.partition(score, -k)[-k])
        ids, score = ids[near], score[near]
    order = np.lexsort((ids, -score))[:k]
    order = order[score[order] > -np.inf]
    return ids[order], score[order]


FOUND = "query_id long, id long, score double"


def found_table(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found]),
        "id": np.concatenate([np.empty(0, np.int64), *(i for _, i, _ in found)]),
        "score": np.concatenate([np.empty(0), *(s for _, _, s in found)]),
    })


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query; each task gave at most ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scan(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The exact ``k`` nearest rows of a few ``queries``, from all of ``vectors``."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = np.asarray(batch["id"]), rows_of(batch["vector"])
            yield found_table([(q, *best(ids, points, q, np.array(v), k)) for q, v in queries])

    return ranked(vectors.select("id", "vector").mapInArrow(search, FOUND), k)


def nearest(vectors: DataFrame, key: str, vector: str, queries, k: int = 20, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    ``queries`` is a condition on ``id`` (the key) that picks the rows to search
    for; a query does not find itself.  Vectors that are null, empty, zero or
    hold null or non-finite components take no part, nor do rows without a key.
    All others must be equally long, and keys unique.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the product.
    """
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    order = F.xxhash64("id")
    fitted = rows.orderBy(order, "id").limit(settings.sample).select("vector").toArrow()["vector"]
    if not len(fitted):
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = rows.agg(F.max(squared)).first()[0]
    lifted = lambda x: np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))])
    tree = Tree(lifted(rows_of(fitted)), settings)

    @F.arrow_udf("int")
    def leaf(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(lifted(rows_of(column))), pa.int32())

    placed = saved(rows.select("id", "vector", leaf("vector").alias("leaf")), "vectors-by-leaf")
    asked = placed.where(queries)

    # Widen until the sampled queries find what a full scan finds.
    some = [(r["id"], list(r["vector"])) for r in asked.orderBy(order, "id").limit(settings.calibration).collect()]
    true = scan(placed, some, k).join(placed.select("id", "leaf"), "id").select("query_id", "leaf").collect()
    turn = {q: {leaf: i for i, leaf in enumerate(tree.visits(np.array([*v, 0.0])))} for q, v in some}
    turns = np.sort([turn[r["query_id"]][r["leaf"]] for r in true])
    visits = int(turns[min(len(turns) - 1, int(settings.recall * len(turns)))]) + 1 if len(turns) else 1

    # Leaves share tasks by number; those with many vectors are dealt over several.
    load = placed.groupBy("leaf").count().orderBy("leaf").collect()  # at most one row a leaf of the fitted tree
    bins, at = {}, 0
    total = 0
    for r in load:
        parts = -(-r["count"] // BLOCK)
        if parts > 1 or total + r["count"] > BLOCK:
            at, total = at + 1, 0
        bins[r["leaf"]] = (at, parts)
        at, total = (at + parts, 0) if parts > 1 else (at, total + r["count"])

    @F.arrow_udf("visits array<int>, tasks array<int>")
    def routed(column: pa.Array) -> pa.Array:
        """The leaves that a query visits, and the tasks that hold them."""
        visited, tasks = [], []
        for q in rows_of(column):
            own = [leaf for _, leaf in zip(range(visits), tree.visits(np.append(q, 0.0))) if leaf in bins]
            visited.append(own)
            tasks.append(sorted({bins[leaf][0] + i for leaf in own for i in range(bins[leaf][1])}))
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(visited, kind), pa.array(tasks, kind)], ["visits", "tasks"])

    first, parts = (F.element_at(F.array(*[F.lit(bins.get(i, (0, 1))[k]) for i in range(tree.leaves)]), F.col("leaf") + 1) for k in (0, 1))
    stored = placed.select("id", "vector", "leaf", F.array().cast("array<int>").alias("visits"), (first + F.pmod(F.xxhash64("id"), parts)).alias("task"))
    wanted = asked.select("id", "vector", routed("vector").alias("r")).select(
        "id", "vector", F.lit(-1).alias("leaf"), "r.visits", F.explode(F.col("r.tasks").cast("array<long>")).alias("task"))

    def search(group: pa.Table) -> pa.Table:
        ids, leaf_of = np.asarray(group["id"]), np.asarray(group["leaf"])
        points, here = rows_of(group["vector"]), leaf_of >= 0
        found = []
        for q in np.flatnonzero(~here):
            visited = np.zeros(tree.leaves + 1, bool)  # the last is for queries, whose leaf is -1
            visited[group["visits"][int(q)].values.to_numpy()] = True
            near = visited[leaf_of]
            found.append((int(ids[q]), *best(ids[near], points[near], ids[q], points[q], k)))
        return pa.Table.from_batches([found_table(found)])

    return ranked(stored.union(wanted).groupBy("task").applyInArrow(search, FOUND), k).select("query_id", "rank", "id", "score")
