"""Whitening of embeddings: components without correlation, each with variance 1.

Means and covariances come from two passes over the distinct vectors.  Each
task adds up its own part, so only matrices of the vectors' dimensions are
shuffled and sent to the driver.  There a fast float32 solver gives first
eigenvectors.  Matrix products in double precision then correct them, each
time to twice as many digits (Ogita and Aishima's iteration).  Eigenvalues too
close together for that are solved again within their own small space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import list_array, saved

#: Vectors that are multiplied at a time.
ROWS = 10_000
#: Share of the greatest eigenvalue below which a component counts as without variance.
LEAST = 1e-12
#: Gap between eigenvalues, as a share of the greatest, up to which they are solved together.
CLOSE = 1e-4


def rows_of(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column whose lists are equally long."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def totals(vectors: DataFrame, of_rows, dtype: str) -> dict[int, np.ndarray]:
    """Sum of a matrix, ``of_rows`` of some vectors, over all: its rows by their number."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = of_rows(rows_of(batch[0][at:at + ROWS]))
                total = part if total is None else total + part
        if total is not None:
            columns = {"row": np.arange(len(total)), "values": list_array(total.ravel(), np.full(len(total), total.shape[1]))}
            yield pa.RecordBatch.from_pydict(columns)

    parts = vectors.mapInArrow(add, f"row long, values array<{dtype}>").select("row", F.posexplode("values").alias("column", "value"))
    sums = defaultdict(dict)
    for row, column, value in parts.groupBy("row", "column").agg(F.sum("value")).toLocalIterator():
        sums[row][column] = value
    return {row: np.array([values[i] for i in range(len(values))]) for row, values in sums.items()}


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of the only column of ``vectors``."""

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    sums = totals(vectors, products, "double")
    return np.stack([sums[i] for i in range(len(mean))]) / n


def eigen(a: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, both to double precision."""
    scale = np.abs(a).max() or 1.0
    a = a / scale
    values, x = np.linalg.eigh(a.astype(np.float32))
    x, unit = x.astype(np.float64), np.eye(len(a))
    # Eigenvalues that the first solver can hardly tell apart form a cluster.
    cluster = np.cumsum(np.diff(values, prepend=values[0]) > CLOSE * np.abs(values).max())
    apart = cluster[:, None] != cluster[None, :]
    for _ in range(rounds):
        off, product = unit - x.T @ x, x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(off))
        gap = np.where(apart, values[None, :] - values[:, None], 1)
        fix = np.where(apart, (product + values[None, :] * off) / gap, off / 2)
        x = x + x @ fix
        if np.abs(fix).max() < 1e-15:
            break
    x = x @ (unit + (unit - x.T @ x) / 2)
    values = np.diag(x.T @ a @ x).copy()
    for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(cluster)) + 1):
        if len(part) > 1:
            # The space is right, its vectors may be turned.  Without what they have in common, even small differences show.
            own, middle = x[:, part], values[part].mean()
            inner = own.T @ (a @ own - middle * own)
            rest, turn = np.linalg.eigh((inner + inner.T) / 2)
            x[:, part], values[part] = own @ turn, middle + rest
    order = np.argsort(-values, kind="stable")
    values, x = values[order], x[:, order]
    return values * scale, x


@dataclass
class Whitening:
    """A fitted whitening: of ``n`` distinct vectors with sums ``sums``."""

    n: int
    sums: np.ndarray
    values: np.ndarray  # of the components kept
    vectors: np.ndarray  # as columns
    variance: float  # of all dimensions together

    def column(self, vector: Column) -> Column:
        """The components of an ``array<long>`` column."""
        mean, scaled = self.sums / self.n, self.vectors / np.sqrt(self.values)

        @F.arrow_udf("array<double>")
        def whitened(column: pa.Array) -> pa.Array:
            out = (rows_of(column) - mean) @ scaled
            return list_array(out.ravel(), np.full(len(out), out.shape[1]))

        return whitened(vector)

    def deviation(self, vector: Column) -> Column:
        """Squared distance from the mean times ``n`` squared, exact; null beyond 64 bits."""
        n, sums = self.n, self.sums

        @F.arrow_udf("long")
        def distance(column: pa.Array) -> pa.Array:
            off = n * rows_of(column) - sums
            # Overflows on the way cancel out if the result itself fits.
            return pa.array((off * off).sum(axis=1), mask=(off.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63)

        return distance(vector)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit a whitening to the only column of ``vectors``, distinct ``array<long>`` of one length; None without rows.

    It keeps up to ``components`` components, fewer if the others have no variance."""
    n = vectors.count()
    if not n:
        return None
    sums = totals(vectors, lambda rows: rows.sum(axis=0, keepdims=True), "long")[0]
    cov = covariance(vectors, n, sums / n)
    values, x = eigen(cov)
    kept = np.flatnonzero(values[:components] > LEAST * max(values[0], 0))
    return Whitening(n, sums, values[kept], x[:, kept], float(np.trace(cov)))


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 4, steps: int = 256) -> DataFrame:
    """Whiten a column of vectors, rounded down to multiples of 1 / ``steps``.

    Vectors that are null, or hold null or non-finite entries, are left out, as
    are those of another length than most have (the shortest of such lengths).
    Equal vectors count once in the fit.  Components without variance are not
    given, so a table of equal vectors gives no rows.

    Returns a row for each vector and component, by falling variance: ``id``,
    ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (squared
    distance from their mean times ``n`` squared, in steps), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error`` (greatest
    difference between the covariance of the whitened vectors and the identity).
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows = rows.where(finite & (F.size("vector") > 0)).select("id", F.transform("vector", lambda c: F.floor(c * steps)).alias("x"))
    rows = saved(rows, "vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("x") == (length[0] if length else 0))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    if fitted is None or not len(fitted.values):
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select("id").limit(0).join(rows.sparkSession.createDataFrame([], schema))
    white = saved(distinct.select(fitted.column(F.col("x")).alias("white")), "white-vectors")
    kept = len(fitted.values)
    mean = totals(white, lambda part: part.sum(axis=0, keepdims=True), "double")[0] / fitted.n
    error = float(np.abs(covariance(white, fitted.n, mean) - np.eye(kept)).max())
    explained = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.values])
    out = rows.select("id", fitted.deviation(F.col("x")).alias("deviation"), F.posexplode(fitted.column(F.col("x"))).alias("place", "whitened"))
    return out.select(
        "id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
