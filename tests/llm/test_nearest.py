"""Nearest vectors against a full scan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import nearest, queries
from eventflow.llm.common import embeddings


def brute(rows: dict, asked, k=20):
    ids = np.array(sorted(rows))
    points = np.array([rows[i] for i in ids], np.float64)
    out = {}
    for q in asked:
        score = np.einsum("ij,j->i", points, np.array(rows[q], np.float64))
        out[q] = [(int(ids[i]), score[i]) for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
    return out


@pytest.mark.parametrize("block", [20_000, 300])
def test_documents_recall(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    rows = {r["vec_id"]: r["embedding"] for r in embeddings(spark, small_dir).collect()}
    true = brute(rows, [i for i in rows if i % 20 == 0])
    found: dict = {}
    for r in queries.nearest_vectors(spark, small_dir).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(true) and all(len(f) == 20 for f in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true]
    assert sum(hits) >= 0.9 * 20 * len(true)
    for q, near in found.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(np.dot(np.array(rows[q], float), np.array(rows[i], float)), abs=1e-12) for i, s in near)


def test_odd_rows_and_lengths(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.standard_normal(8) * (1 + i % 7)).tolist(), "clash") for i in range(300)]
    rows += [(300 + i, rows[0][1], None) for i in range(30)]
    odd = [(400, None, ""), (401, [0.0] * 8, ""), (402, [None] * 8, ""), (403, [float("nan")] * 8, ""), (404, [], ""), (None, [1.0] * 8, "")]
    df = spark.createDataFrame(rows + odd, "key long, v array<double>, leaf string")
    true = brute({i: v for i, v, _ in rows}, range(0, 330, 10), 5)
    found: dict = {}
    for r in nearest.nearest(df, "key", "v", F.col("id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    assert set(found) == set(true)
    assert sum(len(set(found[q]) & {i for i, _ in true[q]}) for q in true) >= 0.9 * 5 * len(true)
    few = nearest.nearest(df.where("key < 3"), "key", "v", F.lit(True), 5)
    assert few.groupBy("query_id").count().collect() and few.count() == 6
    assert nearest.nearest(df.limit(0), "key", "v", F.lit(True)).collect() == []
