"""Whitening against a plain computation, and eigenvectors of hard matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventflow.llm import queries, whitening
from eventflow.llm.common import embeddings


def expected(rows: list) -> dict:
    kept = {i: [math.floor(256 * c) for c in v] for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = sorted({tuple(x) for x in kept.values()})
    n, sums = len(fit), [sum(d) for d in zip(*fit)]
    centred = np.array(fit) - np.array(sums) / n
    cov = centred.T @ centred / n
    values, x = np.linalg.eigh(cov)
    values, x = values[::-1], x[:, ::-1]
    out = {}
    for i, v in kept.items():
        deviation = sum((n * c - s) ** 2 for c, s in zip(v, sums))
        for k in range(4):
            white = (np.array(v) - np.array(sums) / n) @ x[:, k] / math.sqrt(values[k])
            out[i, k + 1] = (n, deviation, white, values[k] / np.trace(cov))
    return out


def check(found: list, plain: dict) -> None:
    assert {(r["vec_id"], r["component"]) for r in found} == set(plain) and len(found) == len(plain)
    signs = {}
    for r in found:
        n, deviation, white, explained = plain[r["vec_id"], r["component"]]
        assert (r["n"], r["deviation"]) == (n, deviation) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(explained, rel=1e-9)
        if abs(white) > 1e-3:
            signs.setdefault(r["component"], np.sign(white * r["whitened"]))
        assert r["whitened"] == pytest.approx(signs.get(r["component"], 1) * white, abs=1e-9)


def test_embeddings(spark, small_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in embeddings(spark, small_dir).collect()]
    check(queries.whitened_vectors(spark, small_dir).collect(), expected(rows))


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(c) for c in rng.normal(size=5) * [9, 5, 3, 2, 1]]) for i in range(80)]
    rows += [(100 + i, v) for i, v in rows[:10]]
    odd = [(201, None), (202, []), (203, [1.0, None, 0.0, 0.0, 0.0]), (204, [math.nan] * 5), (205, [math.inf] * 5), (206, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "id long, vector array<double>, x int").repartition(3)
    found = whitening.whiten(df, "id", "vector").withColumnRenamed("id", "vec_id").collect()
    check(found, expected(rows))
    assert whitening.whiten(df.limit(0), "id", "vector").collect() == []
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "id long, vector array<double>")
    assert whitening.whiten(same, "id", "vector").collect() == []


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.geomspace(1, 1e-8, 40), np.repeat([5.0, 2.0, 1.0, 0.0], 10), 3 + np.arange(40) * 1e-9, np.ones(40),
    np.concatenate([np.full(5, 100.0), 1 + np.arange(35) * 1e-7]), np.zeros(40),
])
def test_eigenvectors_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = whitening.eigen(a)
    size = max(np.abs(values).max(), 1e-300)
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-14
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size * 10
    assert np.abs(a @ x - x * found).max() < 1e-14 * size * 10
