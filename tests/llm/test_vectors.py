"""Near-duplicate vectors and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import vectors
from eventflow.llm.components import components


def reached(links) -> dict:
    """The smallest id that each id reaches, by repeated relabelling."""
    label = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("kind", ["chain", "star", "random", "empty"])
def test_components(spark, kind):
    rng = random.Random(1)
    links = {
        "chain": [(i, i + 1) for i in rng.sample(range(60), 60)],
        "star": [(50, i) for i in range(100)],
        "random": [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(170)],
        "empty": [],
    }[kind]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = reached(links)
    assert all(found.get(x, x) == low for x, low in expected.items()) and set(found) <= set(expected)


@pytest.mark.parametrize("block", [1000, 20])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    rows = [(centres[i % 60] + rng.standard_normal(16) * 0.25 * (i % 3)).tolist() for i in range(400)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "key long, v array<double>, vector string")
    found = {r["id"]: r for r in vectors.linked_vectors(df, "key", "v", missed=1e-6).collect()}
    good = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i in good for j in good if i < j and len(rows[i]) == len(rows[j]) and cosine(rows[i], rows[j]) >= 0.9]
    expected = reached(links)
    assert {i: r["component"] for i, r in found.items()} == {i: expected.get(i, i) for i in range(len(rows))}
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in p for p in links) for i in range(len(rows))}
    assert vectors.linked_vectors(df.limit(0), "key", "v").collect() == []


def test_pairs_just_below_the_limit_do_not_link():
    turned = lambda c: [c * 1e200, (1 - c * c) ** 0.5 * 1e200]
    column = pa.array([[1.0, 0.0], turned(0.9 - 3e-13), turned(0.9 + 3e-13)])
    assert vectors.alike(column, vectors.matrix(column), 0.9)[0].tolist() == [True, False, True]
