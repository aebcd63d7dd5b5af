"""The mix against targets worked out one by one, and the splitting tree."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventflow.llm import mixing, queries


def plain_targets(words: dict, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight, cap, and share the excess again until none is above its cap."""
    names = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, full, left = {}, set(), share * sum(words.values())
    while True:
        rest = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if part[s] > most * words[s]]
        if not over:
            return out | part
        for s in over:
            full.add(s)
            out[s] = most * words[s]
            left -= out[s]


def test_targets(spark):
    words = {"b": 100, "a": 7, "é": 5000, None: 60, "B": 0, "c": 900, "zz": 30}
    df = spark.createDataFrame(list(words.items()), "source string, words long")
    got = {r["source"]: r["target"] for r in mixing.targets(df, (5, 2, 1), 1.5, 2).collect()}
    assert got == pytest.approx(plain_targets(words))


def test_split_counts_add_up(spark):
    counts = spark.createDataFrame([("a", 1000), ("b", 37), ("c", 0), ("d", 1)], "name string, blocks long")
    ends = {r["name"]: r["ends"] for r in mixing.split_counts(counts, 3, 1).collect()}
    assert {n: e[-1] for n, e in ends.items()} == {"a": 1000, "b": 37, "c": 0, "d": 1}
    sizes = [sum(e[i] - (e[i - 1] if i else 0) for e in ends.values()) for i in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_hypergeometric_quantiles(spark):
    from math import comb

    total, marked, drawn = 50, 20, 15
    chance = [comb(marked, x) * comb(total - marked, drawn - x) / comb(total, drawn) for x in range(16)]
    us = [0.001 + 0.0499 * i for i in range(20)]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    n = lambda v: F.lit(v).cast("long")
    got = [r[0] for r in df.select(mixing.hypergeometric(F.col("u"), n(total), n(marked), n(drawn))).collect()]
    assert got == [next(x for x in range(16) if sum(chance[:x + 1]) >= u) for u in us]


def test_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i % 40, rng.choice(["a", "b", None]), "w " * rng.randrange(40), "clash") for i in range(300)]
    rows += [(None, "a", None, None), (None, None, "", None), (7, "solo", "x" * 9000, "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    out = mixing.mix(df, levels=2, block_words=100)
    found = out.collect()
    assert len(found) == len(rows)
    for name in ("a", "b", None, "solo"):
        of = [r for r in found if r["document"]["source"] == name]
        assert abs(sum(r["taken"] for r in of) - of[0]["target"]) <= 40
    assert all(r["taken"] == r["size"] * len(r["shards"]) <= 2 * r["size"] for r in found)
    again = {(str(r["document"]), r["taken"]) for r in mixing.mix(df.repartition(5), levels=2, block_words=100).collect()}
    assert again == {(str(r["document"]), r["taken"]) for r in found}
    assert mixing.mix(df.limit(0)).collect() == []


def test_short_documents_fill_the_gap_of_a_long_one(spark):
    rows = [(100 * s + i, f"s{s:02}", "w " * (1 + i % 20)) for s in range(12) for i in range(100)]
    rows += [(5000 + s, f"s{s:02}", "w " * 1000) for s in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(df, weights=(1,), levels=2, block_words=50).collect()
    for s in range(12):
        of = [r for r in found if r["document"]["source"] == f"s{s:02}"]
        assert abs(sum(r["taken"] for r in of) - of[0]["target"]) <= 1


def test_rows_keep_columns_with_any_name(spark):
    rows = [(i % 30, "ab"[i % 2], "w " * (i % 30), i, "x") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, _row long, shard string")
    mixed = lambda df: sorted(tuple(r) for r in mixing.mixed_rows(df, levels=1).collect())
    assert set(mixed(df)) <= set(rows) and mixed(df) == mixed(df.repartition(3))


def test_documents(spark, small_dir):
    found = queries.source_mix(spark, small_dir).toPandas()
    assert (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("target").agg(taken=("taken", "sum"))
    assert (found.groupby("source_size").agg(t=("target", "first"), k=("taken", "sum")).eval("abs(t - k) / t") < 0.02).all(), by_source
