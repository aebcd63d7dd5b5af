"""Near-duplicate documents against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from eventflow.llm import near_texts, queries
from eventflow.llm.common import documents
from tests.llm.test_vectors import reached


def plain_set(text: str | None) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts: dict) -> dict:
    sets, holders, links = {i: plain_set(t) for i, t in texts.items()}, {}, []
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(i, j) for h in holders.values() for i in h for j in h if i < j}
    for i, j in pairs:
        shared = len(sets[i] & sets[j])
        if 100 * shared >= 75 * len(sets[i] | sets[j]):
            links.append((i, j))
    low = reached(links)
    return {i: (len(s), low.get(i, i)) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1_000_000, 1500])
def test_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_texts, "BLOCK", block)
    monkeypatch.setattr(near_texts, "PIVOTS", 2)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 8, 40, 200]))
        for _ in range(rng.choice([1, 2, 5, 40])):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.04, 0.06]) else rng.choice(words) for w in base]
            texts.append(rng.choice([" ", "\n ", "\t"]).join(copy))
    common = " ".join(rng.choices(words, k=30))
    texts += [f"{common} " + " ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", "  \n", "One TWO", "one two", "one two three", "É a b c d", "é a b c d", "x " * 30_000, "a\x1cb", "a b"]
    texts += ["a" * 5000 + "b" * 5000, "b" * 5000 + "a" * 5000]  # alike but for the order
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r["id"]: (r["n"], r["component"]) for r in near_texts.near_texts(df.repartition(4)).collect()}
    assert found == expected(dict(enumerate(texts)))


def test_blocks_bring_similar_documents_together(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK", 3000)
    monkeypatch.setattr(near_texts, "PIVOTS", 0)
    monkeypatch.setattr(near_texts, "FREQUENT", 0)  # so that the passage ties all groups together
    parts, visit = [], near_texts.visit

    def watched(docs, firsts):
        parts.append((docs.count(), docs.select("part").distinct().count()))
        return visit(docs, firsts)

    monkeypatch.setattr(near_texts, "visit", watched)
    passage, texts = " ".join(f"c{i}" for i in range(60)), {}
    for i in range(96):  # 12 groups of 8, one word apart, and a passage that all share
        words = [f"g{i % 12}w{k}" for k in range(140)]
        words[i] = f"own{i}"
        texts[i] = f"{' '.join(words)} {passage}"
    found = near_texts.near_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["id"]: (r["n"], r["component"]) for r in found} == expected(texts)
    [(n, n_parts)] = parts
    assert n == 96 and n_parts < 30


def test_odd_keys_and_no_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f"), (None, None), (7, "g h i")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["id"], r["n"], r["component"]) for r in near_texts.near_texts(df).collect()), key=str)
    assert found == sorted([(5, 2, 2), (5, 2, 2), (None, 2, 2), (2, 2, 2), (None, 0, None), (7, 1, 7)], key=str)
    assert near_texts.near_texts(df.limit(0)).collect() == []


def test_keeps_one_of_each_group_with_all_columns(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (2, "", "z"), (4, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    kept = near_texts.keep_one(df)
    assert kept.columns == df.columns and sorted(map(tuple, kept.collect())) == [(1, "a b c d e f", "y"), (2, "", "z"), (4, None, "z")]


def test_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in documents(spark, small_dir).collect()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_documents(spark, small_dir).collect()}
    assert found == expected(texts)
