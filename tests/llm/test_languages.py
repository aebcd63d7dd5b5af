"""Language identification: held-out accuracy, and phrases against a plain search."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm import languages, queries
from eventflow.llm.common import documents


def test_held_out_accuracy(spark, small_dir):
    found = queries.document_languages(spark, small_dir).join(documents(spark, small_dir), "doc_id")
    rows = found.where("lang is not null").groupBy("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect()
    assert all(share > 0.97 for _, share in rows) and len(rows) == 2
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()


def plain_phrases(text: str, sample: str) -> int:
    total = 0
    for start in range(0, len(text), languages.PIECE):
        piece, phrase, total = text[start:start + languages.PIECE], "", total + 1
        for letter in piece:
            if phrase + letter in sample:
                phrase += letter
            else:
                total, phrase = total + 1, letter if letter in sample else ""
    return total


def test_phrases_equal_plain_search(monkeypatch):
    monkeypatch.setattr(languages, "PIECE", 37)
    rng = random.Random(1)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    samples = {"x": draw("aab c", 300), "y": draw("bcdé ", 200), "z": "a"}
    texts = [draw("abcdéz ", rng.randrange(0, 120)).replace("  ", " ").strip() for _ in range(50)] + ["", "a", "aaaa"]
    while any("  " in t for t in texts):
        texts = [t.replace("  ", " ") for t in texts]
    found = languages.costs(texts, samples)
    for i, (name, sample) in enumerate(samples.items()):
        expected = [plain_phrases(t, sample) if t else 0 for t in texts]
        assert np.allclose(found[:, i] / np.log2(len(sample) + 2), expected), name


def test_odd_texts(spark):
    # made up for the test
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "", "fr"), (5, "12 !", "en"),
            (6, "das", None), (7, "漢字", "fr"), (8, "THE DOG " * 20_000, "en"), (9, "le chien￾\x00", "fr")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2)
    found = df.select("doc_id", languages.language(F.col("text"), languages.learn(df)).alias("f")).collect()
    langs = {r["doc_id"]: r["f"]["lang"] for r in found}
    assert langs == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: langs[6], 7: langs[7], 8: "en", 9: "fr"}
    assert {langs[6], langs[7]} <= {"en", "fr"}
    nothing = languages.learn(df.limit(0))
    assert {r["f"]["lang"] for r in df.select(languages.language(F.col("text"), nothing).alias("f")).collect()} == {"und"}
    assert df.limit(0).select(languages.language(F.col("text"), nothing)).collect() == []
