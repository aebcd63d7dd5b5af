"""Toxicity scores on held-out labels, and the model of votes on made-up votes."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventflow.llm import queries, toxicity
from eventflow.sources.tables import table_path
from tests.conftest import data_root


def test_held_out_labels(spark):
    tables = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(table_path(tables, "labels")).select("doc_id", "toxic")
    found = queries.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    caught = found[found.predicted == 1]
    assert caught.toxic.mean() > 0.95
    assert len(caught) > 0.8 * found.toxic.sum()
    ranks, n = found.score.rank(), found.toxic.sum()
    assert (ranks[found.toxic == 1].sum() - n * (n + 1) / 2) / (n * (len(found) - n)) > 0.95


def test_features_of_many_texts_take_little_memory():
    texts = [" ".join(f"{i}word{k}" for k in range(60)) for i in range(2000)] + [None, ""]
    tracemalloc.start()
    found = toxicity.found_features(pa.array(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and found[-1].as_py() == found[-2].as_py() == []
    assert found[1999].as_py() == sorted(toxicity.counted(texts[1999], toxicity.word_features))
    assert peak < 16e6


def test_label_model_mends_wrong_labels():
    rng = np.random.default_rng(4)
    truth = (rng.random(4000) < 0.2).astype(int)
    rates = np.where(truth[:, None] == 1, [0.7, 0.6, 0.5, 0.6], [0.02, 0.03, 0.02, 0.04])
    votes = (rng.random((4000, 4)) < rates).astype(float)
    given = np.where(rng.random(4000) < 0.06, 1 - truth, truth)
    posterior = toxicity.label_model(votes, given)
    assert ((posterior > 0.5) != truth).mean() < 0.6 * (given != truth).mean()


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = ["what a fool you are", "fools! fool", "a calm day", "", None, "x " * 50_000] * 8
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "fool", "")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int("fool" in (t or ""))) for i, t in enumerate(texts)] + [(None, 1), (3, None), (2, 7)], "doc_id long, toxic int")
    scores = toxicity.fit(docs, labels).column(F.col("text"))
    by_text = {r["text"]: r["score"] for r in docs.select("text", scores.alias("score")).collect()}
    assert by_text["what a fool you are"] > 0.7 > 0.3 > by_text["a calm day"] and by_text[None] == by_text[""] < 0.5
    none = toxicity.fit(docs, labels.limit(0))
    assert docs.select(none.column(F.col("text")).alias("s")).where("s > 0.01").count() == 0
    assert docs.limit(0).select(none.column(F.col("text"))).collect() == []
