"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from eventflow.llm import pii
from eventflow.llm.common import documents, saved


def test_stages(spark, small_dir):
    docs = before = documents(spark, small_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, before, small_dir), "stage-test")
        assert after.columns == docs.columns, name
        n, was, distinct = after.count(), before.count(), after.select("doc_id").distinct().count()
        if name == "toxicity":
            assert 0.8 * was < n < was
        if name == "near duplicates":
            assert n == distinct < was
            assert before.select(F.min("doc_id")).first() == after.select(F.min("doc_id")).first()
        if name == "personal data":
            assert n == was and pii.find(after).where(F.size("sure") > 0).count() == 0
        if name == "source mix":
            assert distinct < n < 2 * distinct
        before = after
    ids = corpus_pipeline.encode(spark, before, small_dir)
    assert ids.where(F.size("ids") > 0).count() == before.where(F.length("text") > 0).count()


def test_odd_table(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
