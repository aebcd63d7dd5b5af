"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm import bpe, queries
from eventflow.llm.common import documents, tokenizer_file

# Texts made up for the test: odd white space, long runs, special tokens.
ODD = [
    None, "", " ", "a<|endoftext|>b  <|endoftext|>", " \x1c\x1f\x85  x", "z" * 5000, "ab12 ½ é́ 中文\t\t\n\n x",
    " " * 300 + "a", "'s've 'LL it's", "tail  \n ", "a  b",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(" \n\tetaoinsh.,-'1é ", k=120)) for _ in range(n)]


def test_same_ids_and_text_as_library(path):
    ours, library = bpe.ByteBpe(path), Tokenizer.from_file(path)
    texts = ODD + random_texts(2000)
    texts += [text[:n] + end for text in random_texts(500) for n, end in ((7, "  "), (9, "\n "), (20, "\0 a"))]
    for text, ids in zip(texts, ours.encode(pa.array(texts, pa.string())), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert ours.decode(ids) == (text or "")


def test_endings_share_what_they_know_of_a_token(path):
    ours = bpe.ByteBpe(path)
    pairs = [pair for ending in ours.nothing.known.values() for pair in ending.tokens]
    assert len({id(pair) for pair in pairs}) == len(set(pairs)) == len(ours.ids)


def test_columns(spark, path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "ids long, text string")
    out = df.withColumn("found", bpe.encode(F.col("text"), path)).withColumn("back", bpe.decode(F.col("found"), path))
    rows = {r["ids"]: r for r in out.collect()}
    assert [rows[i]["back"] for i in range(len(ODD))] == [t or "" for t in ODD]
    assert rows[0]["found"] == [] and df.limit(0).select(bpe.encode(F.col("text"), path)).collect() == []


def test_digests_of_documents(spark, tiny_dir, path):
    import hashlib

    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] for r in documents(spark, tiny_dir).collect()}
    for row in queries.token_digests(spark, tiny_dir).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
