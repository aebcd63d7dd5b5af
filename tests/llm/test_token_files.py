"""Token files against the tokenizers library, and keyed access to them."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventflow.config import run_dir
from eventflow.llm import queries, token_files
from eventflow.llm.common import documents, tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("word_bpe_49k.json")


def test_words_encoded_apart_equal_whole_texts(path):
    rng, library = random.Random(3), Tokenizer.from_file(path)
    texts = ["".join(rng.choices(" \n\t etaoinsh.,-'1éΣ̈<|>", k=90)) for _ in range(1500)]
    texts += ["a<|endoftext|> b", "It's  THE end", ""]
    for text, ids in zip(texts, token_files.SpacedEncoder(path).encode(pa.array(texts, pa.string()))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_index_is_minimal_and_perfect(n):
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, n))
    index = token_files.KeyIndex.unpacked(token_files.KeyIndex.build(keys).packed())
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_odd_rows_and_lookup(spark, path):
    rows = [(None, "no key"), (5, "five"), (5, None), (-3, ""), (9, "nine times nine"), (5, "five")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", df_lit())
    where = run_dir(spark, "token-files-test")
    token_files.write(df, where, path, end_id=2)
    found = token_files.read(spark, where).orderBy("start").collect()
    assert [r["key"] for r in found] == [None, -3, 5, 5, 5, 9]
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_ids"] for r in found])[:-1].tolist()
    library = Tokenizer.from_file(path)
    ids = {r["key"]: r["ids"] for r in token_files.lookup(spark, where, [9, 7, -3, 123456]).collect()}
    assert ids == {9: library.encode("nine times nine", add_special_tokens=False).ids + [2], -3: [2]}
    empty = run_dir(spark, "token-files-empty")
    token_files.write(df.limit(0), empty, path, end_id=2)
    assert token_files.read(spark, empty).count() == 0


def df_lit():
    from pyspark.sql import functions as F

    return F.lit("a column with a name used inside")


def test_documents(spark, tiny_dir, path):
    library, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in queries.token_file_digests(spark, tiny_dir).collect()}
    for row in documents(spark, tiny_dir).orderBy("doc_id").collect():
        ids = library.encode(row["text"], add_special_tokens=False).ids + [2]
        got = found.pop(row["doc_id"])
        assert (got["start"], got["n_tokens"]) == (start, len(ids))
        assert got["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not found
