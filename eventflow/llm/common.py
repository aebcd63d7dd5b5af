"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventflow.config import run_dir
from eventflow.sources.tables import table_path

#: White space between words: the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Whether Spark removes the shuffled data of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.  What was shuffled for them
    is not needed again and leaves the disks at once.
    """
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def list_array(values: np.ndarray, lengths) -> pa.Array:
    """An Arrow list column from all lists' values in a row and each list's length."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def ids_of_pieces(pieces: pa.ListArray, ids_of: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all lists of strings in a row, and where those of each list start and end.

    ``ids_of`` is asked once for each distinct string and gives its ids as
    32-bit integers.  Arrow finds the distinct ones and puts their ids in place.
    """
    words = pieces.flatten().dictionary_encode()
    found = pa.array(ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())]) // 4
    data = found.buffers()[2]
    ids = np.frombuffer(data, np.int32, ends[-1]) if ends[-1] else np.empty(0, np.int32)
    return ids, ends[pieces.offsets.to_numpy()]
