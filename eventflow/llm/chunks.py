"""Removing passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text: each step shifts the hash and adds
a random number for the next byte, so it depends on the last 32 bytes only.
A chunk ends where the hash has certain bits zero.  An insertion so changes
the chunks around it, but not those after.  Of chunks with the same digest,
those in the document with the smallest key stay.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a chunk, but for shorter texts; between the bounds, one byte in 64 ends it.
LEAST, MOST, ENDS = 24, 512, 64

_GEAR = np.random.default_rng(32).integers(0, 2**32, 256, np.uint32)


def gear(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8, 16):  # from the sum over ``width`` bytes to that over twice as many
        more = h.copy()
        more[width:] += h[:-width] << np.uint32(width)
        h = more
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end.  No chunk ends within a character.

    A last piece under ``LEAST`` bytes joins the chunk before it; if both are
    too long for one, that chunk gives it bytes instead.
    """
    raw = np.frombuffer(data, np.uint8)
    starts = np.append((raw & 0xC0) != 0x80, True)[1:]  # whether a character starts after each byte
    ends, last = [], 0
    for end in [*(np.flatnonzero((gear(raw) >> np.uint32(26) == 0) & starts) + 1).tolist(), len(data)]:
        while end - last > MOST:
            last += MOST
            while not starts[last - 1]:
                last -= 1
            ends.append(last)
        if end - last >= LEAST:
            ends.append(end)
            last = end
    if last < len(data):
        if ends:
            ends.pop()
        if len(data) - (ends[-1] if ends else 0) > MOST:
            last = len(data) - LEAST
            while not starts[last - 1]:
                last -= 1
            ends.append(last)
        ends.append(len(data))
    return ends


def chunks(text: Column) -> Column:
    """Start, size and digest of each chunk of ``text``, in bytes."""

    @F.arrow_udf("array<struct<start:int,size:int,digest:binary>>")
    def run(column: pa.Array) -> pa.Array:
        starts, sizes, digests, counts = [], [], [], [0]
        for text in column.to_pylist():
            data, last = (text or "").encode(), 0
            for end in chunk_ends(data):
                starts.append(last)
                sizes.append(end - last)
                digests.append(hashlib.blake2b(data[last:end], digest_size=16).digest())
                last = end
            counts.append(len(starts))
        fields = [pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "size", "digest"]))

    return run(text)


def without(text: Column, spans: Column) -> Column:
    """``text`` without the bytes of ``spans`` (array of start and size), as bytes, and how many runs that removed."""

    @F.arrow_udf("kept binary, runs int")
    def run(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, runs = [], []
        for text, spans in zip(texts.to_pylist(), removed.to_pylist()):
            data, at, out, n = (text or "").encode(), 0, [], 0
            for start, end in sorted((s["start"], s["start"] + s["size"]) for s in spans or []):
                n += start > at or not out
                out.append(data[at:start])
                at = max(at, end)
            kept.append(b"".join([*out, data[at:]]))
            runs.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int32())], ["kept", "runs"])

    return run(text, spans)


def drop_repeats(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove chunks of ``text`` that a document with a smaller ``doc_id`` holds as well.

    Repeats within a document stay.  A null text counts as empty; a row without
    a ``doc_id`` loses what any other document holds, and no other loses what
    only such rows hold.  Texts under ``LEAST`` bytes are one chunk.

    Returns ``document`` (a struct of the ``keep`` columns, all by default),
    ``n_bytes``, ``n_spans`` (runs removed) and ``kept`` (text).
    """
    row = F.xxhash64("doc_id", "text")
    pieces = docs.select("doc_id", row.alias("row"), F.inline(chunks(F.col("text"))))
    unkeyed = F.max(F.col("doc_id").isNull()).alias("unkeyed")
    first = pieces.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), unkeyed)
    first = first.where("first < last or (unkeyed and first is not null)").select("digest", "first")
    repeats = pieces.join(first, "digest").where("doc_id is null or doc_id > first").dropDuplicates(["row", "start"])
    spans = repeats.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    columns = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("document")
    texts = docs.select(columns, row.alias("row"), F.col("text").alias("text")).join(spans, "row", "left")
    return texts.select("document", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), without(F.col("text"), F.col("spans")).alias("w")).select(
        "document", "n_bytes", F.col("w.runs").alias("n_spans"), F.col("w.kept").cast("string").alias("kept"),
    )
