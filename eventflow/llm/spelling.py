"""Spelling variants: words one letter apart, grouped under the most frequent form.

Words that differ by one inserted, deleted or replaced letter have letter
multisets that differ in two letters at most.  The alphabet is dealt into
``PARTS`` parts.  Such words then agree in all parts but two, or but one if
their lengths differ, so they share one of the signatures that leave out so
many parts.  They also agree in the first or the last half of their letters,
which goes into the signature to keep groups small.  Words that share a
signature are paired by an equi-join and verified; no pair is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import list_array, saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 4
#: Letters by how frequent they are, so that each part gets some of both kinds.
BY_FREQUENCY = "etaoinsrhdlucmpfgwybvkxjqz"

_random = np.random.default_rng(5)
_OF_LETTER = _random.integers(0, 2**64, 256, np.uint64)
_OF_CHOICE = _random.integers(0, 2**64, 2 ** PARTS, np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_PART = np.arange(256) % PARTS
_PART[[ord(c) for c in BY_FREQUENCY]] = np.arange(len(BY_FREQUENCY)) % PARTS


def word_counts(text: DataFrame) -> DataFrame:
    """Words of the only column of ``text`` and how often they occur, in parts: ``word``, ``n``.

    A word is a run of Latin letters; only A to Z are lower-cased."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for t in batch[0]:
                # Bytes know no other capitals than A to Z.
                found.update(LETTERS.findall((t.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    return text.mapInArrow(count, "word string, n long")


def signatures(word: Column, left_out: int, shorter: int = 0) -> Column:
    """The signatures that a word may share with one of its length, or ``shorter`` by a letter.

    There are two for each choice of ``left_out`` parts: one with the first half
    of the letters in their order, one with the last."""
    choices = list(combinations(range(PARTS), left_out))

    @F.arrow_udf("array<long>")
    def sign(column: pa.Array) -> pa.Array:
        words = column.to_pylist()
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        codes = _OF_LETTER[letters]
        power = np.cumprod(np.full(lengths.max(), _PLACE))
        place = np.arange(len(letters)) - np.repeat(starts, lengths)
        sum_to = lambda values: np.append(np.uint64(0), np.cumsum(values))
        first, last = sum_to(codes * power[place]), sum_to(codes * power[np.repeat(lengths, lengths) - 1 - place])
        common = lengths - shorter
        middle, ends = common // 2, starts + lengths
        halves = first[starts + middle] - first[starts], (last[ends] - last[ends - (common - middle)]) * _PLACE
        # Sums of letters don't depend on their order.
        sums = np.stack([np.add.reduceat(np.where(_PART[letters] == p, codes, np.uint64(0)), starts) for p in range(PARTS)], axis=1)
        out = []
        for choice in choices:
            kept = np.delete(sums, choice, axis=1).sum(axis=1, dtype=np.uint64) + common.astype(np.uint64)
            out += [(kept ^ half) + _OF_CHOICE[sum(1 << p for p in choice)] for half in halves]
        return list_array(np.stack(out, axis=1).view(np.int64).ravel(), np.full(len(words), len(out)))

    return sign(word)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that are one letter apart, in both directions: ``word``, ``near``, ``near_n``."""
    signed = lambda *kind: words.select("word", "n", F.explode(signatures(F.col("word"), *kind)).alias("signature"))
    # Each word has many signatures, so a vocabulary that looks small enough to broadcast is not: both sides are shuffled.
    other = lambda rows: rows.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature").hint("merge")
    same_length, shorter, longer = signed(2), signed(1), signed(1, 1)
    replaced = same_length.join(other(same_length), "signature").where("word < near")
    inserted = shorter.join(other(longer), "signature")
    pairs = replaced.union(inserted).where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), back)))


def variants(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of ``docs`` by spelling.

    Words count from ``letters`` letters and ``least`` occurrences on.  A word's
    ``form`` is the most frequent word one letter apart (of equal ones the
    first by code points), if it is at least ``ratio`` times as frequent.
    ``root`` is where following forms ends, the word itself if it has none.  A
    null text has no words.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead somewhere")
    counts = word_counts(docs.select(F.col(f"`{text}`").cast("string"))).where(F.length("word") >= letters)
    words = saved(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = -F.col("best.order")
    found = words.join(best, "word", "left").withColumn("form_n", F.when(form_n >= ratio * F.col("n"), form_n))
    found = found.select(
        "word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n",
    )
    found = saved(found, "word-forms")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each round doubles the steps taken; frequencies grow with every step, so few rounds are needed.
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
