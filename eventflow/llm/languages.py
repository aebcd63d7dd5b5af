"""Language identification by cross-parsing: how well samples of each language describe a text.

A text is read as a row of phrases, each the longest one that occurs in a
language's sample.  The language that needs the fewest, weighed by what a
pointer into its sample costs, is that of the text.  A suffix automaton of the
sample finds the phrases: it has a way for every string that occurs in it.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letters of labelled text that a language is learned from, at most, and how many a document gives.
SAMPLE, SHARE = 50_000, 500
#: Different letters of a sample that are told apart; the rarest others are unknown.
ALPHABET = 200
#: Letters that are parsed at a time; a phrase ends where they do.
PIECE = 1000
UNKNOWN = "und"

_CODE_POINTS = 0x110000


@lru_cache(1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(_CODE_POINTS)])


def folded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, each stretch without letters as one blank, and how many each text has."""
    data = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), np.uint32) for t in texts]
    points, ends = np.concatenate([np.empty(0, np.uint32), *data]), np.cumsum([len(d) for d in data])
    blank = ~letters()[points]
    points = np.where(blank, np.uint32(32), points)
    first = np.zeros(len(points) + 1, bool)
    first[np.append(0, ends)] = True
    keep = ~blank | first[:-1] | ~np.append(False, blank[:-1])
    return points[keep], np.diff(np.append(0, np.cumsum(keep))[np.append(0, ends)])


def automaton(text: str) -> list[dict]:
    """The suffix automaton of ``text``: ways out of each state by letter; state 0 is the start."""
    ways, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(ways)
        ways.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in ways[at]:
            ways[at][letter] = new
            at = link[at]
        if at >= 0:
            to = ways[at][letter]
            if length[to] > length[at] + 1:
                # Only the shorter strings of this state can end here: they get a state of their own.
                short = len(ways)
                ways.append(dict(ways[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = short
                while at >= 0 and ways[at].get(letter) == to:
                    ways[at][letter] = short
                    at = link[at]
                to = short
            link[new] = to
        last = new
    return ways


@lru_cache(256)
def parser(sample: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters of a sample, and a table of where each state and letter lead.

    Where a state has no way on, the phrase ends: the entry is negative and
    leads on from the start."""
    known = "".join(sorted(c for c, _ in Counter(sample).most_common(ALPHABET)))
    ways = automaton(sample)
    table = np.zeros((len(ways), len(known) + 1), np.int32)
    number = {c: i for i, c in enumerate(known)}
    for state, out in enumerate(ways):
        for letter, to in out.items():
            if letter in number:
                table[state, number[letter]] = to
    return np.array([ord(c) for c in known], np.uint32), np.where(table > 0, table, ~table[0])


def phrases(pieces: np.ndarray, lengths: np.ndarray, sample: str) -> np.ndarray:
    """Phrases of each piece; ``pieces`` has a column each, the longest first."""
    known, table = parser(sample)
    place = np.searchsorted(known, pieces)
    codes = np.where(known[np.minimum(place, len(known) - 1)] == pieces, place, len(known)).astype(np.uint8)
    flat, width = table.ravel(), table.shape[1]
    state, ended = np.zeros(len(lengths), np.int64), np.ones(len(lengths), np.int64)
    open_ = len(lengths) - np.searchsorted(lengths[::-1], np.arange(len(pieces)), side="right")
    for row, n in zip(codes, open_):
        to = flat[state[:n] * width + row[:n]]
        over = to < 0
        ended[:n] += over
        state[:n] = np.where(over, ~to, to)
    return ended


def costs(texts: list[str], samples: dict[str, str]) -> np.ndarray:
    """For each text and language, the bits that the text's phrases take."""
    points, sizes = folded(texts)
    counts = -(-sizes // PIECE)
    text_of = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.minimum(sizes[text_of] - nth * PIECE, PIECE)
    starts = (np.cumsum(sizes) - sizes)[text_of] + nth * PIECE
    order = np.argsort(-lengths, kind="stable")
    text_of, lengths, starts = text_of[order], lengths[order], starts[order]
    out = np.zeros((len(texts), len(samples)))
    if len(order):
        places = np.minimum(starts + np.arange(lengths[0])[:, None], len(points) - 1)
        pieces = points[places]
        for i, sample in enumerate(samples.values()):
            out[:, i] = np.bincount(text_of, phrases(pieces, lengths, sample), len(texts)) * math.log2(len(sample) + 2)
    return out


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """A sample of each language in ``docs``: up to ``SAMPLE`` letters, ``SHARE`` of each of some documents.

    Documents are taken in an order set by a hash, and a document gives a
    stretch from a place set by another.  Rows without text or language are left out."""
    docs = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    room = F.greatest(F.length("text") - SHARE, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit(1), "text"), room) + 1
    drawn = docs.select("lang", F.xxhash64("text").alias("order"), F.substring("text", start.cast("int"), F.lit(SHARE)).alias("part"))
    in_order = F.row_number().over(Window.partitionBy("lang").orderBy("order", "part"))
    chosen = drawn.withColumn("nth", in_order).where(F.col("nth") <= SAMPLE // SHARE)
    parts = sorted((r["lang"], r["nth"], r["part"]) for r in chosen.collect())
    samples: dict[str, str] = {}
    for language, _, part in parts:
        samples[language] = samples.get(language, "") + "".join(map(chr, folded([part + " "])[0]))
    return samples


def language(text: Column, samples: dict[str, str]) -> Column:
    """The language of a text: a struct of ``lang`` and ``score``.

    ``lang`` is one of ``samples``, on a tie the first by name, and ``und`` with
    score 0 for a null, a text without letters, or without samples.  ``score``
    is the chance of the language if each phrase more makes another half as
    likely."""
    names = sorted(samples)
    ordered = {name: samples[name] for name in names}

    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        sizes = np.cumsum([len(t.as_py() or "") for t in column])
        # Long columns are worked through in parts of about ten million letters.
        for some in np.split(np.arange(len(column)), np.flatnonzero(np.diff(sizes // 10_000_000)) + 1):
            texts = [t or "" for t in column.take(pa.array(some)).to_pylist()]
            known = np.array([bool(names) and any(map(str.isalpha, t)) for t in texts], bool)
            bits = costs(texts, ordered) if known.any() else np.zeros((len(texts), 1))
            best = bits.argmin(axis=1)
            phrase = math.log2(max([2, *map(len, ordered.values())]))
            score = 1 / np.exp2((bits.min(axis=1, keepdims=True) - bits) / phrase).sum(axis=1)
            langs += [names[i] if k else UNKNOWN for i, k in zip(best, known)]
            scores.append(np.where(known, score, 0.0))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]))], ["lang", "score"])

    return identify(text)
