"""Token ids of documents as files with keyed access.

A folder of files holds segments of documents in ascending order of key.  A
segment is one record: the raw ids of its documents in a row, and an index
from key to place.  The index is a minimal perfect hash: a key is hashed to a
bit of the first level's bit array; keys that share a bit go on to the next
level, until each has a bit of its own.  The number of bits set before a key's
own is its slot, which holds a fingerprint (to turn away keys that were never
written) and the document's number.  A lookup so costs a few hashes, however
many documents a segment has.

Records are written and read by Spark, so the folder may be in any store.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import ids_of_pieces

#: Ids after which a segment is closed.  One document is never split.
SEGMENT_IDS = 4_000_000
#: Bits of a level for each key that reaches it.
BITS_PER_KEY = 2

SCHEMA = (
    "part int, number int, first_key long, last_key long, n_documents long, n_ids long, "
    "keys binary, ends binary, width int, ids binary, levels array<binary>, fingerprints binary, places binary"
)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (the finalizer of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # one byte a bit, 0 or 1
        self.before = [np.cumsum(x, dtype=np.int64) - x for x in levels]
        self.starts = np.cumsum([0, *(int(x.sum()) for x in levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels = []
        while len(keys):
            at = mixed(keys, len(levels)) % np.uint64(BITS_PER_KEY * len(keys))
            hits = np.bincount(at.astype(np.int64), minlength=BITS_PER_KEY * len(keys))
            levels.append((hits == 1).astype(np.uint8))
            keys = keys[hits[at.astype(np.int64)] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or another key's slot for a key that is not in the index."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for n, bits in enumerate(self.levels):
            at = (mixed(keys[left], n) % np.uint64(len(bits))).astype(np.int64)
            own = bits[at] == 1
            out[left[own]] = self.starts[n] + self.before[n][at[own]]
            left = left[~own]
        return out

    def packed(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> KeyIndex:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int.from_bytes(x[:8], "little")) for x in levels])


def segment(part: int, number: int, keys: list[int | None], ids: list[np.ndarray]) -> dict:
    """The record of documents with ``ids``, given in ascending order of key, nulls first."""
    flat = np.concatenate(ids) if ids else np.empty(0, np.uint32)
    width = 2 if len(flat) == 0 or flat.max() < 2**16 else 4
    n_null = sum(k is None for k in keys)
    known = np.array(keys[n_null:], np.int64)
    distinct, first = np.unique(known, return_index=True)
    index = KeyIndex.build(distinct)
    slots = index.slots(distinct)
    prints, places = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.uint32)
    prints[slots] = mixed(distinct, 99) >> np.uint64(32)
    places[slots] = first + n_null
    return {
        "part": part, "number": number,
        "first_key": int(known[0]) if len(known) else None, "last_key": int(known[-1]) if len(known) else None,
        "n_documents": len(keys), "n_ids": len(flat), "keys": known.tobytes(),
        "ends": np.cumsum([len(x) for x in ids], dtype=np.uint64).tobytes(),
        "width": width, "ids": flat.astype(f"<u{width}").tobytes(),
        "levels": index.packed(), "fingerprints": prints.tobytes(), "places": places.tobytes(),
    }


class Segment:
    """Keyed access to one record."""

    def __init__(self, record: dict):
        self.keys = np.frombuffer(record["keys"], np.int64)
        self.n_null = record["n_documents"] - len(self.keys)
        self.starts = np.concatenate([[0], np.frombuffer(record["ends"], np.uint64)]).astype(np.int64)
        self.ids = np.frombuffer(record["ids"], f"<u{record['width']}")
        self.index = KeyIndex.unpacked(record["levels"])
        self.prints = np.frombuffer(record["fingerprints"], np.uint32)
        self.places = np.frombuffer(record["places"], np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document with each key; -1 where none has it."""
        slots = self.index.slots(keys)
        if not len(self.prints):
            return slots
        known = (slots >= 0) & (self.prints[slots] == mixed(keys, 99) >> np.uint64(32))
        places = np.where(known, self.places[slots].astype(np.int64), -1)
        # A fingerprint may agree by chance; the stored key settles it.
        return np.where(known & (self.keys[np.maximum(places - self.n_null, 0)] == keys), places, -1)

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place]:self.starts[place + 1]]


#: Distinct words whose ids a worker keeps.
KEPT_WORDS = 1_000_000
#: Texts encoded at a time, which bounds the words held at once.
AT_ONCE = 1000


class SpacedEncoder:
    """Encodes texts with a vocabulary that marks word ends and never holds or touches white space.

    The library then gives a text the ids of its space-separated words in a
    row, so each distinct word is encoded once.  Words of letters go to the
    library many at a time, split at blanks alone, and the marks tell their ids
    apart.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.of_letters = Tokenizer(self.tokenizer.model)
        self.of_letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.of_letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        self.of_ascii = Tokenizer(self.tokenizer.model)  # these letters stand for their own bytes
        self.of_ascii.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def _learn_letters(self, words: list[str], ascii_only: bool) -> None:
        tokenizer = self.of_ascii if ascii_only else self.of_letters
        rows = [words[at:at + 200] for at in range(0, len(words), 200)]
        texts = [" ".join(r).lower() if ascii_only else " ".join(r) for r in rows]
        for row, found in zip(rows, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            self.words.update(zip(row, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def _learn(self, units: list[str]) -> None:
        # Lower case may bring in marks that are no letters.
        letters = lambda s: s.isalpha() and (s.isascii() or unicodedata.normalize("NFC", s).lower().isalpha())
        stems = [s if letters(s := u.rstrip(",.")) else "" for u in units]
        plain = set(stems).difference(self.words, [""])
        self._learn_letters([s for s in plain if s.isascii()], True)
        self._learn_letters([s for s in plain if not s.isascii()], False)
        rest = [u[len(s):] for u, s in zip(units, stems)]
        others = list(set(rest).difference(self.words))
        for unit, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.words[unit] = np.array(found.ids, np.uint32).tobytes()
        self.words |= {u: self.words[s] + self.words[r] for u, s, r in zip(units, stems, rest) if s and r}

    def _ids_of(self, units: list[str]) -> list[bytes]:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        found = list(map(self.words.get, units))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([units[i] for i in new])
        for i in new:
            found[i] = self.words[units[i]]
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        blanks = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        ids, ends = ids_of_pieces(pc.split_pattern(blanks, " "), self._ids_of)
        return np.split(ids.view(np.uint32), ends[1:-1])


@functools.lru_cache(2)
def encoder(path: str) -> SpacedEncoder:
    return SpacedEncoder(path)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` of each row, append ``end_id``, and write the ids to ``path`` by ascending ``key``.

    A null text counts as empty.  Rows with a null key come first and are only
    found by :func:`read`; rows that share a key follow each other, by text.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, len(b), AT_ONCE)):
            found = encoder(tokenizer).encode(batch.column(1))
            for k, x in zip(batch.column(0).to_pylist(), found):
                keys.append(k)
                ids.append(np.append(x, np.uint32(end_id)))
                size += len(x) + 1
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([segment(part, number, keys, ids)], schema=arrow)
                    number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([segment(part, number, keys, ids)], schema=arrow)

    binary, long, small = pa.binary(), pa.int64(), pa.int32()
    kinds = {"binary": binary, "long": long, "int": small, "array<binary>": pa.list_(binary)}
    arrow = pa.schema([(n, kinds[t]) for n, t in (c.split(" ") for c in SCHEMA.split(", "))])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    rows.mapInArrow(segments, SCHEMA).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files at ``path``: key, start, n_ids, ids.

    ``start`` counts the ids of all documents before it.  Each key is looked
    up in its segment's index, as :func:`lookup` does.
    """
    segments = spark.read.schema(SCHEMA).parquet(path)
    # One row a segment: a few million rows even for a corpus of trillions of ids.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "number", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("start"))

    def all_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (r for batch in batches for r in batch.to_pylist()):
            file = Segment(record)
            firsts = file.find(file.keys)
            run = np.arange(len(file.keys)) - np.searchsorted(file.keys, file.keys)
            places = np.concatenate([np.arange(file.n_null), firsts + run]).astype(np.int64)
            keys = [None] * file.n_null + file.keys.tolist()
            for at in range(0, len(places), 1000):
                some = places[at:at + 1000]
                yield pa.RecordBatch.from_pydict({
                    "part": [record["part"]] * len(some), "number": [record["number"]] * len(some),
                    "key": pa.array(keys[at:at + 1000], pa.int64()), "offset": file.starts[some],
                    "n_ids": file.starts[some + 1] - file.starts[some],
                    "ids": pa.array([file.document(p).astype("<u4").tobytes() for p in some], pa.binary()),
                }, schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("key", pa.int64()),
                                     ("offset", pa.int64()), ("n_ids", pa.int64()), ("ids", pa.binary())]))

    found = segments.mapInArrow(all_documents, "part int, number int, key long, offset long, n_ids long, ids binary")
    starts = F.broadcast(starts)  # 16 bytes for some millions of ids
    return found.join(starts, ["part", "number"]).select("key", (F.col("start") + F.col("offset")).alias("start"), "n_ids", "ids")


def lookup(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids (array<int>) of the first document with each of a few ``keys``; none for unknown keys."""
    wanted = np.array(sorted(set(keys)), np.int64)
    if not len(wanted):
        return spark.createDataFrame([], "key long, ids array<int>")
    near = (F.col("first_key") <= int(wanted[-1])) & (F.col("last_key") >= int(wanted[0]))

    def few(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (r for batch in batches for r in batch.to_pylist()):
            some = wanted[(wanted >= record["first_key"]) & (wanted <= record["last_key"])]
            file = Segment(record)
            hits = [(k, file.document(p)) for k, p in zip(some.tolist(), file.find(some)) if p >= 0]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([k for k, _ in hits], pa.int64()),
                "ids": pa.array([x.astype(np.int32) for _, x in hits], pa.list_(pa.int32())),
            })

    return spark.read.schema(SCHEMA).parquet(path).where(near).mapInArrow(few, "key long, ids array<int>")
