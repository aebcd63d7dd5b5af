"""Byte-pair encoding and decoding of texts.

A text is split into words by the vocabulary's pattern, and words never share
a token.  The new words of a batch form a trie, which is walked depth first.  Each node keeps one state: the last token of the encoding of the
prefix it stands for.  That token is the only one that ends there and may
follow the encoding of what precedes it, so a node needs no more than the
states above it, and prefixes that many words share are encoded once.
"""

from __future__ import annotations

import functools
import gc
import json
import math
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.llm.common import ids_of_pieces, list_array

#: The split pattern of byte-level vocabularies; white space as Unicode has it.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space and what follows it up to the next white space.  No word of
#: SPLIT crosses from one such unit into the next.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
#: Put before each blank to split texts there.
MARK = "\0"
#: Texts that can't be split before each blank: a longer run of white space
#: holds one inside or ends the text with one, or the text has a mark.
BLANK_INSIDE = f"[{_SPACE}] (?:[{_SPACE}]|\\z)|{MARK}"
#: Units and words whose encodings a worker keeps; beyond it, it starts anew.
KEPT_UNITS = 500_000
#: Pairs of tokens that a worker remembers.
KEPT_PAIRS = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Ending(dict):
    """What the last bytes of a text may grow into: the longest ending that starts some token.

    Looking up a byte gives the ending after it; each is worked out once.
    ``tokens`` holds the length and id of each token that ends there, longest first.
    """

    __slots__ = ("text", "tokens", "known")

    def __init__(self, text: str, known: dict[str, Ending | None], tokens: dict[str, tuple[int, int]]):
        self.text, self.known = text, known
        ends = (text[i:] for i in range(len(text)))
        self.tokens = tuple(tokens[t] for t in ends if t in tokens)

    def __missing__(self, byte: str) -> Ending:
        text = self.text + byte
        while text not in self.known:
            text = text[1:]
        self[byte] = found = self.known[text]
        return found


class Followers(dict):
    """Whether one token can come right after another, by both ids in one number; each pair is worked out once."""

    def __init__(self, follows: Callable[[int, int], bool], n: int):
        self.follows, self.n = follows, n

    def __missing__(self, pair: int) -> bool:
        if len(self) > KEPT_PAIRS:
            self.clear()
        self[pair] = found = self.follows(*divmod(pair, self.n))
        return found


class ByteBpe:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(self.ids[raw(a)], self.ids[raw(b)]): n for n, (a, b) in enumerate(pairs)}
        # Each token's last parts and first parts while it is merged from single
        # bytes, each with the rank of the merge that takes it up.
        self.last_parts = {i: [(i, math.inf)] for i in self.ids.values()}
        self.first_parts = dict(self.last_parts)
        for (a, b), rank in self.ranks.items():
            token = self.ids[self.tokens[a] + self.tokens[b]]
            self.last_parts[token] = [*self.last_parts[b][:-1], (b, rank), (token, math.inf)]
            self.first_parts[token] = [*self.first_parts[a][:-1], (a, rank), (token, math.inf)]
        tokens = {t.decode("latin-1"): (len(t), i) for t, i in self.ids.items()}
        self.sizes = {i: len(t) for i, t in self.tokens.items()}
        starts: dict[str, Ending] = {}
        for text in {t[:n] for t in tokens for n in range(len(t) + 1)}:
            starts[text] = Ending(text, starts, tokens)
        self.nothing = starts[""]
        self.n = max(self.tokens) + 1
        self.follows = Followers(self._follows, self.n)
        self.units: dict[str, bytes] = {}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.find_words = regex.compile(SPLIT).findall
        self.find_units = re.compile(UNIT).findall
        self.odd = "|".join([BLANK_INSIDE, *map(re.escape, self.special)])
        self.units |= {s: array("i", [i]).tobytes() for s, i in self.special.items()}
        self.bytes_of = pa.array([self.tokens.get(i) for i in range(self.n)], pa.large_binary())

    def _follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` can come right after ``a``: no merge crosses their border."""
        left, right, i, j = self.last_parts[a], self.first_parts[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.ranks.get((x, y), math.inf)
            if rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The encodings of ``words``, by one walk through their trie.

        In sorted order the words are the trie's ends in the order of a
        depth-first walk: each word goes back to where it leaves the word
        before it, and ``last`` holds the states from the root down to there.
        """
        texts = sorted((w.encode().decode("latin-1"), w) for w in words)
        out, before, last, endings = {}, "", [-1], [self.nothing]
        follows, sizes, n_ids = self.follows, self.sizes, self.n
        for text, word in texts:
            shared, most = 0, min(len(before), len(text))
            while shared < most and before[shared] == text[shared]:
                shared += 1
            del last[shared + 1:], endings[shared + 1:]
            ending = endings[shared]
            for depth, byte in enumerate(text[shared:], shared + 1):
                ending = ending[byte]
                endings.append(ending)
                for n, token in ending.tokens:
                    if n == depth or follows[last[depth - n] * n_ids + token]:
                        last.append(token)
                        break
            found, at = [], len(text)
            while at:
                found.append(last[at])
                at -= sizes[last[at]]
            found.reverse()
            out[word] = array("i", found).tobytes()
            before = text
        return out

    def _split(self, text: str) -> list[str]:
        """Units of ``text``, with special tokens apart."""
        pieces = self.special_split(text)
        return [u for i, p in enumerate(pieces) for u in ([p] if i % 2 else self.find_units(p))]

    def _ids_of(self, units: list[str]) -> list[bytes]:
        if len(self.units) > KEPT_UNITS:
            self.units = {s: array("i", [i]).tobytes() for s, i in self.special.items()}
        out = list(map(self.units.get, units))
        places = [i for i, ids in enumerate(out) if ids is None]
        new = [units[i] for i in places]
        words = {u for u in new if u.isalpha() or u[:1] == " " and u[1:].isalpha()}  # these need no pattern
        split = {u: self.find_words(u) for u in set(new).difference(words)}
        self.units |= self.encode_words(words.union(*split.values()).difference(self.units))
        self.units |= {u: b"".join([self.units[w] for w in found]) for u, found in split.items()}
        for i, unit in zip(places, new):
            out[i] = self.units[unit]
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; none for a null."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, self.odd)
        marked = pc.replace_substring(texts.filter(pc.invert(odd)), " ", MARK + " ")
        split = pa.array(map(self._split, texts.filter(odd).to_pylist()), pa.list_(pa.string()))
        plain, others = (
            iter(np.split(ids, ends[1:-1]))
            for ids, ends in (ids_of_pieces(pieces, self._ids_of) for pieces in (pc.split_pattern(marked, MARK), split))
        )
        return [next(others if o else plain) for o in odd.to_pylist()]

    def decode(self, ids: np.ndarray) -> str:
        data = self.bytes_of.take(pa.array(ids)).buffers()[2]
        return data.to_pybytes().decode("utf-8", "replace") if data else ""


@functools.lru_cache(4)
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once in each worker."""
    found = ByteBpe(path)
    gc.freeze()  # its many small parts stay, so garbage collection need not visit them again
    return found


#: Texts encoded at a time, which bounds the words held at once.
AT_ONCE = 1000


def encode(text: Column, path: str) -> Column:
    """Token ids (array<int>) of ``text`` by the byte-level vocabulary file ``path``.

    The file's special tokens are recognised in texts.  A null or empty text
    gives an empty array.
    """

    @F.arrow_udf("array<int>")
    def run(column: pa.Array) -> pa.Array:
        return _ids(_encoded(column, path))

    return run(text)


def decode(ids: Column, path: str) -> Column:
    """The text that token ``ids`` stand for; a null array gives an empty text.

    Bytes that are no valid UTF-8 become replacement characters.
    """

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        bpe = vocabulary(path)
        return pa.array([bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in column], pa.string())

    return run(ids)


def round_trip(text: Column, path: str) -> Column:
    """A struct of ``ids`` as :func:`encode` has them and ``text`` as :func:`decode` makes it of these ids."""

    @F.arrow_udf("ids array<int>, text string")
    def run(column: pa.Array) -> pa.Array:
        bpe, found = vocabulary(path), _encoded(column, path)
        texts = pa.array([bpe.decode(x) for x in found], pa.string())
        return pa.StructArray.from_arrays([_ids(found), texts], ["ids", "text"])

    return run(text)


def _encoded(column: pa.Array, path: str) -> list[np.ndarray]:
    bpe, out = vocabulary(path), []
    for at in range(0, len(column), AT_ONCE):
        out += bpe.encode(column[at:at + AT_ONCE])
        pa.default_memory_pool().release_unused()  # or a worker keeps it, also while it waits for other work
    return out


def _ids(encoded: list[np.ndarray]) -> pa.Array:
    return list_array(np.concatenate([np.empty(0, np.int32), *encoded]), [len(x) for x in encoded])
