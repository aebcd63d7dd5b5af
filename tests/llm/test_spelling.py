"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventflow.llm import spelling
from eventflow.llm.common import documents


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list) -> set:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, rows = {}, {}
    # A word with one letter taken out is shared by any two that are one letter apart.
    sharing = {}
    for w in counts:
        for key in {w} | {w[:i] + w[i + 1:] for i in range(len(w))}:
            sharing.setdefault(key, []).append(w)
    near = {w: set() for w in counts}
    for group in sharing.values():
        for a in group:
            near[a] |= {b for b in group if one_apart(a, b)}
    for w, n in counts.items():
        best = min(near[w], key=lambda b: (-counts[b], b), default=None)
        if best is not None and counts[best] >= 5 * n:
            forms[w] = best
        rows[w] = (n, len(near[w]))
    out = set()
    for w, (n, n_near) in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, n_near, counts.get(forms.get(w))))
    return out


def rows(df) -> set:
    found = [tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "...", "×÷" * 6 + " " + "Z" * 5000 + " ", "ÉTÉabcd étÉABCD"] * 5
    for _ in range(60):
        word = "".join(rng.choices("abcdeé÷", k=rng.randrange(5, 9)))
        for _ in range(4):  # a chain of variants, each rarer than the one before
            texts.append(f"{word} {word.upper()}_" * rng.choice([3, 20, 150]))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", word[at] + "b"]) + word[at + 1:]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    assert rows(spelling.variants(df)) == expected(texts)
    assert rows(spelling.variants(df.limit(0))) == set()
    with pytest.raises(ValueError):
        spelling.variants(df, ratio=1)


def test_signatures_are_not_broadcast(spark, capsys):
    words = spark.createDataFrame([("letters", 9), ("leters", 5)], "word string, n long")
    found = spelling.near_words(words)
    assert {tuple(r) for r in found.collect()} == {("letters", "leters", 5), ("leters", "letters", 9)}
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_documents(spark, small_dir):
    docs = documents(spark, small_dir)
    assert rows(spelling.variants(docs)) == expected([r["text"] for r in docs.select("text").collect()])
