"""Content-defined chunks against a plain rolling hash and plain sets of chunks."""

from __future__ import annotations

import random

import numpy as np

from eventflow.llm import chunks, queries


def plain_gear(data: bytes) -> list[int]:
    h, out = 0, []
    for b in data:
        h = ((h << 1) + int(chunks._GEAR[b])) % 2**32
        out.append(h)
    return out


def sentence(rng, n):
    return " ".join("".join(rng.choices("etaoinshé", k=rng.randrange(1, 9))) for _ in range(n))


def test_gear_and_bounds():
    rng = random.Random(2)
    for text in [sentence(rng, 300), "é" * 3000, "", "x", "🙂" * 500]:
        data = text.encode()
        assert chunks.gear(np.frombuffer(data, np.uint8)).tolist() == plain_gear(data)
        ends = chunks.chunk_ends(data)
        pieces = [data[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(pieces) == data and all(p.decode() for p in pieces)
        assert all(len(p) <= chunks.MOST for p in pieces) and all(len(p) >= chunks.LEAST for p in pieces[:-1])


def test_no_short_ending_stands_alone():
    rng = random.Random(6)
    texts = [sentence(rng, rng.randrange(5, 200)) + "." for _ in range(500)] + ["x" * n for n in range(1, 1100)] + ["🙂" * n for n in range(1, 300)]
    for data in map(str.encode, texts):
        ends = chunks.chunk_ends(data)
        pieces = [data[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(pieces) == data and all(p.decode() for p in pieces)
        assert all(min(chunks.LEAST, len(data)) <= len(p) <= chunks.MOST for p in pieces)


def test_repeats_go_and_the_first_stays(spark):
    rng = random.Random(4)
    passage = sentence(rng, 90)
    texts = {i: f"{sentence(rng, rng.randrange(60))} {passage if i % 3 == 0 else ''} {sentence(rng, 30)}" for i in range(60)}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(70, None, ""), (71, "", ""), (72, texts[5], ""), (72, texts[5], ""), (None, texts[6], "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = chunks.drop_repeats(df.repartition(5)).select("document.*", "kept", "n_spans").collect()
    assert len(found) == len(rows)
    pieces = lambda t: [t.encode()[a:b] for a, b in zip([0, *chunks.chunk_ends(t.encode())], chunks.chunk_ends(t.encode()))]
    first: dict = {}
    for i, t, _ in rows:
        for p in pieces(t or ""):
            first[p] = min(first.get(p, 10**9), 10**9 if i is None else i)
    for r in found:
        i = 10**9 if r["doc_id"] is None else r["doc_id"]
        assert r["kept"].encode() == b"".join(p for p in pieces(r["text"] or "") if first[p] >= i)
        if r["doc_id"] in texts and r["doc_id"] % 3 == 0 and r["doc_id"]:
            assert len(r["text"]) - len(r["kept"]) > len(passage) // 2 and r["n_spans"] >= 1
    assert chunks.drop_repeats(df.limit(0)).collect() == []


def test_documents(spark, tiny_dir):
    assert queries.repeated_chunks(spark, tiny_dir).where("n_removed > 0").count() > 0
