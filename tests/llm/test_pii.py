"""Personal data against plain Python patterns; contexts on made-up sentences."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from eventflow.llm import pii, queries
from eventflow.llm.common import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts_as(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(odd) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text: str | None) -> str:
    found = [
        (m.start(), n, m.end(), kind) for n, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "") if counts_as(kind, m[0])
    ]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_sure_spans_equal_plain_patterns(spark):
    rng = random.Random(8)
    pieces = ["a@b.c", "x.y%", "@", "..", ".", "-", " ", "+1 (555) 010-", "7", "42", "1.2.3.4", "256", "4111 1111 1111 1111", "é😀", "\n", "("]
    # Texts made up for the test.
    texts = ["".join(rng.choices(pieces, k=25)) for _ in range(3000)]
    texts += [None, "", "1 " * 40_000, "a" * 20_000, "a.b@" * 1000, "a@b" + ".c" * 30_000, "9" * 100_000, "+1" + " (" * 9000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "row long, text string, sure string")
    for r in pii.find(df.repartition(8)).select("document.*", pii.listed(F.col("sure")).alias("found")).collect():
        assert r["found"] == plain(texts[r["row"]]), texts[r["row"]][:200]
    assert pii.find(df.limit(0)).collect() == []


def test_a_text_may_hold_noncharacters(spark):
    texts = ["a@b.de\ufffe10.0.0.1\ufffe", "\ufffea\ufffe 10.0.0.1", "\ufffe"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.find(df, ["doc_id"]).select("document.doc_id", pii.listed(F.col("sure")).alias("spans")).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_contexts_bring_in_unseen_identifiers(spark):
    # Names, numbers and addresses made up for the test.
    texts = [f"please call me at +1 (555) 010-{i:04} today" for i in range(10, 40)]
    texts += [f"or write to box{i}@mail.example.org soon" for i in range(30)]
    texts += [f"the order no {5550000 + i} was sent" for i in range(30)]
    texts += ["so call me at 555 010 9999 now", "and write to jo (at) example (dot) org now", "an order no 5550199 again"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = pii.find(df).select("document.*", "added", pii.redacted(F.col("document.text"), F.concat("sure", "added")).alias("clean"))
    rows = {r["doc_id"]: r for r in out.collect()}
    assert [rows[i]["clean"] for i in (90, 91, 92)] == ["so call me at <phone> now", "and write to <email> now", texts[92]]
    assert all(not rows[i]["added"] for i in range(90)) and rows[0]["clean"] == "please call me at <phone> today"


def added_to(spark, texts: list[str]) -> set[int]:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r[0] for r in pii.find(df).where(F.size("added") > 0).select("document.doc_id").collect()}


def test_look_alikes_do_not_support_their_own_context(spark):
    # Numbers made up for the test: phone numbers and order numbers after the same words.
    texts = [f"see the number +1 (555) 010-{i:04}" for i in range(5)] + [f"see the number {5550000 + i}" for i in range(7)]
    assert added_to(spark, texts) == set()


def test_a_label_is_a_context_after_any_word_or_none(spark):
    # Names and numbers made up for the test.
    texts = [f"name{i} Tel: +1 (555) 010-{i:04}" for i in range(20)] + ["Tel: 555 010 9999", "someone Tel: 555 010 9998", "item 555 010 9997"]
    assert added_to(spark, texts) == {20, 21}


def test_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in documents(spark, small_dir).collect()}
    for r in queries.personal_data(spark, small_dir).collect():
        expected = plain(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in pii.KINDS] == [expected.count(k) for k in pii.KINDS]
        assert set(filter(None, expected.split(","))) <= set(r["spans"].split(","))
