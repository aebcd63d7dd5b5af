"""Finding personal data in texts.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  These are seeds: the words before them become context patterns, and
looser look-alikes (an address written with "(at)", a number without a plus)
are held against those.  A context counts as much as the share of known
identifiers of one kind among all that follows it.  Look-alikes that a sure
context precedes are added to the seeds.  Scores go back and forth between the
two, so an instance found in one context makes its other contexts stronger;
one that only unsure contexts precede supports none of them.

All steps are Spark SQL expressions, and texts are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import saved

KINDS = ("email", "ip", "card", "phone")

#: Marks matches in a text: a Unicode noncharacter.  A text's own ones are replaced first.
MARK = "\ufffe"

# Repeats never give back what they took, so that Java matches long ones in a
# loop.  A run that a match must start at the beginning of is only tried there,
# or where the match before ended, so a long run costs no more than one look.
_LOCAL, _HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[{_HOST}]++(?:\.[{_HOST}]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Look-alikes that need a context to count.
LOOSE_EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++ ?[(\[]at[)\]] ?[{_HOST}]++(?: ?(?:\.|[(\[]dot[)\]]) ?[{_HOST}]++){{1,5}}"
LOOSE_NUMBER = r"(?<![\w+.@-])[(0-9][0-9(). -]{5,22}[0-9](?![\w@-])"

LEAST_SEEDS = 5
SURE = 0.8
ROUNDS = 3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    each = F.transform(F.split(F.reverse(number), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(F.filter(each, lambda d: d.isNotNull()), doubled), F.lit(0), lambda a, d: a + d) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern of ``kind`` counts."""
    n = F.length(digits(value))
    byte = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{byte}(\.{byte}){{3}}$"),
        "card": n.between(14, 19) & luhn(digits(value)),
        "phone": n.between(10, 15),
    }[kind]


def matches(text: Column, pattern: str) -> Column:
    """All matches, as an array of start, end, value and the text before; in code points."""
    pieces = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK, -1)
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array().cast(kind).alias("out"))

    def add(a: Column, piece: Column) -> Column:
        end = a["at"] + F.length(piece)
        found = F.struct(a["at"].alias("start"), end.alias("end"), piece.alias("value"), a["before"].alias("before"))
        return F.struct(
            end.alias("at"), (~a["inside"]).alias("inside"), F.right(piece, F.lit(64)).alias("before"),
            F.when(a["inside"], F.concat(a["out"], F.array(found))).otherwise(a["out"]).alias("out"),
        )

    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, add, lambda a: a["out"])).otherwise(F.array().cast(kind))


def span(kind: Column | str, m: Column, seed: bool) -> Column:
    """A match with its kind's number and its contexts, the last two words before it and the last one."""
    number = F.lit(KINDS.index(kind)) if isinstance(kind, str) else kind
    words = lambda pattern: F.regexp_replace(F.regexp_extract(F.lower(m["before"]), rf"({pattern})\s*$", 1), r"\s+", " ")
    return F.struct(
        m["start"].alias("start"), number.alias("kind"), m["end"].alias("end"), F.lit(seed).alias("seed"),
        F.array(words(r"\S{1,30}\s+\S{1,30}"), words(r"\S{1,30}")).alias("contexts"), F.lower(F.regexp_replace(m["value"], "[ -]", "")).alias("value"),
    )


def look_for(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each row's ``keep`` columns (a struct), its sure spans and its look-alikes."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit(MARK), F.lit("\ufffd")).alias("text"))
    text = F.col("text")
    signs = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # no match without them

    def sure_spans(kind: str) -> Column:
        found = F.filter(matches(text, STRICT[kind]), lambda m: valid(kind, m["value"]))
        none = F.transform(F.filter(matches(F.lit(""), "x"), lambda m: F.lit(False)), lambda m: span(kind, m, True))
        return F.when(F.contains(text, F.lit(signs[kind])), F.transform(found, lambda m: span(kind, m, True))).otherwise(none)

    sure = F.concat(*map(sure_spans, KINDS))
    number_kind = lambda m: F.when(F.length(digits(m["value"])) > 12, KINDS.index("card")).otherwise(KINDS.index("phone"))
    loose = F.concat(
        F.transform(matches(text, LOOSE_EMAIL), lambda m: span("email", m, False)),
        F.transform(F.filter(matches(text, LOOSE_NUMBER), lambda m: F.length(digits(m["value"])) >= 7), lambda m: span(number_kind(m), m, False)),
    )
    out = rows.select("document", F.array_sort(sure).alias("sure"), loose.alias("loose"))
    apart = F.filter("loose", lambda m: ~F.exists("sure", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return out.select("document", "sure", apart.alias("loose"), F.monotonically_increasing_id().alias("row"))


def score_contexts(instances: DataFrame) -> DataFrame:
    """The contexts (``context``, ``kind``) that known identifiers of one kind follow.

    ``instances`` has ``context``, ``kind``, ``value`` and ``seed``, a row for
    each context of an instance.  A look-alike counts ``SURE`` once a context
    is sure of it, and nothing before, so no context rests on its own guess.
    """
    uses = instances.where("context <> ''").groupBy("context", "kind", "value").agg(F.max("seed").alias("seed"))
    scored = uses.withColumn("score", F.col("seed").cast("double"))
    for i in range(ROUNDS):
        by_kind = scored.groupBy("context", "kind").agg(F.sum("score").alias("known"), F.count("*").alias("all"))
        totals = by_kind.groupBy("context").agg(F.sum("all").alias("total"))
        contexts = (
            by_kind.where(F.col("known") >= LEAST_SEEDS).join(totals, "context")
            .where(F.col("known") >= SURE * F.col("total")).select("context", "kind")
        )
        if i < ROUNDS - 1:
            found = uses.where("not seed").join(contexts, ["context", "kind"], "left_semi").select("kind", "value", F.lit(SURE).alias("found")).distinct()
            score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
            scored = uses.join(found, ["kind", "value"], "left").select("context", "kind", "value", "seed", score.alias("score"))
    return contexts


def find(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Personal data in ``text`` of each row; a null text counts as empty.

    Returns ``document`` (a struct of the ``keep`` columns, all by default),
    ``sure`` (spans of the strict patterns) and ``added`` (those that contexts
    brought in): arrays of ``start``, ``kind`` (its place in ``KINDS``) and
    ``end``, in code points, end exclusive.
    """
    found = saved(look_for(docs, keep or docs.columns), "personal-data")
    instances = found.select("row", F.explode(F.concat("sure", "loose")).alias("span")).select("row", "span.*").withColumn("context", F.explode("contexts"))
    contexts = score_contexts(instances)
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    added = (
        instances.where("not seed and context <> ''").join(contexts, ["context", "kind"], "left_semi")
        .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
    )
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return found.join(added, "row", "left").select(
        "document", F.transform("sure", place).alias("sure"), F.coalesce("added", none).alias("added"),
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    name = lambda s: F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit(">"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(a: Column, s: Column) -> Column:
        between = F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        out = F.when(s["start"] >= a["at"], F.concat(a["out"], between, name(s))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(F.array_sort(spans), start, add, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
