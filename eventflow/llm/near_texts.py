"""Documents that are nearly the same, by the words they share.

A document is the set of its runs of five words, and two documents link when
the Jaccard similarity of their sets is 0.75 or more.  The result is exact.

1. Similar sets must share some of the first third of their members, in any
   order that all sets keep to.  With frequent runs last, few other documents
   share as many.  Those that do form clusters with whom they share them.
2. Clusters are compared with signature trees.  A node holds the size range of
   its documents and the union of their members as a bitmap.  Both trees are
   walked at once, and a pair of nodes is dropped when no two of its documents
   can share enough.  What is left is compared exactly, unless it is already
   known to be connected.
3. A large cluster is cut into blocks by its documents' smallest members, which
   similar sets mostly share.  Each block first meets itself and the cluster's
   first documents.  That connects most of a group of copies.  Documents then
   visit only those parts of the cluster, not yet connected to theirs, with
   which they share one of their rarer first members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import list_array, saved
from eventflow.llm.components import components

RUN = 5
#: Frequent runs that are known as such, at most.  They only set the order.
FREQUENT = 200_000
#: Members of a cluster's sets that are compared in one task, about.
BLOCK = 1_000_000
#: First documents of a large cluster that all its blocks meet.
PIVOTS = 50

_random = np.random.default_rng(2024)
_OF_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_OF_BYTE[32] = 0  # a word is followed by a blank, or by nothing
_OF_PLACE = _random.integers(0, 2**64, 4096, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(text: str | None) -> np.ndarray:
    """Distinct hashes, in order, of the runs of five words; of all words if they are fewer."""
    words = b" ".join((text or "").encode().lower().split())  # bytes know ASCII white space and letters only
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    of_place = _OF_PLACE[place & 4095]
    if place.max() > 4095:
        of_place *= mixed((place >> 12).astype(np.uint64)) | np.uint64(1)  # no change for the first places
    word = mixed(np.add.reduceat(_OF_BYTE[data] * of_place, starts))
    n = max(len(word) - RUN + 1, 1)
    out = np.full(n, min(len(word), RUN), np.uint64)
    for k in range(min(RUN, len(word))):
        out += word[k:k + n] * _OF_PLACE[k]
    out = np.sort(mixed(out))
    return out[np.append(True, out[1:] != out[:-1])]  # faster than np.unique


def similar(shared, a, b):
    """Whether sets of ``a`` and ``b`` members that share ``shared`` are similar enough."""
    return 100 * shared >= 75 * (a + b - shared)


def spare(n):
    """How many first members a set of ``n`` gives beyond the first that must be shared."""
    return n // 10


def first_members(members: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The first members of a set.

    If a similar set has ``m`` members, the two share ``spare(m)`` or
    ``spare(n)`` of their first members, the smaller of them, and at least one.
    """
    n = len(members)
    last = frequent[np.searchsorted(frequent[:-1], members)] == members if len(frequent) else np.zeros(n, bool)
    return np.concatenate([members[~last], members[last]])[:n - (3 * n + 3) // 4 + max(spare(n), 1)]


def frequent_runs(docs: DataFrame) -> np.ndarray:
    """Runs that many documents hold: those that recur within a batch of documents, the most frequent first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty(0, np.uint64), *(runs(t.as_py()) for t in batch["text"])])
            found.sort()
            run, n = np.unique(found[2:][found[2:] == found[:-2]], return_counts=True)  # few are there three times
            yield pa.RecordBatch.from_pydict({"run": run.view(np.int64), "n": n + 2})

    counts = docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.col("n").desc(), "run").limit(FREQUENT).select("run").toArrow()["run"]
    return np.sort(np.asarray(most, np.int64).view(np.uint64))


def describe(text: Column) -> Column:
    """A struct of the set's size ``n`` and its digest."""

    @F.arrow_udf("n int, digest binary")
    def run(column: pa.Array) -> pa.Array:
        sizes, digests = [], []
        for t in column:
            members = runs(t.as_py())
            sizes.append(len(members))
            digests.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())], ["n", "digest"])

    return run(text)


def firsts(text: Column, frequent: np.ndarray) -> Column:
    """The first members of the set of ``text``."""

    @F.arrow_udf("array<long>")
    def run(column: pa.Array) -> pa.Array:
        found = [first_members(runs(t.as_py()), frequent).view(np.int64) for t in column]
        return list_array(np.concatenate([np.empty(0, np.int64), *found]), [len(x) for x in found])

    return run(text)


def sets(text: Column) -> Column:
    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([runs(t.as_py()).tobytes() for t in column], pa.binary())

    return run(text)


class SignatureTree:
    """Sets in an order that keeps similar ones together, under nodes with size ranges and bitmaps."""

    FANOUT = 8
    BITS = 4096

    def __init__(self, members: list[np.ndarray], order: np.ndarray):
        self.order = order
        self.sizes = np.array([len(members[i]) for i in order])
        bits = np.zeros((len(order), self.BITS // 64), np.uint64)
        for row, i in enumerate(order):
            bit = members[i] % np.uint64(self.BITS)
            np.bitwise_or.at(bits[row], (bit // np.uint64(64)).astype(np.int64), np.uint64(1) << bit % np.uint64(64))
        # Members beyond a set's bits share a bit with others, so they may always be shared.
        spare = self.sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, self.sizes, self.sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), self.FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
            ))


def tree_pairs(a: SignatureTree, b: SignatureTree, root_of: np.ndarray, itself: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs that may be similar, as a set of ``a`` and some of ``b``; skips those known to be connected."""
    top_a, top_b = len(a.levels) - 1, len(b.levels) - 1
    todo = [(top_a, top_b, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        la, lb, x, y = todo.pop()
        (bits_a, low_a, high_a, spare_a), (bits_b, low_b, high_b, spare_b) = a.levels[la], b.levels[lb]
        most = np.minimum(high_a[x], high_b[y])
        common = np.bitwise_count(bits_a[x] & bits_b[y]).sum(axis=1) + np.minimum(spare_a[x], spare_b[y])
        most = np.minimum(most, common)
        keep = similar(most, np.maximum(low_a[x], most), np.maximum(low_b[y], most))
        x, y = x[keep], y[keep]
        if la == lb == 0:
            i, j = a.order[x], b.order[y]
            open_ = root_of[i] != root_of[j]
            i, j = i[open_], j[open_]
            for start, end in zip(*(np.flatnonzero(np.diff(i, prepend=-1, append=-1))[s] for s in (slice(None, -1), slice(1, None)))):
                yield int(i[start]), j[start:end]
            continue
        # The higher of the two nodes gives way to those below it.
        down_a = la >= lb
        levels, node = (a.levels[la - 1], x) if down_a else (b.levels[lb - 1], y)
        below = (node[:, None] * a.FANOUT + np.arange(a.FANOUT)).ravel()
        other = np.repeat(y if down_a else x, a.FANOUT)
        there = below < len(levels[0])
        below, other = below[there], other[there]
        x, y, la, lb = (below, other, la - 1, lb) if down_a else (other, below, la, lb - 1)
        if itself and la == lb:
            x, y = x[x <= y], y[x <= y]
        order = np.lexsort((y, x))
        for at in range(0, len(x), 20_000):
            some = order[at:at + 20_000]
            todo.append((la, lb, x[some], y[some]))


def connect(members: list[np.ndarray], cluster: np.ndarray, root_of: np.ndarray, own: np.ndarray | None = None) -> None:
    """Give similar sets the same number in ``root_of``.

    All sets meet each other; with ``own``, those where it is false meet those
    where it is true.
    """
    codes = np.unique(np.concatenate([np.empty(0, np.uint64), *members]), return_inverse=True)[1]
    ends = np.cumsum([len(m) for m in members])
    coded = np.split(codes, ends[:-1])
    sizes, mark = np.diff(ends, prepend=0), np.zeros(len(codes) + 1, bool)
    first = np.array([m[0] if len(m) else 0 for m in members], np.uint64)
    order = np.lexsort((sizes, first, cluster))
    order = order[sizes[order] > 0]
    if own is None:
        trees = [SignatureTree(members, order)] * 2
    else:
        trees = [SignatureTree(members, order[~own[order]]), SignatureTree(members, order[own[order]])]
    if not len(trees[0].order) or not len(trees[1].order):
        return
    for i, others in tree_pairs(*trees, root_of, own is None):
        others = others[root_of[others] != root_of[i]]
        if not len(others):
            continue
        mark[coded[i]] = True
        shared = np.add.reduceat(mark[np.concatenate([coded[j] for j in others])], np.cumsum([0, *sizes[others[:-1]]]), dtype=np.int64)
        mark[coded[i]] = False
        for root in np.unique(root_of[others[similar(shared, sizes[i], sizes[others])]]):
            root_of[root_of == root] = root_of[i]


LINKS = "a long, b long"


def compare(group: pa.Table, apart: bool = False) -> pa.Table:
    """Connect the documents of a group; links run from each to one that stands for its part.

    ``part`` is where a document is known to belong.  With ``apart``, visitors
    only meet those at home.
    """
    rows, known = np.asarray(group["row"]), np.asarray(group["part"])
    members = [np.frombuffer(m, np.uint64) for m in group["members"].to_pylist()]
    root_of = np.unique(known, return_inverse=True)[1]
    before, visits = root_of.copy(), np.asarray(group["visits"].combine_chunks().cast(pa.int8())).astype(bool)
    connect(members, np.asarray(group["cluster"]), root_of, ~visits if apart else None)
    stand_in = rows[np.unique(root_of, return_index=True)[1]][np.unique(root_of, return_inverse=True)[1]]
    changed = np.isin(root_of, np.unique(root_of[root_of != before]))
    return pa.table({"a": rows[changed], "b": stand_in[changed]})


def least_shared(n: Column) -> Column:
    """First members that a set of ``n`` shares with any similar one, at least."""
    return F.greatest(F.floor(F.ceil(n * 0.75) / 10), F.lit(1))


def visit(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links between the parts of large clusters.

    ``docs`` has each document's ``row``, ``n``, ``cluster``, ``members`` and
    the ``part`` it is known to belong to; ``firsts`` the first members
    (``row``, ``members``), the most frequent first.  Of two parts, the
    documents of the smaller visit the larger, if they share a first member
    that is not among their most frequent and their sizes fit.
    """
    parts = docs.groupBy("part").agg(
        F.struct(F.count("*"), "part").alias("rank"), F.min("n").alias("low"), F.max("n").alias("high"),
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.sum("n").alias("volume"),
    )
    n_groups = 1 + (parts.agg(F.sum("volume")).first()[0] or 0) // BLOCK
    held = docs.select("row", "n", "part").join(parts.select("part", "rank"), "part").join(firsts.withColumnRenamed("members", "firsts"), "row")
    # Of the first members that similar sets share, each set leaves out all but one at most, so both keep the rarest.
    rarer = F.slice("firsts", least_shared(F.col("n")).cast("int"), F.size("firsts"))
    held = held.select("row", "n", "rank", F.explode(rarer).alias("member"))
    # Members with the same holders lead to the same visits, so these count once; those held by one part lead to none.
    alike = Window.partitionBy("member")
    held = held.select(
        "row", "n", "rank", F.xxhash64(F.count("*").over(alike), F.sum(F.shiftright("row", 24)).over(alike)).alias("holders"),
        (F.min("rank").over(alike) < F.max("rank").over(alike)).alias("apart"),
    )
    held = held.where("apart").select("row", "n", "rank", "holders").distinct()
    other = held.select(F.col("rank").alias("other"), "holders").distinct()
    met = held.join(other, "holders").where("rank < other").select("row", "n", F.col("other.part").alias("part")).distinct()
    met = met.join(parts, "part").where("4 * n >= 3 * low and 3 * n <= 4 * high")
    # A large part has groups of its own, small ones share them.
    owner = F.when(F.col("blocks") > 1, F.col("part"))
    small = F.pmod(F.xxhash64("part"), F.lit(n_groups)).cast("int")
    every = F.when(F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(small))
    guests = saved(met.select(owner.alias("owner"), F.explode(every).alias("home"), "row", "n").distinct(), "text-visits")
    group = ["owner", "home"]
    # The guests of a group are dealt over as many copies of it as keep each small.
    copies = guests.groupBy(*group).agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("copies"))
    same = lambda a, b: a["owner"].eqNullSafe(b["owner"]) & (a["home"] == b["home"])
    guests = guests.join(copies, same(guests, copies)).select(guests["*"], "copies")
    guests = guests.withColumn("copy", F.pmod(F.xxhash64("row"), "copies").cast("int")).drop("n", "copies").join(docs, "row")
    own = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("row"), "blocks").cast("int")).otherwise(small)
    hosts = docs.join(parts.select("part", "blocks"), "part").select(docs["*"], owner.alias("owner"), own.alias("home"))
    hosts = hosts.join(copies, same(hosts, copies)).select(hosts["*"], F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    columns = [*group, "copy", "row", "cluster", "part", "members"]
    both = hosts.select(*columns, F.lit(False).alias("visits")).union(guests.select(*columns, F.lit(True)))
    return both.groupBy(*group, "copy").applyInArrow(lambda group: compare(group, apart=True), LINKS)


def near_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of nearly equal documents: for each row ``id``, ``n``, ``component``, ``row`` and ``part``.

    ``n`` is the size of the row's set, and ``component`` the smallest key that
    links lead to, its own included.  ``row`` is a hash of key and text, and
    ``part`` is common to a group.  A text without words, or a null, has an
    empty set and links with nothing.  Rows that share a key link like others;
    rows without one count, but their key is never the smallest.
    """
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    described = docs.select("id", "row", describe(F.col("text")).alias("d")).select("id", "row", "d.*")
    described = saved(described, "text-sets")
    full = described.where("n > 0")
    # Only rows that share enough first members with others can have a similar one.
    shared = docs.select("row", F.explode(firsts(F.col("text"), frequent_runs(docs))).alias("member"))
    shared = shared.withColumn("holders", F.count("*").over(Window.partitionBy("member"))).where("holders > 1")
    by_holders = F.sort_array(F.collect_list(F.struct("holders", "member")), asc=False)
    shared = shared.groupBy("row").agg(by_holders["member"].alias("members")).join(full.select("row", "n"), "row")
    shared = saved(shared.where(F.size("members") >= least_shared(F.col("n"))).select("row", "members"), "text-shared")
    ties = shared.select("row", F.explode("members").alias("member"))
    # Those that share a first member with a smaller row are tied to it.
    tied = ties.withColumn("least", F.min("row").over(Window.partitionBy("member"))).where("row <> least")
    same = full.groupBy("digest").agg(F.min("row").alias("stand_in"), F.first("n").alias("n"))
    tied = saved(tied.select("row", "least").distinct(), "text-ties")
    clusters = components(tied).select(F.col("id").alias("row"), F.col("component").alias("cluster"))
    clusters = saved(clusters.union(clusters.select("cluster", "cluster")).distinct(), "text-clusters")
    # One document stands for all that have the same set.
    first = clusters.join(same.select(F.col("stand_in").alias("row"), "n"), "row")
    size = first.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("n").alias("volume")).where("size > 1")
    placed = first.join(size, "cluster").withColumn("blocks", F.ceil(F.col("volume") / BLOCK).cast("int"))
    texts = docs.select("row", "text").join(placed, "row").dropDuplicates(["row"])
    texts = saved(texts.select("row", "n", "cluster", "blocks", sets(F.col("text")).alias("members")), "text-members")
    # Small clusters share groups; a large one has a group for each block.
    n_groups = 1 + (texts.agg(F.sum(F.octet_length("members"))).first()[0] or 0) // (8 * BLOCK // 4)
    # Similar sets mostly have the same smallest member, so it sets the block.  A very common one has several.
    texts = texts.withColumn("smallest", F.substring("members", 1, 8))
    common = texts.where("blocks > 1").groupBy("cluster", "smallest").agg(F.ceil(F.sum("n") / BLOCK).alias("pieces")).where("pieces > 1")
    texts = texts.join(F.broadcast(common), ["cluster", "smallest"], "left")  # one row for a block's worth of members, at most
    piece = F.pmod(F.xxhash64("row"), F.coalesce("pieces", F.lit(1)))
    home = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("smallest", piece), "blocks")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(n_groups)))
    owner = F.when(F.col("blocks") > 1, F.col("cluster"))
    texts = texts.withColumn("home", home.cast("int")).withColumn("owner", owner)
    columns = ["owner", "home", "row", "cluster", "part", "members", "visits"]
    at_home = texts.withColumn("part", F.col("row")).withColumn("visits", F.lit(False))
    large = at_home.where("blocks > 1")
    pivot = large.select("cluster", "row").withColumn("place", F.row_number().over(Window.partitionBy("cluster").orderBy("row"))).where(F.col("place") <= PIVOTS)
    elsewhere = lambda rows: rows.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("to <> home").withColumn("home", F.col("to"))
    pivots = elsewhere(large.join(pivot.select("row"), "row", "left_semi")).withColumn("visits", F.lit(True))
    met = at_home.select(columns).union(pivots.select(columns))
    links = saved(met.groupBy("owner", "home").applyInArrow(lambda group: compare(group), LINKS), "text-links")  # one argument: no keys
    if not large.isEmpty():
        part = components(links).select(F.col("id").alias("row"), F.col("component").alias("reached"))
        large = large.select("row", "n", "cluster", "members").join(part, "row", "left").withColumn("part", F.coalesce("reached", "row")).drop("reached")
        links = links.union(saved(visit(large, shared), "text-links"))
    stands = full.join(same.drop("n"), "digest").select(F.col("row").alias("a"), F.col("stand_in").alias("b"))
    reach = components(links.union(stands.where("a <> b"))).withColumnRenamed("id", "row")
    rows = described.select("id", "row", "n").join(reach, "row", "left").withColumn("part", F.coalesce("component", "row"))
    smallest = rows.groupBy("part").agg(F.min("id").alias("component"))
    return rows.select("id", "n", "row", "part").join(smallest, "part").select("id", "n", "component", "row", "part")


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, more) with one row of each group: that with the smallest ``doc_id``.

    Rows equal in both columns are one document.  Texts without words all stay.
    """
    found = near_texts(docs)
    chosen = found.groupBy("part").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("chosen"))
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"))
    kept = rows.join(chosen, F.col("row") == F.col("chosen"), "left_semi").dropDuplicates(["row"])
    return kept.select([F.col(f"document.`{c}`") for c in docs.columns])
