"""Links documents whose sets of word shingles are alike, with an R-tree over count vectors.

Shingles are hashed into ``GROUPS`` groups, and a document is the point of its
counts per group. Two sets have no more shingles in common than the sum of the
smaller counts over all groups, so points, and whole pages of points by their
largest counts, are passed over when that sum is too small. What is left is
compared by finer counts and then shingle by shingle.

In so many dimensions every page lies near every other, so one tree over all
points would compare nearly all of them. Each tree therefore holds only sets
that can meet: in one order of all shingles, two sets that are alike enough share
one of their first few. Frequent shingles come last in that order. A set meets the
smallest one of each of its trees first; what that links needs no further search,
so thousands of near copies cost as many comparisons, not their square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.llm.simhash import FOLD
from commentlens.operators.graph import connected_components
from commentlens.session import few_files, stored

SHINGLE, PERCENT, GROUPS = 4, 85, 64
#: Documents from which frequent shingles are learnt, and in how many of them a shingle is frequent.
#: That only orders shingles: results don't depend on it.
SAMPLE, FREQUENT = 5_000, 5
#: Points on a page of the tree.
PAGE = 128
#: Hashes that a group holds on average, at most: of points in a tree, and where two points are compared alone.
LOAD, PAIR_LOAD = 8, 2
#: Bytes of text hashed at once; a longer text is one piece.
BLOCK_BYTES = 2_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


#: A random number per byte; white space has none.
BYTES = np.random.default_rng(23).integers(1, 1 << 64, 256, np.uint64)
BYTES[32] = 0


def shingle_sets(texts: list[bytes | None], shingle: int = SHINGLE) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of ``shingle`` words.

    A-Z is lower-cased and ASCII white space separates words. Fewer words are one run.
    """
    data = np.frombuffer(b" ".join([*((t or b"").translate(FOLD) for t in texts), b""]), np.uint8)
    inside = data != 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.full(int(lengths.max()), MULTIPLIER)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = BYTES[data[starts[0]:]] * powers[np.arange(starts[0], len(data)) - np.repeat(starts, lengths)]
    words = _mix(np.add.reduceat(values, starts - starts[0]))
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    # Each text's words are followed by zeros, so that short texts have a run as well.
    first = np.cumsum(counts + shingle) - counts - shingle
    padded = np.zeros(int((counts + shingle).sum()) + shingle, np.uint64)
    padded[np.arange(len(words)) + np.repeat(np.arange(len(texts)) * shingle, counts)] = words
    runs = np.zeros(len(padded) - shingle, np.uint64)
    for k in range(shingle):
        runs = _mix(runs * MULTIPLIER + padded[k:len(runs) + k])
    return [np.unique(runs[a:a + max(n - shingle + 1, min(n, 1))]) for a, n in zip(first.tolist(), counts.tolist())]


def _pieces(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for k, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= BLOCK_BYTES or k == len(texts):
            yield first, k
            first, size = k, 0


def _each_set(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in _pieces(texts):
            yield batch.slice(a, b - a), shingle_sets(texts[a:b], shingle)


def set_id(hashes: np.ndarray) -> int | None:
    """A number that equal sets share; none for an empty set."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(hashes) else None


def frequent_shingles(texts: DataFrame, shingle: int, sample: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles in at least ``frequent`` of about ``sample`` texts, and in how many."""
    share = min(1.0, sample / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= (1 << 30) * share)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _each_set(batches, shingle):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["hash"])

    rows = (chosen.select("text").mapInArrow(explode, "hash long").groupBy("hash").count()
            .where(F.col("count") >= frequent).collect())
    found = np.array([r["hash"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], np.array([r["count"] for r in rows], np.int64)[order]


def group_counts(hashes: np.ndarray, load: int = LOAD) -> np.ndarray:
    """How many hashes fall into each group: at least ``GROUPS``, and twice as many while they hold over ``load`` on average.

    Groups are told apart by leading bits, so neighbouring ones add up to those of a smaller set.
    """
    bits = max(int(GROUPS - 1).bit_length(), (2 * len(hashes) // load).bit_length() - 1)
    while True:
        counts = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        if counts.max() < 256:
            return counts.astype(np.uint8)
        bits += 1


def _of_counts(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.uint8).reshape(GROUPS, -1).sum(axis=1, dtype=np.int32)


def _least(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any set it links to."""
    return -(-percent * size // 100)


#: What a page holds of each point.
POINT = ["node", "size", "part", "counts"]


def _pages(batches: Iterator[pa.RecordBatch], page: int) -> Iterator[pa.RecordBatch]:
    """Cuts sorted points into pages of one tree each."""
    part, number = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        tree = batch.column("tree").to_numpy()
        cuts = np.flatnonzero(np.diff(tree)) + 1
        edges = sorted({0, len(tree), *cuts.tolist()} | {k for a, b in zip([0, *cuts], [*cuts, len(tree)]) for k in range(a, b, page)})
        names = ["tree", "page", "low", "high", "part", "most", "points"]
        rows = {n: [] for n in names}
        points = pa.StructArray.from_arrays([batch.column(c) for c in POINT], names=POINT)
        sizes, parts = batch.column("size").to_numpy(), batch.column("part").to_numpy()
        most = np.array([_of_counts(v) for v in batch.column("counts").to_pylist()])
        for a, b in zip(edges, edges[1:]):
            own = parts[a] if (parts[a:b] == parts[a]).all() else None
            for name, value in zip(names, (tree[a], part + number, sizes[a:b].min(), sizes[a:b].max(), own, most[a:b].max(axis=0))):
                rows[name].append(value)
            number += 1
        if len(tree):
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), points)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(pa.array(rows[n], t) for n, t in zip(names, kinds)), lists], names=names)


def _meet(points: DataFrame, page: int, percent: int, rows: int) -> DataFrame:
    """Every two pages ``a`` and ``b`` of a tree that may hold a link, and each page with itself (``b`` is null).

    ``points``: ``tree``, ``node``, ``size``, ``part`` (points of one part need no comparison) and ``counts``.
    ``rows`` is about how many points there are.
    """
    order = ["tree", "size", "node"]
    pages = stored(few_files(points.select("tree", *POINT).repartitionByRange(*order), rows)
                   .sortWithinPartitions(*order).mapInArrow(
        partial(_pages, page=page), "tree long, page long, low long, high long, part long, most array<int>, "
                                    "points array<struct<node:long,size:long,part:long,counts:binary>>"), "similar")
    # A page is compared with itself where it lies; only trees of several pages are shuffled.
    alone = pages.where("part is null").select(F.col("points").alias("a"), F.lit(None).cast(pages.schema["points"].dataType).alias("b"), "tree")
    several = pages.join(stored(few_files(pages.groupBy("tree").count().where("count > 1").select("tree"), rows), "similar"), "tree")
    a, b = several.alias("a"), several.alias("b")
    shared = F.aggregate(F.zip_with("a.most", "b.most", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
    near = ((F.col("a.tree") == F.col("b.tree")) & (F.col("a.page") < F.col("b.page"))
            & ~(F.coalesce(F.col("a.part") == F.col("b.part"), F.lit(False)))
            & (100 * F.col("a.high") >= percent * F.col("b.low")) & (100 * F.col("b.high") >= percent * F.col("a.low"))
            & ((100 + percent) * shared >= percent * (F.col("a.low") + F.col("b.low"))))
    apart = a.join(b, near).select(F.col("a.points").alias("a"), F.col("b.points").alias("b"), F.col("a.tree").alias("tree"))
    return alone.unionByName(apart)


@contextmanager
def _small_batches(spark: SparkSession, rows: int = 64) -> Iterator[None]:
    """Rows that carry whole sets are read and reach Python in small batches, since a batch is held in memory at once."""
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def _columns(points: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    columns = points.values.flatten()
    return (*(c.to_numpy() for c in columns[:3]), columns[3].to_pylist())


def _most_shared(one: list[bytes], two: list[bytes]) -> np.ndarray:
    """What each two points can have in common at most: the sum of their smaller counts."""
    width = min(map(len, one + two))
    a, b = (np.array([np.frombuffer(c, np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32) for c in side]) for side in (one, two))
    both = np.zeros((len(one), len(two)), np.int64)
    for g in range(width):
        both += np.minimum(a[:, g, None], b[None, :, g])
    return both


def _scores(batch: pa.RecordBatch, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each two pages the tree, their nodes, and a score above 0 where counts allow points of different parts to link."""
    for left, right, tree in zip(*(batch.column(c) for c in ("a", "b", "tree"))):
        ids, sizes, parts, counts = one = _columns(left)
        ids2, sizes2, parts2, counts2 = _columns(right) if right.is_valid else one
        shared = _most_shared(counts, counts2) / (sizes[:, None] + sizes2)
        yield tree.as_py(), ids, ids2, np.where((parts[:, None] != parts2) & ((100 + percent) * shared >= percent - 1e-9), shared, 0.0)


def _best(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each point that its counts allow to link to another part, with the most promising partner there."""
    for batch in batches:
        rows: list[list] = [[], [], [], []]
        for tree, ids, ids2, score in _scores(batch, percent):
            for own, other, table in ((ids, ids2, score), (ids2, ids, score.T)):
                best, at = table.argmax(axis=1), np.flatnonzero(table.any(axis=1))
                for column, values in zip(rows, ([tree] * len(at), own[at], other[best[at]], table[at, best[at]])):
                    column += list(values)
        yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                                         names=["tree", "node", "partner", "score"])


def _all_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """All pairs of points in different parts that their counts allow to link."""
    for batch in batches:
        for _, ids, ids2, score in _scores(batch, percent):
            i, j = np.nonzero(score)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids2[j])), pa.array(np.maximum(ids[i], ids2[j]))], names=["src", "dst"])


def _bounded_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that their counts allow to link."""
    for batch in batches:
        keep = []
        for values in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            width = min(map(len, values))
            a, b = (np.frombuffer(v, np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int64) for v in values)
            keep.append((100 + percent) * np.minimum(a, b).sum() >= percent * (a.sum() + b.sum()))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``percent`` of their union in common."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(b) else 0
    return 100 * common >= percent * (len(a) + len(b) - common)


def _verified_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [linked(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
                for a, b in zip(batch.column("a"), batch.column("b"))]
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT,
                       page: int = PAGE, sample: int = SAMPLE, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: key, ``n_shingles`` (the size of its set) and ``component_id``, the smallest
    key that a chain of links reaches, its own included.

    Sets link when ``percent`` of their union is common to both. Null and blank texts have empty sets and
    link to nothing. Repeated rows and copies repeat and share a component; they count once in the search.
    Documents without a key are searched like others, and have a null ``component_id`` if no document
    with a key is linked to them. Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    common, seen = frequent_shingles(texts, shingle, sample, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((common, seen))
    kind = texts.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value
        for batch, sets in _each_set(batches, shingle):
            first = []
            for h in sets:
                weight = np.zeros(len(h), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, h), len(common) - 1)
                    weight = np.where(common[at] == h, seen[at], 0)
                first.append(h[np.lexsort((h, weight))[:len(h) - _least(len(h), percent) + 1 if len(h) else 0]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([set_id(h) for h in sets], pa.int64()), pa.array([len(h) for h in sets], pa.int64()),
                 *(pa.array([group_counts(h, load).tobytes() for h in sets], pa.binary()) for load in (LOAD, PAIR_LOAD)),
                 pa.array(first, pa.list_(pa.int64()))],
                names=["key", "node", "size", "counts", "fine", "first"])

    marks = stored(texts.mapInArrow(describe, f"key {kind}, node long, size long, counts binary, fine binary, first array<long>"), "similar")
    rows = marks.count()
    # Most shingles are in one set only, so those rows are sent once and not kept.
    met = (marks.where("node is not null").select("node", "first").dropDuplicates(["node"]).select(F.explode("first").alias("tree"), "node")
           .withColumn("n", F.count("*").over(Window.partitionBy("tree"))).where("n > 1"))
    met = stored(few_files(met, 10 * rows), "similar")
    # Trees with the same points do the same work, so one of them is kept.
    trees = (met.groupBy("tree", "n").agg(F.min_by("node", F.xxhash64("node")).alias("leader"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("points"))
             .groupBy("n", "points").agg(F.min("tree").alias("tree"), F.min("leader").alias("leader")))
    members = stored(few_files(met.join(trees.select("tree", "leader"), "tree"), 4 * rows), "similar")
    nodes = stored(few_files(marks.where("node is not null").select("node", "size", "counts").dropDuplicates(["node"]), 4 * rows), "similar")

    known: list[DataFrame] = []

    def sets_of(wanted: DataFrame) -> DataFrame:
        """``node`` and ``set`` of at least the nodes in ``wanted``; each set is made once, from one text."""
        new = wanted
        for sets in known:
            new = new.join(sets, "node", "left_anti")
        keep = stored(few_files(marks.join(new, "node").groupBy("node").agg(F.min("key").alias("key")), rows), "similar")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sets in _each_set(batches, shingle):
                found = pa.RecordBatch.from_arrays([batch.column("node"), pa.array([h.tobytes() for h in sets], pa.binary())], names=["node", "set"])
                # Several texts may stand under one key, or without any.
                yield found.filter(pa.array([set_id(h) == n for h, n in zip(sets, batch.column("node").to_pylist())], pa.bool_()))

        known.append(stored(texts.join(keep, texts["key"].eqNullSafe(keep["key"])).select("node", "text")
                            .mapInArrow(read, "node long, set binary"), "similar"))
        return reduce(DataFrame.unionByName, known)

    def both(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("src").alias("node")).union(pairs.select("dst")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        fine = stored(few_files(marks.join(both(pairs), "node").select("node", "fine").dropDuplicates(["node"]), 10 * rows), "similar")
        pairs = stored(pairs.join(fine.select(F.col("node").alias("src"), F.col("fine").alias("a")), "src")
                       .join(fine.select(F.col("node").alias("dst"), F.col("fine").alias("b")), "dst")
                       .select("src", "dst", "a", "b").mapInArrow(partial(_bounded_pairs, percent=percent), "src long, dst long"), "similar")
        sets = sets_of(both(pairs))
        with _small_batches(docs.sparkSession):
            return stored(pairs.join(sets.select(F.col("node").alias("src"), F.col("set").alias("a")), "src")
                          .join(sets.select(F.col("node").alias("dst"), F.col("set").alias("b")), "dst")
                          .select("src", "dst", "a", "b").mapInArrow(partial(_verified_pairs, percent=percent), "src long, dst long"), "similar")

    # First each set meets one of its trees' sets, the same for all of them.
    pairs = members.where("node != leader").select(F.least("leader", "node").alias("src"), F.greatest("leader", "node").alias("dst")).distinct()
    links = verified(stored(few_files(pairs, rows), "similar"))

    def open_points(near: DataFrame, links: DataFrame) -> DataFrame:
        """Points of the trees that still hold several parts."""
        placed = stored(few_files(near.join(connected_components(nodes, links).withColumnRenamed("component", "part"), "node"), 4 * rows), "similar")
        open_ = placed.groupBy("tree").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b").select("tree")
        return placed.join(open_, "tree").join(nodes, "node")

    near = members.where("n > 2").select("tree", "node")  # of two sets, both have met
    # Then, for as long as that joins many, each set meets the most promising one outside its component.
    while True:
        points = open_points(near, links)
        found = stored(_meet(points, page, percent, 4 * rows).mapInArrow(partial(_best, percent=percent), "tree long, node long, partner long, score double"),
                       "similar")
        near = found.select("tree", "node").distinct()
        pairs = stored(few_files(found.groupBy("node").agg(F.max_by("partner", F.struct("score", "partner")).alias("partner"))
                       .select(F.least("node", "partner").alias("src"), F.greatest("node", "partner").alias("dst")).distinct(), rows), "similar")
        new = verified(pairs)
        links = links.unionByName(new)
        if 4 * new.count() <= pairs.count():
            break
    # What may still link is compared pair by pair, wherever the two share a tree.
    rest = _meet(open_points(near, links), page, percent, 4 * rows).mapInArrow(partial(_all_pairs, percent=percent), "src long, dst long")
    more = verified(stored(rest.distinct(), "similar"))
    components = connected_components(nodes, links.unionByName(more))
    smallest = (marks.select("key", "node").join(components, "node").groupBy("component").agg(F.min("key").alias("component_id")))
    placed = components.join(smallest, "component").select("node", "component_id")
    return (marks.join(placed, "node", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")))
