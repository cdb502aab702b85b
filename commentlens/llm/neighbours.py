"""Nearest vectors by inner product, found along shifted Hilbert curves.

Vectors are projected on a few orthogonal directions and numbered along a
Hilbert curve through the projection's grid; several curves with other
directions and shifts make up for neighbours that one curve tears apart. Each
curve is cut into slabs of equal size by key. A query is compared with its own
slab and those beside it, and the best of all curves are merged.

Vectors of different lengths (norms) are lifted by one coordinate onto a sphere
first, where the largest inner product is the smallest distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.tables import pieces
from commentlens.session import stored

CURVES, DIRECTIONS, BITS = 16, 8, 6
#: A curve has as many slabs as keep this many vectors in each, and this many at most. More slabs
#: make a search cheaper and less complete.
SLAB_ROWS, MAX_SLABS = 2_000, 30
#: Vectors and queries compared at once in a task.
BLOCK_ROWS = 20_000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each grid cell (rows of unsigned coordinates below 2**bits) along a Hilbert curve.

    From the highest bit down, the sub-cube a point lies in decides how the axes below are turned;
    a Gray code then orders the sub-cubes.
    """
    axes = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        top, below = 1 << level, (1 << level) - 1
        for k, axis in enumerate(axes):
            inside = (axis & top) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(inside, below, swap)
            if k:
                axes[k] = axis ^ swap
    axes = list(itertools.accumulate(axes, np.bitwise_xor))
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level & 1)
    return keys


class Curves:
    """Projections and shifts of all curves, the same for every task."""

    def __init__(self, size: int, longest: float, curves: int = CURVES, directions: int = DIRECTIONS, seed: int = 7):
        self.longest, width = longest, size + 1
        draw = np.random.default_rng(seed)
        need = curves * directions
        turned = [np.linalg.qr(draw.normal(size=(width, width)))[0] for _ in range(-(-need // width))]
        self.axes = np.hstack(turned)[:, :need] * np.sqrt(width) / 3  # three deviations span half the grid
        self.shifts, self.curves = draw.uniform(-0.2, 0.2, need), curves

    def keys(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """One key per vector and curve; ``lifted`` for vectors to be found, else for queries."""
        norms = np.linalg.norm(vectors, axis=1)
        scale = np.full(len(vectors), self.longest) if lifted else norms
        rest = np.sqrt(np.maximum(0.0, 1 - (norms / scale) ** 2))
        placed = np.hstack([vectors / scale[:, None], rest[:, None]]) @ self.axes + self.shifts
        cells = np.clip((placed + 1.2) / 2.4 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        return np.stack([hilbert_keys(c) for c in np.hsplit(cells, self.curves)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _first_copies(keep: int):
    """Per task and distinct vector the ``keep`` smallest ids, so that copies do not reach the shuffle."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[bytes, list[int]] = {}
        asked: set[bytes] = set()
        for batch in batches:
            vectors = np.ascontiguousarray(_matrix(batch.column("vector")) + 0.0)  # -0.0 becomes 0.0
            for own, vector, query in zip(batch.column("id").to_pylist(), vectors, batch.column("asked").to_pylist()):
                name = vector.tobytes()
                found = ids.setdefault(name, [])
                found.append(own)
                if len(found) > 20 * keep:
                    found[:] = sorted(found)[:keep]
                if query:
                    asked.add(name)
        names = list(ids)
        for k in range(0, len(names), 5000):
            part = names[k:k + 5000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.frombuffer(n) for n in part], pa.list_(pa.float64())),
                 pa.array([sorted(ids[n])[:keep] for n in part], pa.list_(pa.int64())),
                 pa.array([n in asked for n in part])], names=["vector", "ids", "asked"])

    return collapse


def _with_keys(curves: Curves, lifted: bool):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = curves.keys(_matrix(batch.column("vector")), lifted)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "keys"])

    return number


def _rerank(keep: int):
    """Exact inner products of a block of queries with a block of vectors; the best ``keep`` for each."""

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "near": []}
        if queries.num_rows and vectors.num_rows:
            q, v = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
            ids = vectors.column("ids").to_pylist()
            for first in range(0, len(q), 500):
                scores = q[first:first + 500] @ v.T
                k = min(keep, len(v))
                cuts = np.partition(scores, len(v) - k, axis=1)[:, len(v) - k]
                for row, (own, cut) in enumerate(zip(scores, cuts), first):
                    best = np.flatnonzero(own >= cut - 1e-12 * abs(cut))  # all that tie with the last one
                    exact = (v[best] * q[row]).sum(axis=1)  # the same for equal vectors in any block
                    found = sorted((-s, ids[b]) for s, b in zip(exact.tolist(), best))[:keep]
                    out["near"].append([{"away": s, "ids": i} for s, i in found])
            out["query"] = queries.column("query").to_pylist()
        near = pa.list_(pa.struct([("away", pa.float64()), ("ids", pa.list_(pa.int64()))]))
        return pa.table([pa.array(out["query"], pa.int64()), pa.array(out["near"], near)], names=["query", "near"])

    return compare


def usable(vector: str) -> Column:
    """Whether a vector can take part: not null, not zero, all components present and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, asked: Column, key: str = "vec_id", vector: str = "embedding",
                    neighbours: int = 20, slab_rows: int = SLAB_ROWS, max_slabs: int = MAX_SLABS) -> DataFrame:
    """For each row that ``asked`` selects its nearest other rows: ``query_id``, ``rank``, key, ``score``.

    Nearest first, ties to the smaller key; ``score`` is the inner product of the original vectors in
    double precision. Null, zero and non-finite vectors take no part, nor do those whose length is not
    the table's most common one. Equal vectors are searched once and expanded afterwards. If all rows
    fit into three slabs the result is exact. Keys must be integers.
    """
    keep = neighbours + 1
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(asked, F.lit(False)).alias("asked")).where(usable("vector"))
    shape = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    ).orderBy(F.desc("n"), "size").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    rows = rows.where(F.size("vector") == shape["size"])
    curves = Curves(shape["size"], float(np.sqrt(shape["square"])) * (1 + 1e-9))
    # A list of at most ``keep`` ids comes from each task that met the vector.
    distinct = stored(
        rows.mapInArrow(_first_copies(keep), "vector array<double>, ids array<long>, asked boolean")
        .groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, keep).alias("ids"),
                               F.max("asked").alias("asked"))
        .select("vector", "ids", F.when(F.col("asked"), F.element_at("ids", 1)).alias("query")), "neighbours")
    kind = "vector array<double>, ids array<long>, query long, keys array<long>"
    found = stored(distinct.mapInArrow(_with_keys(curves, True), kind), "neighbours")
    sought = distinct.where("query is not null").mapInArrow(_with_keys(curves, False), kind)

    count = found.count()
    slabs = min(max_slabs, pieces(count, slab_rows))
    cuts = dict(found.select(F.posexplode("keys").alias("curve", "at")).groupBy("curve")
                .agg(F.percentile_approx("at", [k / slabs for k in range(1, slabs)] or [0.5], 10_000)).collect())
    bounds = F.array(*[F.array(*[F.lit(b).cast("long") for b in cuts[c][:slabs - 1]]).cast("array<long>")
                       for c in range(curves.curves)])
    blocks = pieces(count // slabs, BLOCK_ROWS)
    each = F.sequence(F.lit(0), F.lit(blocks - 1))
    own = F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(blocks)).cast("int")

    def on_curves(table: DataFrame, *columns: str) -> DataFrame:
        placed = table.select(*columns, F.posexplode("keys").alias("curve", "at"))
        slab = F.size(F.filter(F.get(bounds, F.col("curve")), lambda b: b < F.col("at")))
        return placed.withColumn("slab", slab).drop("at")

    near = (on_curves(sought, "query", "vector", "ids").withColumn("queries", own).drop("ids")
            .withColumn("slab", F.explode(F.sequence(F.col("slab") - 1, F.col("slab") + 1)))
            .where(f"slab between 0 and {slabs - 1}").withColumn("block", F.explode(each)))
    pool = on_curves(found, "ids", "vector").withColumn("block", own).withColumn("queries", F.explode(each))
    group = ["curve", "slab", "block", "queries"]
    ranked = (near.groupBy(*group).cogroup(pool.groupBy(*group))
              .applyInArrow(_rerank(keep), "query long, near array<struct<away:double,ids:array<long>>>"))
    # Each candidate stands for its copies; the best ids over all curves remain.
    ids = F.flatten(F.transform("near", lambda n: F.transform(
        n["ids"], lambda i: F.struct(n["away"].alias("away"), i.alias("id")))))
    merged = (ranked.groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
              .select("query", F.slice(F.array_sort(ids), 1, keep).alias("near")))
    members = rows.where("asked").select("id", "vector").join(
        distinct.where("query is not null").select("vector", "query"), "vector").select("id", "query")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, neighbours)
    return (members.join(merged, "query").withColumnRenamed("id", "query_id")
            .select("query_id", F.posexplode(others).alias("place", "n"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("n.id").alias(key),
                    (-F.col("n.away")).alias("score")))
