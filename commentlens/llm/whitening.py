"""Whitens embeddings with components from an exact characteristic polynomial.

Components of vectors are read as whole numbers, so the scatter matrix of all rows
is exact. Its characteristic polynomial is computed modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem.
All roots are real: the sign changes of the polynomial's coefficients around a
point count the roots beyond it exactly, which isolates each root and its
multiplicity. Roots are refined and null spaces found with ``DIGITS`` digits, so
that close components are still told apart.

Spark sums the scatter matrix, spreads primes and roots over tasks, and projects
the rows. The driver holds tables whose size depends on the number of dimensions
only, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A component c becomes floor(SCALE * c). Adding a constant to all of them would change no result.
SCALE = 64
COMPONENTS = 32
#: Bits after the point of an eigenvalue, and decimal digits that null spaces are computed with.
BITS, DIGITS = 96, 80
#: Sums of whole numbers travel in limbs of so many bits.
LIMB = 40
ROWS = 4096


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * c)`` of each component, as Python integers where 64 bits can't hold them."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if not len(scaled) or np.abs(scaled).max() < 2.0 ** 62:
        return scaled.astype(np.int64)
    return np.array([[int(c) for c in row] for row in scaled], object).reshape(scaled.shape)


def _scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and sums of products of the rows of ``x``."""
    if x.dtype != object and float(np.abs(x).max(initial=0)) ** 2 * len(x) < 2.0 ** 53:
        y = x.astype(np.float64)  # every intermediate sum is a whole number that a double holds
        return y.sum(axis=0).astype(np.int64).astype(object), (y.T @ y).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.sum(axis=0), x.T @ x


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _limbs(value: int) -> Iterator[tuple[int, int]]:
    sign, value, k = (-1 if value < 0 else 1), abs(value), 0
    while value:
        yield k, sign * (value & ((1 << LIMB) - 1))
        value, k = value >> LIMB, k + 1


def sum_scatter(vectors: DataFrame, dims: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of rows, and the exact sums and sums of products of their whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            x = _vectors(batch.column("vector"))
            for k in range(0, len(x), ROWS):
                s, p = _scatter(whole_numbers(x[k:k + ROWS]))
                count, sums, products = count + len(x[k:k + ROWS]), sums + s, products + p
        cells = [(-1, -1, count), *((-1, j, s) for j, s in enumerate(sums)),
                 *((i, j, products[i, j]) for i in range(dims) for j in range(i, dims))]
        rows = [(i, j, limb, v) for i, j, value in cells for limb, v in _limbs(int(value))]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                         names=["i", "j", "limb", "value"])

    cells = (vectors.select("vector").mapInArrow(add, "i long, j long, limb long, value long")
             .groupBy("i", "j", "limb").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    count, sums, products = 0, [0] * dims, [[0] * dims for _ in range(dims)]
    for i, j, limb, value in cells:
        part = int(value) << (LIMB * limb) if value >= 0 else -(int(-value) << (LIMB * limb))
        if i >= 0:
            products[i][j] += part
            if i != j:
                products[j][i] += part
        elif j >= 0:
            sums[j] += part
        else:
            count += part
    return count, sums, products


def characteristic_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The coefficients of det(xI - matrix) modulo the prime ``p`` < 2**31, lowest power first."""
    h = matrix.copy() % p
    n = len(h)
    for k in range(1, n - 1):  # similar row and column steps clear what lies below the subdiagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        r = k + int(pivots[0])
        if r != k:
            h[[k, r]] = h[[r, k]]
            h[:, [k, r]] = h[:, [r, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    polynomials = [np.zeros(n + 1, np.int64)]
    polynomials[0][0] = 1
    for k in range(n):  # by the last column of each leading block
        new = np.roll(polynomials[k], 1)
        new = (new - h[k, k] * polynomials[k]) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            if not below:
                break
            new = (new - below * int(h[i, k]) % p * polynomials[i]) % p
        polynomials.append(new)
    return polynomials[n].tolist()


def _primes() -> Iterator[int]:
    """Primes below 2**31, largest first."""
    small = [k for k in range(2, 46_341) if all(k % q for q in range(2, int(k ** 0.5) + 1))]
    number = (1 << 31) - 1
    while True:
        if all(number % q for q in small):
            yield number
        number -= 2


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(xI - matrix) for a symmetric matrix of whole numbers, lowest power first."""
    n = len(matrix)
    # No eigenvalue exceeds the largest row sum, and no coefficient the sum over all powers of it.
    bound = 2 * (1 + max(sum(map(abs, row)) for row in matrix)) ** n * 2 ** n
    primes = list(islice(_primes(), bound.bit_length() // 30 + 1))
    shared = spark.sparkContext.broadcast(matrix)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                own = np.array([[v % p for v in row] for row in shared.value], np.int64)
                yield pa.RecordBatch.from_pydict({"p": [p], "c": [characteristic_modulo(own, p)]})

    parts = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(parts)
             .mapInArrow(compute, "p long, c array<long>").collect())
    product, values = 1, [0] * (n + 1)
    for p, remainders in found:
        inverse = pow(product, -1, p)
        values = [v + product * ((r - v) * inverse % p) for v, r in zip(values, remainders)]
        product *= p
    return [v - product if 2 * v > product else v for v in values]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, by multiplicity: the sign changes around x (Descartes), as all are real."""
    c = list(polynomial)
    for k in range(len(c) - 1):
        for j in range(len(c) - 2, k - 1, -1):
            c[j] += x * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def isolate_roots(polynomial: list[int], top: int, precision: int) -> list[tuple[int, int, int]]:
    """The ``top`` largest positive roots as (low, high, multiplicity), scaled by 2**precision.

    Each half-open range (low, high] holds one root, or several closer than 2**-precision.
    """
    n = len(polynomial) - 1
    scaled = [c << (precision * (n - k)) for k, c in enumerate(polynomial)]
    high = 1
    while roots_above(polynomial, high):
        high *= 2
    # Whole numbers first: their polynomials are the cheapest to move.
    found, open_ = [], [(0, high, roots_above(polynomial, 0), 0)]
    while open_ and sum(f[2] for f in found) < top:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            found.append((low << precision, high << precision, 1))
        elif high - low == 1:
            found += _split(scaled, low << precision, high << precision, above_low, above_high)
        else:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _split(scaled: list[int], low: int, high: int, above_low: int, above_high: int) -> list[tuple[int, int, int]]:
    if above_low == above_high:
        return []
    if above_low - above_high == 1 or high - low == 1:
        return [(low, high, above_low - above_high)]
    middle = (low + high) // 2
    above = roots_above(scaled, middle)
    return _split(scaled, middle, high, above, above_high) + _split(scaled, low, middle, above_low, above)


def refine_root(polynomial: list[int], low: int, high: int, multiplicity: int, precision: int) -> Fraction:
    """The root in (low, high], to ``precision`` bits after the point."""
    if multiplicity > 1 or high - low == 1:
        return Fraction(high, 1 << precision)

    def sign(x: int) -> int:
        value, power = 0, 0
        for c in reversed(polynomial):  # Horner's rule on x / 2**precision, kept whole
            value = value * x + (c << power)
            power += precision
        return (value > 0) - (value < 0)

    at_high = sign(high)
    if at_high == 0:
        return Fraction(high, 1 << precision)
    while high - low > 1:
        middle = (low + high) // 2
        at = sign(middle)
        if at == 0:
            return Fraction(middle, 1 << precision)
        low, high = (low, middle) if at == at_high else (middle, high)
    return Fraction(high, 1 << precision)


def null_space(matrix: list[list[int]], root: Fraction, size: int) -> np.ndarray:
    """``size`` orthonormal vectors that ``matrix`` - ``root`` turns to zero, by inverse iteration."""
    n = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        value = Decimal(root.numerator) / Decimal(root.denominator)
        a = np.array([[Decimal(v) for v in row] for row in matrix], object)
        a[np.arange(n), np.arange(n)] -= value
        tiny = max(abs(value), Decimal(1)) * Decimal(10) ** (10 - DIGITS)
        steps = []
        for k in range(n):  # elimination with row exchanges, kept to solve for several right sides
            r = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
            if r != k:
                a[[k, r]] = a[[r, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            factors = a[k + 1:, k] / a[k, k]
            a[k + 1:, k:] = a[k + 1:, k:] - factors[:, None] * a[k, k:]
            steps.append((r, factors))
        found: list[np.ndarray] = []
        draw = np.random.default_rng(3)
        for _ in range(size):
            v = np.array([Decimal(int(x)) for x in draw.integers(1, 1000, n)], object)
            for _ in range(3):
                for k, (r, factors) in enumerate(steps):
                    v[k], v[r] = v[r], v[k]
                    v[k + 1:] = v[k + 1:] - factors * v[k]
                for k in range(n - 1, -1, -1):
                    v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k < n - 1 else 0)) / a[k, k]
                for _ in range(2):
                    for other in found:
                        v = v - other * (v @ other)
                v = v / (v @ v).sqrt()
            found.append(v)
        return np.array([[float(x) for x in v] for v in found])


def principal_components(spark: SparkSession, matrix: list[list[int]], top: int) -> list[tuple[Fraction, list[float]]]:
    """The ``top`` largest eigenvalues above zero of a symmetric matrix of whole numbers, with unit eigenvectors."""
    polynomial = characteristic_polynomial(spark, matrix)
    ranges = isolate_roots(polynomial, top, BITS)
    shared = spark.sparkContext.broadcast((matrix, polynomial))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, low, high, size in zip(*(c.to_pylist() for c in batch.columns)):
                root = refine_root(shared.value[1], int(low), int(high), size, BITS)
                for v in null_space(shared.value[0], root, size):
                    yield pa.RecordBatch.from_pydict({"place": [place], "root": [str(root)], "v": [v.tolist()]})

    rows = [(k, str(low), str(high), size) for k, (low, high, size) in enumerate(ranges)]
    if not rows:
        return []
    found = (spark.createDataFrame(rows, "place int, low string, high string, size int").repartition(len(rows), "place")
             .mapInArrow(compute, "place long, root string, v array<double>").collect())
    return [(Fraction(r["root"]), r["v"]) for r in sorted(found, key=lambda r: (r["place"], r["v"]))][:top]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", top: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: key, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (exact squared distance from the mean, times n squared; null beyond 38 digits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the whitened covariance is
    from the identity, at most over all entries).

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are those whose
    length isn't the most frequent one (of equally frequent ones, the largest). Repeated rows count each.
    Directions without variance can't be scaled and aren't returned, so equal vectors, or a single one,
    give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    fit = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(fit).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    sizes = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if not sizes:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    dims = sizes["dims"]
    usable = usable.where(F.size("vector") == dims)
    n, sums, products = sum_scatter(usable, dims)
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]
    trace = sum(scatter[i][i] for i in range(dims))
    found = principal_components(spark, scatter, top) if trace else []
    if not found:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    mean = np.array([s / n for s in sums])
    project = np.array([v for _, v in found]).T / np.array([float(root / n ** 2) ** 0.5 for root, _ in found])
    shared = spark.sparkContext.broadcast((mean, project, sums))
    width = len(found)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            w = (whole_numbers(_vectors(batch.column("vector"))).astype(float) - shared.value[0]) @ shared.value[1]
            total, squares = total + w.sum(axis=0), squares + w.T @ w
        values = np.concatenate([total, squares.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["i", "value"])

    sums_of = usable.mapInArrow(moments, "i long, value double").groupBy("i").agg(F.sum("value")).orderBy("i").collect()
    values = np.array([r[1] for r in sums_of]) / n
    off = values[width:].reshape(width, width) - np.outer(values[:width], values[:width]) - np.eye(width)
    error = float(np.abs(off).max())
    explained = np.array([float(root / trace) for root, _ in found])
    square_sum = sum(s * s for s in sums)
    arrow = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, project, sums = shared.value
        large = np.array(sums, object)
        fits = max(map(abs, sums)) < 2 ** 62
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS):
                batch = whole.slice(k, ROWS)
                x = whole_numbers(_vectors(batch.column("vector")))
                most = float(np.abs(x).max())
                small = x.dtype != object and fits and most * max(most, float(max(map(abs, sums)))) * dims < 2.0 ** 62
                y, s = (x, np.array(sums, np.int64)) if small else (x.astype(object), large)
                deviation = [n * n * int(q) - 2 * n * int(p) + square_sum for q, p in zip((y * y).sum(axis=1), y @ s)]
                deviation = [d if d < 10 ** 38 else None for d in deviation]
                w = (x.astype(float) - mean) @ project
                take = pa.array(np.repeat(np.arange(len(x)), width))
                count = len(x) * width
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").cast(arrow).take(take), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(count, n)), pa.array(deviation, pa.decimal128(38, 0)).take(take), pa.array(w.ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(count, error))],
                    names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(rows, schema).withColumnRenamed("key", key)
