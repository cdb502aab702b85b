"""Whitening: exact polynomials, roots and components, on small made-up vectors."""

from fractions import Fraction

import numpy as np

from commentlens.llm import whitening


def exact_polynomial(matrix):
    """det(xI - matrix) by Faddeev and LeVerrier's recurrence, in fractions."""
    n = len(matrix)
    a = [[Fraction(v) for v in row] for row in matrix]
    m, c = [[Fraction(0)] * n for _ in range(n)], [Fraction(1)]
    for k in range(1, n + 1):
        m = [[sum(a[i][l] * m[l][j] for l in range(n)) + (c[-1] if i == j else 0) for j in range(n)] for i in range(n)]
        c.append(-sum(a[i][l] * m[l][i] for i in range(n) for l in range(n)) / k)
    return [int(v) for v in reversed(c)]


def test_characteristic_polynomial(spark):
    draw = np.random.default_rng(2)
    for n in (1, 2, 3, 7):
        x = draw.integers(-10 ** 6, 10 ** 6, (n, n)) * (draw.random((n, n)) < 0.6)
        matrix = (x + x.T).tolist()
        assert whitening.characteristic_polynomial(spark, matrix) == exact_polynomial(matrix)


def test_roots_and_null_spaces_of_repeated_and_close_eigenvalues(spark):
    matrix = np.diag([5, 5, 0, 7_000_001, 7_000_000]).tolist()
    matrix[3][4] = matrix[4][3] = 1
    found = whitening.principal_components(spark, matrix, 5)
    values = np.linalg.eigvalsh(np.array(matrix, float))[::-1]
    assert len(found) == 4
    vectors = np.array([v for _, v in found])
    assert np.allclose([float(r) for r, _ in found], values[:4], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    assert np.allclose(np.array(matrix, float) @ vectors.T, vectors.T * [float(r) for r, _ in found], rtol=1e-9, atol=1e-8)


def test_whiten_agrees_with_a_direct_computation(spark):
    draw = np.random.default_rng(4)
    x = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    x[7] = x[8]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1),
           (904, [], 1), (905, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int")
    found = whitening.whiten(df, top=4).collect()
    whole = np.floor(64 * x.astype(float)).astype(int) + 1_000_000
    n, s = len(whole), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (whole - s / n) @ vectors / np.sqrt(values)
    got = np.zeros((n, 4))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum((n * int(v) - int(t)) ** 2 for v, t in zip(whole[r["vec_id"]], s))
        assert abs(r["explained"] - values[r["component"] - 1] / np.trace(np.cov(whole.T, bias=True))) < 1e-9
        assert r["identity_error"] < 1e-9
    assert len(found) == 4 * n
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-9)


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    huge = spark.createDataFrame([(1, [3e30, 1.0]), (2, [-3e30, 2.0]), (3, [0.0, 5.0])], schema)
    assert {r["component"] for r in whitening.whiten(huge).collect()} == {1, 2}
