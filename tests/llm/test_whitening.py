"""Whitened components against numpy's eigenvectors, and the exact steps against brute force."""

from fractions import Fraction

import numpy as np
import pytest

from lodgeflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_products_are_exact_for_huge_entries():
    rows = np.array([[1 << 60, -5, 3], [-(1 << 61), 7, -1], [12345, -(1 << 40), 0]])
    want = rows.astype(object).T @ rows.astype(object)
    assert (whitening.products(rows) == want).all()


def test_polynomial_and_roots(spark):
    values, turn = [9, 9, 4, 1, 0], np.array([[1, 2, 0, 1, 3], [0, 1, 4, 1, 0], [2, 0, 1, 1, 1], [0, 3, 1, 1, 0], [1, 0, 0, 2, 1]])
    matrix = (turn.astype(object) @ turn.T.astype(object))
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for x in range(-2, 4):
        # Brute force: the determinant by elimination with fractions.
        rest = [[Fraction(x * (i == k) - int(matrix[i, k])) for k in range(5)] for i in range(5)]
        det = Fraction(1)
        for k in range(5):
            at = next((i for i in range(k, 5) if rest[i][k]), k)
            if at != k:
                rest[k], rest[at], det = rest[at], rest[k], -det
            det *= rest[k][k]
            for i in range(k + 1, 5):
                share = rest[i][k] / rest[k][k]
                rest[i] = [a - share * b for a, b in zip(rest[i], rest[k], strict=True)]
        assert det == sum(c * x**k for k, c in enumerate(polynomial))
    product = [1]
    for v in values:
        product = [a - v * b for a, b in zip([0, *product], [*product, 0], strict=True)]
    roots = whitening.largest_roots(product, 5)
    assert [(round(r / 2**whitening.ROOT_BITS, 9), n) for r, n in roots] == [(9, 2), (4, 1), (1, 1)]


@pytest.mark.parametrize("width", [1, 3, 24])
def test_components_equal_those_of_numpy(spark, width):
    source = np.random.default_rng(width)
    vectors = (source.normal(size=(300, width)) @ source.normal(size=(width, width)) / 4).astype(np.float32)
    vectors[200:] = vectors[0]      # a hundred copies count once
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [3e38] * width, [1.0] * (width + 1), []]
    frame = spark.createDataFrame([*rows, *((1000 + k, v, None) for k, v in enumerate(odd))], SCHEMA).repartition(5)
    found = whitening.whiten(frame).collect()
    x = np.floor(64 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(width, width))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    white = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == 300 * len(values) and {r.n for r in found} == {len(fit)} and found[0].identity_error < 1e-9
    got = np.zeros_like(white)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert abs(r.explained / (values[r.component - 1] / np.cov(fit.T, bias=True).reshape(width, width).trace()) - 1) < 1e-9
    got *= np.sign((got * white).sum(axis=0))
    assert np.abs(got - white).max() < 1e-8
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r.deviation) == int(exact[r.vec_id]) for r in found)


def test_equal_variances_and_degenerate_tables(spark):
    square = [(k, [a, b, 0.0], "") for k, (a, b) in enumerate([(1.0, 1.0), (1.0, -1.0), (-1.0, 1.0), (-1.0, -1.0)])]
    found = whitening.whiten(spark.createDataFrame(square, SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2} and all(abs(r.explained - 0.5) < 1e-12 and r.identity_error < 1e-12 for r in found)
    assert whitening.whiten(spark.createDataFrame(square[:1] * 5, SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    huge = whitening.whiten(spark.createDataFrame([(1, [2.0**50, 1.0], ""), (2, [-(2.0**50), 3.0], ""), (2, None, "")], SCHEMA)).collect()
    assert [abs(round(r.whitened, 9)) for r in huge] == [1, 1] and int(huge[0].deviation) == (2**57) ** 2 + (2 * 64) ** 2
