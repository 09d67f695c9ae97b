"""Whitening against a plain eigensolver, and exact sums against whole-number arithmetic."""

import numpy as np
import pytest

from tillroll.llm.contour_eigen import count_above, largest_eigenpairs
from tillroll.llm.whitening import whiten

SPECTRA = [[3.0], [2.0, 1.0, 0.0], [5.0] * 7 + [1.0] * 20, [2.0**-i for i in range(30)], [1e6, *np.linspace(0, 1, 40)]]


@pytest.mark.parametrize("values", SPECTRA)
def test_largest_eigenpairs_solve_the_matrix(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = largest_eigenpairs(matrix, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=0, atol=1e-13 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert count_above(matrix, max(values) / 3) == sum(v > max(values) / 3 for v in values)


def brute_force(rows, k=4):
    """The same columns from whole lists in memory."""
    kept = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    size = max(len(x) for _, x in kept)
    kept = [(i, (*x, *[0] * (size - len(x)))) for i, x in kept]
    fit = sorted({x for _, x in kept})
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    out = {}
    for i, x in kept:
        white = (np.array(x) - np.array(sums) / n) @ vectors / np.sqrt(values)
        out[i] = (n, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True)), np.abs(white), values / (centred**2).sum() * n)
    return out


def test_whitened_rows_equal_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2]).tolist()
    rows = [*enumerate(vectors), (300, vectors[0]), (301, vectors[0]), (302, None), (303, [1.0, None]), (304, [float("nan")] * 6), (305, [float("inf")] * 6), (306, [1.0]), (307, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as grid", "2 as n")
    want = brute_force(rows)
    for parts in (1, 5):
        found = {}
        for r in whiten(df.repartition(parts)).collect():
            found.setdefault(r.vec_id, {})[r.component] = r
        assert found.keys() == want.keys()
        for i, (n, deviation, white, explained) in want.items():
            own = [found[i][c] for c in (1, 2, 3, 4)]
            assert {(r.n, r.deviation) for r in own} == {(n, deviation)}
            assert np.allclose(np.abs([r.whitened for r in own]), white, atol=1e-9)
            assert np.allclose([r.explained for r in own], explained, rtol=1e-9)
            assert all(r.identity_error < 1e-9 for r in own)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]])
def test_nothing_varies_and_nothing_comes_back(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_huge_entries_keep_exact_sums(spark):
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [2.0**40, 2.0]), (4, [2.0**40, 3.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id for r in found} == {1, 2, 3, 4}
    assert {r.deviation for r in found if r.vec_id == 1} == {None}
