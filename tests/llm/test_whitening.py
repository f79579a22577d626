"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from marketbars.llm.whitening import components, fit_whitening, polar, whiten

DDL = "vec_id long, embedding array<float>, size int, steps string, n int"


def vectors(n: int, size: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, size)) * np.linspace(2, 0.2, size) @ np.linalg.qr(rng.normal(size=(size, size)))[0]).astype(np.float32).tolist()


def test_rows_equal_a_direct_fit_and_odd_rows_are_left_out(spark):
    good = vectors(300, 12, 1)
    good += good[:40] + [good[0]] * 30  # repeats weigh nothing more
    odd = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12]
    other = vectors(9, 5, 2)
    frame = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in enumerate(good + odd + other)], DDL).repartition(4)
    fits = fit_whitening(frame)
    rows = {(r.vec_id, r.component): r for r in whiten(frame, fits).collect()}
    assert len(rows) == 4 * (len(good) + len(other)) and max(f.error for f in fits.values()) < 1e-9

    for first, some in ((0, good), (len(good) + len(odd), other)):
        x = np.floor(256 * np.array(some, np.float64)).astype(int)
        distinct = np.unique(x, axis=0)
        n, sums = len(distinct), distinct.sum(axis=0)
        values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
        want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        got = np.array([[rows[first + i, c].whitened for c in (1, 2, 3, 4)] for i in range(len(some))])
        np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
        for i in range(len(some)):
            row = rows[first + i, 2]
            assert (row.n, int(row.deviation)) == (n, int(((n * x[i] - sums) ** 2).sum()))
            assert row.explained == pytest.approx(values[-2] / values.sum())


@pytest.mark.parametrize("values", [np.ones(6), np.r_[5.0, 5, 5, 1, 1, 0], 10.0 ** -np.arange(12), np.r_[np.full(20, 3.0), 1], np.zeros(3)])
def test_components_of_repeated_tiny_and_missing_variances(values):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found, axes = components((matrix + matrix.T) / 2, 4)
    np.testing.assert_allclose(found, np.sort(values)[::-1][:4], atol=1e-13 * max(1, values.max()))
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(5, 5)))[0]
    np.testing.assert_allclose(polar(turn * [3, 1e-9, -2, 0.5, -1e-6] @ turn.T), turn * [1, 1, -1, 1, -1] @ turn.T, atol=1e-6)


def test_flat_vectors_have_no_whitened_value_and_large_deviations_stay_exact(spark):
    frame = spark.createDataFrame([(1, [3e6, 0.0]), (2, [-3e6, 0.0]), (3, [3e6, 0.0])], "vec_id long, embedding array<double>")
    rows = sorted(whiten(frame, fit_whitening(frame)).collect())
    assert [r.whitened for r in rows if r.component == 2] == [None] * 3
    assert {int(r.deviation) for r in rows} == {(2 * 768_000_000) ** 2}
    assert [abs(r.whitened) for r in rows if r.component == 1] == pytest.approx([1] * 3)


def test_no_vectors_give_no_rows(spark):
    frame = spark.createDataFrame([], DDL)
    assert fit_whitening(frame) == {} and whiten(frame, {}).collect() == []
