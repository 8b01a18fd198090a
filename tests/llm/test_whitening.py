"""Whitened vectors against plain numpy.  All rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from sessionmart.llm import whitening


def test_bit_counts_give_exact_products():
    rng = np.random.default_rng(1)
    for rows, top in ((1, 1), (63, 2), (64, 9), (1000, 2 ** 20), (70, 2 ** 52)):
        x = rng.integers(0, top, (rows, 5)) - top // 3
        x[:, 3] = 7
        sums, products = whitening.scatter(x)
        exact = x.astype(object)
        assert sums.tolist() == exact.sum(axis=0).tolist() and products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 3).tolist()
    rows = [(i, v) for i, v in enumerate([*vectors, *vectors[:50], vectors[0]])]
    left_out = [(901, None), (902, [None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] + [1.0] * 4), (904, [float("inf")] * 5),
                (905, [1e300] * 5), (906, [])]
    df = spark.createDataFrame([(*r, "x") for r in [*rows, *left_out, rows[3]]], "vec_id long, embedding array<double>, x string")
    got = whitening.whiten_vectors(df.repartition(3), components=4).collect()

    x = {i: tuple(int(np.floor(64 * c)) + 1_000_000 for c in v) for i, v in rows}
    fit = np.array(sorted(set(x.values())), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = {i: np.abs((np.array(v, float) - (sums / n).astype(float)) @ axes[:, ::-1] / np.sqrt(values[::-1])) for i, v in x.items()}
    assert len(got) == 4 * (len(rows) + 1) and {r.n for r in got} == {n}
    for r in got:
        assert abs(r.whitened) == pytest.approx(want[r.vec_id][r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum((n * a - b) ** 2 for a, b in zip(x[r.vec_id], sums)) and r.identity_error < 1e-9


def test_lengths_apart_and_components_without_variance(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [5.0]), (None, [7.0]), (5, [2.0, 2.0, 2.0]), (6, [2.0 ** 40, 0.0, 0.0, 0.0]), (7, [0.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.vec_id, r.component): r for r in whitening.whiten_vectors(df).collect()}
    assert len(got) == 2 * 2 + 2 + 3 + 2 * 4
    assert abs(got[1, 1].whitened) == pytest.approx(1) and got[1, 2].whitened == 0 and got[1, 1].identity_error == 1
    assert abs(got[None, 1].whitened) == pytest.approx(1) and got[None, 1].identity_error < 1e-12
    assert got[5, 1].whitened == 0 == got[5, 1].explained and got[6, 1].deviation == 2 ** 92
    assert whitening.whiten_vectors(df.limit(0)).collect() == []
