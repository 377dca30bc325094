"""Whitening against a direct eigendecomposition of exact covariances."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from pedalflow.llm import vectors, whitening


@pytest.fixture()
def rows(spark):
    def make(x):
        return spark.createDataFrame([(k, [int(v) for v in r]) for k, r in enumerate(x)], "id long, x array<long>").repartition(3)
    return make


def test_components_equal_eigenvectors(rows):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 40).astype(np.int64) + 1_000_000
    model = whitening.fit_whitening(rows(x), 4)
    exact = x.astype(float) - 1_000_000
    covariance = np.cov(exact.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(model.directions * directions[:, ::-1][:, :4], axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert whitening.identity_error(rows(x), model) < 1e-10
    sums = x.sum(axis=0)
    for r in whitening.whiten(rows(x), model).collect():
        assert r["deviation"] == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[r["id"]], sums))
        expected = (exact[r["id"]] - exact.mean(axis=0)) @ model.directions / np.sqrt(model.variances)
        assert np.allclose(r["whitened"], expected, atol=1e-9)


def test_nearly_dependent_dimensions_keep_their_digits(rows):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(3000, 3)) * 2**18).astype(np.int64) + 10**6
    x = np.column_stack([x, x[:, 0] + (np.arange(3000) == 7), np.full(3000, 5)])  # one row apart, and one constant
    model = whitening.fit_whitening(rows(x))
    assert len(model.variances) == 4  # the constant dimension adds none
    # The least variance lies along the difference of the first and the fourth dimension.
    share = Fraction(2999, 3000**2) / 2
    assert model.variances[3] == pytest.approx(float(share), rel=1e-3)
    assert whitening.identity_error(rows(x), model) < 1e-4


def test_equal_vectors_and_no_vectors(rows, spark):
    assert len(whitening.fit_whitening(rows([[1, 2], [1, 2]])).variances) == 0
    assert whitening.fit_whitening(spark.createDataFrame([], "id long, x array<long>")) is None


def test_fewer_rows_than_dimensions(rows):
    model = whitening.fit_whitening(rows([[0, 0, 1, 5], [3, 0, 1, 6], [0, 4, 1, 9]]))
    assert len(model.variances) == 2 and whitening.identity_error(rows([[0, 0, 1, 5], [3, 0, 1, 6], [0, 4, 1, 9]]), model) < 1e-9


def test_deviations_beyond_a_long_are_null():
    centre = whitening.Centre(2, np.array([0, 2**40]))
    assert centre.deviations(np.array([[0, 2**40], [0, 2**39]])) == [None, 0]


def test_usable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    given = [[1.0, 2.0], [0.0, -3.5], None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0], [2.0**21, 0.0]]
    df = spark.createDataFrame([(k, v, "x") for k, v in enumerate(given)], "vec_id long, embedding array<float>, id string")
    assert {r["vec_id"] for r in vectors.usable(df, "embedding").collect()} == {0, 1}
    assert vectors.usable(df.where("vec_id < 0"), "embedding").count() == 0


def test_repeated_vectors_count_once_in_the_fit(rows):
    x = [[5, 20], [5, 20], [-50, 30], [40, -90], [40, -90]]
    found = whitening.whitened_components(rows(x)).collect()
    assert len(found) == 10 and {r["n"] for r in found} == {3} and {r["component"] for r in found} == {1, 2}
    assert whitening.whitened_components(rows(x[:2])).count() == 0
    assert whitening.whitened_components(rows(x).where("id < 0")).count() == 0
