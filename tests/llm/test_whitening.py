"""Components equal those of an exact covariance, whatever the offset; odd vectors have defined results."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelist.llm.whitening import fit_whitening, identity_error


def exact_covariance(rows: np.ndarray) -> np.ndarray:
    n, sums = len(rows), [sum(c) for c in rows.T.tolist()]
    centred = [[n * x - s for x, s in zip(r, sums)] for r in rows.tolist()]
    columns = list(zip(*centred))
    return np.array([[float(Fraction(sum(a * b for a, b in zip(c, d)), n**3)) for d in columns] for c in columns])


@pytest.mark.parametrize("offset", [0, 1_000_000_000])
def test_components_of_whole_numbers_with_a_large_offset(spark, offset):
    rng = np.random.default_rng(3)
    rows = np.rint(rng.normal(size=(500, 6)) @ np.diag([900, 300, 90, 30, 9, 2]) @ rng.normal(size=(6, 6))).astype(np.int64) + offset
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())], "id int, v array<bigint>").repartition(5)
    fit = fit_whitening(table, "v")
    values, vectors = np.linalg.eigh(exact_covariance(rows))
    np.testing.assert_allclose(fit.variances, values[::-1], rtol=1e-9)
    np.testing.assert_allclose(np.abs(np.sum(fit.components * vectors[:, ::-1], 0)), 1, atol=1e-9)
    assert sum(fit.explained()) == pytest.approx(1)
    out = table.select("id", fit.whitened("v").alias("w"))
    assert identity_error(out, "w", fit.centre.n, 6) < 1e-8
    assert np.abs(np.cov(np.array([r["w"] for r in out.collect()]).T, bias=True) - np.eye(6)).max() < 1e-8


def test_dependent_constant_and_unsound_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(200, 2))
    rows = np.column_stack([base[:, 0], base[:, 1], base[:, 0] - 2 * base[:, 1], np.full(200, 7.0)]).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0], [float("inf"), 1.0, 2.0, 3.0], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "id int, v array<double>")
    fit = fit_whitening(table, "v", most=3)
    assert fit.centre.n == 200 and len(fit.variances) == 2
    out = table.select("id", fit.whitened("v").alias("w"))
    assert identity_error(out, "w", 200, 2) < 1e-9
    assert [r["id"] for r in out.where(F.col("w").isNull()).orderBy("id").collect()] == list(range(200, 206))


def test_tables_without_variance(spark):
    assert fit_whitening(spark.createDataFrame([(None,)], "v array<double>"), "v") is None
    same = spark.createDataFrame([([2, 3],)] * 4, "v array<int>")
    fit = fit_whitening(same, "v")
    assert len(fit.variances) == 0 and [r[0] for r in same.select(fit.whitened("v")).collect()] == [[]] * 4
