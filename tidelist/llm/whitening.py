"""Whitening of vectors by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix. A pass over them adds up the products of every two dimensions (the Gram
matrix) per partition; Spark adds the partitions' sums. Its Cholesky factor R makes the rows nearly orthonormal
when they are solved against it. The first pass shifts the diagonal, so that the factor exists however unlike the dimensions
are; further passes over the solved rows repair what the shift and rounding left. The product of all factors has the
singular values and right singular vectors of the whole matrix, so the components come from it. Squaring
the data only once, as plain covariance does, would lose half of the digits of small components.

Only matrices of dimensions by dimensions reach the Spark driver.

Vectors of whole numbers are centred exactly, before anything is rounded, so a large common offset does no harm.

Defined results: vectors that are null, empty, or hold null or non-finite entries have no part in the fit and get null. So do
vectors of another length than most have. Dimensions that others determine add no component. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_PASSES = 6
SETTLED = 1e-12


def sound_vector(vector: str | Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors without nulls as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


@dataclass
class Centre:
    """Number of vectors and their sum in each dimension (whole numbers for vectors of whole numbers)."""

    n: int
    sums: list

    def take_from(self, rows: np.ndarray) -> np.ndarray:
        if rows.dtype.kind == "i":
            return (rows.astype(np.int64) * self.n - np.array(self.sums, np.int64)) / self.n
        return rows.astype(np.float64) - np.array(self.sums) / self.n


@dataclass
class Whitening:
    """Centre, components (unit vectors as columns, by falling variance) and the variance along each."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> list[float]:
        """Share of the total variance that each component has."""
        return (self.variances / self.total_variance).tolist()

    def whitened(self, vector: str | Column) -> Column:
        """Coordinates along the components, each with variance 1 over the fitted vectors; null for unsound vectors."""
        vector = F.col(vector) if isinstance(vector, str) else vector
        centre, project = self.centre, self.components / np.sqrt(self.variances)
        dims, kept = project.shape

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def apply(vectors: pa.Array) -> pa.Array:
            known = vectors.is_valid().to_numpy(zero_copy_only=False)
            values = centre.take_from(_rows(vectors.drop_null(), dims)) @ project if known.any() else np.empty((0, kept))
            ends = np.append(0, np.cumsum(known * kept)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()), mask=pa.array(~known))

        return apply(F.when(sound_vector(vector) & (F.size(vector) == dims), vector))


def gram_matrix(vectors: DataFrame, dims: int, centre: Centre | None = None, solve: np.ndarray | None = None) -> np.ndarray:
    """Sum of the products of every two dimensions over the only column of ``vectors``, centred and solved against ``solve`` first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = _rows(batch.column(0), dims)
            rows = centre.take_from(rows) if centre else rows
            rows = np.linalg.solve(solve.T, rows.T).T if solve is not None else rows
            total += rows.T @ rows
        i, j = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros((dims, dims))
    for i, j, value in vectors.mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value
    return out


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor; the diagonal is shifted by what rounding can have taken from it, if asked or needed."""
    dims = len(gram)
    shift = 11 * (n * dims + dims * (dims + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass  # dimensions depend on each other
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(dims)).T


def centre_of(vectors: DataFrame, vector: str) -> Centre | None:
    """Centre of the sound vectors of the most common length; None if there are none."""
    sound = vectors.where(sound_vector(vector))
    lengths = sound.groupBy(F.size(vector).alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dims").first()
    if lengths is None:
        return None
    entries = sound.where(F.size(vector) == lengths["dims"]).select(F.posexplode(vector).alias("i", "x"))
    sums = entries.groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()
    return Centre(lengths["n"], [r["s"] for r in sums])


def fit_whitening(table: DataFrame, vector: str = "embedding", most: int | None = None) -> Whitening | None:
    """Fit over all sound vectors of ``table``; at most ``most`` components are kept. None if no vector is sound."""
    centre = centre_of(table, vector)
    if centre is None:
        return None
    dims = len(centre.sums)
    rows = table.where(sound_vector(vector) & (F.size(vector) == dims)).select(F.col(vector))
    gram = gram_matrix(rows, dims, centre)
    total = np.trace(gram)
    r = np.eye(dims)
    if total > 0:
        for again in range(MOST_PASSES):
            r = _factor(gram, centre.n, shifted=again == 0) @ r
            gram = gram_matrix(rows, dims, centre, r)
            # Orthonormal rows give the identity; dimensions that depend on each other give a projection.
            if np.abs(gram @ gram - gram).max() < SETTLED * dims:
                break
    values, vectors = np.linalg.eigh(gram)  # close to 1 or 0: what the last pass left
    last = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
    _, sizes, components = np.linalg.svd(last @ r)
    kept = sizes > max(centre.n, dims) * np.finfo(float).eps * sizes[0] if total > 0 else np.zeros(dims, bool)
    kept[len(kept) if most is None else most :] = False
    components, sizes = components[kept], sizes[kept]
    signs = np.sign(components[np.arange(len(components)), np.abs(components).argmax(1)]) if len(components) else np.ones(0)
    return Whitening(centre, (components * signs[:, None]).T, sizes**2 / centre.n, total / centre.n)


def identity_error(whitened: DataFrame, column: str, n: int, kept: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    if not kept:
        return 0.0
    return float(np.abs(gram_matrix(whitened.where(F.col(column).isNotNull()).select(column), kept) / n - np.eye(kept)).max())
