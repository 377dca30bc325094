"""Whiten embeddings: rotate and scale them to uncorrelated components of variance one.

Squaring a matrix to get its covariance loses half of the digits. Shifted
CholeskyQR keeps them: each pass over the rows sums their Gram matrix, whose
Cholesky factor R (of a slightly shifted matrix, so that it always exists)
makes the rows nearly orthogonal by triangular solves; the next pass measures
what is left of the correlation and mends it. The product of all factors is the
R of the centred rows' QR decomposition, and its singular vectors and values are
the components and their spread. Only matrices as wide as a vector reach the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm import vectors as V
from pedalflow.llm.scratch import saved

#: Gram passes over the rows: one to bring them near, two to orthogonalise them fully.
PASSES = 3

#: Components returned at most.
COMPONENTS = 16

#: Share of all variance below which a component is rounding noise of vectors that do not vary in that direction.
NOISE = 1e-20


@dataclass
class Centre:
    """The mean of whole-number vectors, kept exactly: sums over `n` rows, split into whole numbers near the mean and the rest."""

    n: int
    sums: np.ndarray

    def __post_init__(self):
        self.base = (2 * self.sums + self.n) // (2 * self.n)
        self.rest = self.sums - self.n * self.base

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean, with a relative error as small as a double allows."""
        return (x - self.base).astype(np.float64) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums over the dimensions of (n * x - sums) squared; null if one is beyond a long."""
        near = x - self.base
        most = int(np.abs(near).max(initial=0)) * self.n + int(np.abs(self.rest).max(initial=0))
        kind = np.int64 if most * most * x.shape[1] < 2**63 else object
        found = ((near.astype(kind) * self.n - self.rest.astype(kind)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in found]


@dataclass
class Whitening:
    """A fitted whitening: `directions` are the unit components in columns, `variances` falling."""

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.directions / np.sqrt(self.variances)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in V.parts(batches, "x"):
        x = V.matrix(batch.column("x"))
        total = total + np.append(x.sum(axis=0), len(x))
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])


def _products(transform: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in V.parts(batches, "x"):
            q = transform(V.matrix(batch.column("x")))
            total = total + q.T @ q
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])
    return run


def gram(rows: DataFrame, transform: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The Gram matrix of transformed vectors, summed in every task before it is shuffled."""
    cells = rows.select("x").mapInArrow(_products(transform), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width * width)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(width, width)


def shifted_cholesky(products: np.ndarray) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, shifted by as little as lets it exist."""
    shift = np.finfo(float).eps * len(products) * np.trace(products)
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift *= 10


def _orthogonal(centre: Centre, factors: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    def transform(x: np.ndarray) -> np.ndarray:
        q = centre.centred(x).T
        for r in factors:
            q = np.linalg.solve(r.T, q)
        return q.T
    return transform


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every row of `rows` (x: vectors of whole numbers, all of one length); None without rows.

    Directions without variance are left out, so there can be fewer components
    than asked for. Each component's largest entry is positive.
    """
    cells = {r["cell"]: r["value"] for r in rows.select("x").mapInArrow(_sums, "cell long, value long")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect()}
    if not cells:
        return None
    *sums, n = (cells[k] for k in range(len(cells)))
    centre, width = Centre(n, np.array(sums, np.int64)), len(sums)
    factors, product = [], np.eye(width)
    for _ in range(PASSES):
        products = gram(rows, _orthogonal(centre, factors), width)
        if not products.any():  # all vectors are equal
            return Whitening(centre, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
        factors.append(shifted_cholesky(products))
        product = factors[-1] @ product
    _, spread, directions = np.linalg.svd(product)
    variances = spread**2 / n
    kept = np.flatnonzero(variances > NOISE * variances.sum())[:components]
    directions = directions[kept].T
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    return Whitening(centre, directions, variances[kept], variances[kept] / variances.sum())


def _whitened(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.parts(batches, "x"):
            x = V.matrix(batch.column("x"))
            flat = model.project(x)
            whole = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.centre.deviations(x), pa.int64()), whole],
                                             ["id", "deviation", "whitened"])
    return run


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Each row of `rows` (id, x) as id, deviation (see `Centre.deviations`) and whitened, an array of its components."""
    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(_whitened(model), f"id {kind}, deviation long, whitened array<double>")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    width = len(model.variances)
    return float(np.abs(gram(rows, model.project, width) / model.centre.n - np.eye(width)).max(initial=0))


def whitened_components(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all `rows` (id, x), fitted on each distinct vector once.

    x holds whole numbers; all vectors have one length and no null entry. Returns
    per row and component id, component (from 1, by falling variance), n (the
    vectors fitted on), deviation (see `Centre.deviations`), whitened, explained
    (the component's share of all variance) and identity_error (see there).
    Repeated rows are each returned. An empty table, or one whose vectors are
    all equal, has no components and gives no rows.
    """
    kind = rows.schema["id"].dataType.simpleString()
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], f"id {kind}, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    return whiten(rows, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(model.centre.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(fit, model)).alias("identity_error"))
