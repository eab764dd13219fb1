"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the eigenvalues and eigenvectors of its rows' scatter and updates
them by centred rows: each changes the scatter by a matrix of rank one, so the new
eigenvalues are the roots of a secular equation. A block of many rows is first
reduced to the few rows of its triangular factor, which have the same scatter. The
tasks' spectra are merged by rank-one updates too. A last pass over all rows measures
the covariance in the basis found and solves it there (Rayleigh-Ritz), which removes
what rounding left.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import map_batches, staged
from salescast.llm.vectors import number_matrix

COMPONENTS = 8
#: Rows that enter a spectrum together.
BLOCK_ROWS = 4096
#: Spectra merged by one task at a time.
MERGE_WIDTH = 16
_EPS = np.finfo(float).eps
_SPECTRUM_DDL = "id long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(weights / (poles - x)) = 0, one above each pole, and the differences pole - root.

    Each root is sought as its distance from the nearer pole, which keeps the
    differences accurate. Steps follow the equation's two neighbouring poles and
    fall back to halving the interval.
    """
    total = weights.sum()
    upper = np.append(poles[1:], poles[-1] + total)
    half = (upper - poles) / 2
    with np.errstate(all="ignore"):
        left = 1 + (weights[:, None] / (poles[:, None] - (poles + half))).sum(axis=0) >= 0
        left[-1] = True
        origin = np.where(left, poles, upper)
        low, high = np.where(left, 0, -half), np.where(left, half, 0)
        high[-1] = total
        shifted, beyond = poles[:, None] - origin, upper - origin
        below = np.tri(len(poles)).T
        x = (low + high) / 2
        for _ in range(60):
            apart = shifted - x
            terms = weights[:, None] / apart
            value = 1 + terms.sum(axis=0)
            if (np.abs(value) <= len(poles) * _EPS * (1 + np.abs(terms).sum(axis=0))).all():
                break
            terms /= apart
            slope = terms.sum(axis=0)
            lower_slope = np.einsum("ji,ji->i", terms, below)
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            a, b = np.diagonal(apart), beyond - x
            c = value - a * lower_slope - b * (slope - lower_slope)
            p, q = (a + b) * value - a * b * slope, a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            x = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
    return origin + x, shifted - x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after ``weight * outer(direction, direction)`` is added.

    Eigenvectors that the direction hardly meets stay as they are (deflation). Of
    nearly equal eigenvalues all vectors but one are first turned away from it.
    """
    z = direction @ vectors
    length = float(np.sqrt(z @ z))
    tolerance = 8 * _EPS * max(float(np.abs(values).max()), weight * length * length)
    if weight * length * length <= tolerance:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    ends = np.flatnonzero(np.diff(values, append=np.inf) > tolerance) + 1
    starts = np.append(0, ends[:-1])
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        mirror = z[start:end].copy()
        norm = np.copysign(np.sqrt(mirror @ mirror), mirror[-1])
        mirror[-1] += norm
        if norm:
            group = vectors[:, start:end]
            group -= np.outer(group @ mirror, mirror * (2 / (mirror @ mirror)))
            z[start:end] = 0
            z[end - 1] = -norm
    live = np.flatnonzero(weight * length * np.abs(z) > tolerance)
    poles = values[live]
    roots, apart = _secular_roots(poles, weight * z[live] ** 2)
    # The direction for which these roots are exact makes the new vectors orthogonal.
    gaps = poles[:, None] - poles
    row, column = np.indices(gaps.shape)
    other = np.where(column < row, gaps, np.append(gaps[:, 1:], -np.ones((len(poles), 1)), axis=1))
    exact = np.copysign(np.sqrt(np.abs((apart / other).prod(axis=1))), z[live])
    turn = exact[:, None] / apart
    turn /= np.sqrt((turn * turn).sum(axis=0))
    values[live], vectors[:, live] = roots, vectors[:, live] @ turn
    if (values[1:] < values[:-1]).any():
        order = np.argsort(values, kind="stable")
        values, vectors = values[order], vectors[:, order]
    return values, vectors


class Spectrum:
    """Number and exact sums of the rows seen, and the eigendecomposition of their scatter around the mean."""

    def __init__(self, width: int):
        self.n, self.sums = 0, np.zeros(width, np.int64)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def _absorb(self, n: int, sums: np.ndarray, directions: np.ndarray, weights: np.ndarray) -> None:
        """Takes in ``n`` rows with the given sums, whose scatter is that of the weighted ``directions``."""
        if self.n:
            directions = np.vstack([sums / n - self.sums / self.n, directions])
            weights = np.append(self.n * n / (self.n + n), weights)
        for direction, weight in zip(directions, weights):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, direction, weight)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Adds rows by one update each, or, if they outnumber their components, by one for each row of a triangular matrix of equal scatter."""
        if len(rows):
            sums = rows.sum(axis=0)
            centred = rows - sums / len(rows)
            if len(centred) > centred.shape[1]:
                centred = np.linalg.qr(centred, mode="r")
            self._absorb(len(rows), sums, centred, np.ones(len(centred)))

    def merge(self, other: Spectrum) -> None:
        if other.n:
            self._absorb(other.n, other.sums, other.vectors.T, np.maximum(other.values, 0))

    def as_batch(self, id: int) -> pa.RecordBatch:
        columns = [[id], [self.n], [self.sums], [self.values], [self.vectors.ravel()]]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n", "sums", "eigenvalues", "eigenvectors"])

    @classmethod
    def of(cls, row: dict) -> Spectrum:
        out = cls(len(row["sums"]))
        out.n, out.sums, out.values = row["n"], np.array(row["sums"], np.int64), np.array(row["eigenvalues"])
        out.vectors = np.array(row["eigenvectors"]).reshape(len(out.sums), -1)
        return out


def incremental_spectrum(vectors: DataFrame, width: int, merge_width: int = MERGE_WIDTH) -> Spectrum:
    """The spectrum of all rows of ``vectors`` (vector array<long>), of at most ``width`` components each.

    Tasks' spectra are merged ``merge_width`` at a time until one is left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(width)
        for batch in batches:
            rows = number_matrix(batch.column(0), width)
            for at in range(0, len(rows), BLOCK_ROWS):
                spectrum.add(rows[at : at + BLOCK_ROWS])
        if spectrum.n:
            yield spectrum.as_batch(TaskContext.get().partitionId())

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, group = Spectrum(width), 0
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                group = row["id"] // merge_width
                spectrum.merge(Spectrum.of(row))
        yield spectrum.as_batch(group)

    spectra = staged(map_batches(vectors.select("vector"), run, _SPECTRUM_DDL), "spectra")
    while spectra.count() > 1:
        spectra = staged(spectra.groupBy(F.floor(F.col("id") / merge_width)).applyInArrow(merged, _SPECTRUM_DDL), "spectra")
    found = spectra.first()
    return Spectrum.of(found.asDict()) if found else Spectrum(width)


def _covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the centred rows of ``vectors`` in the coordinates that ``basis`` gives them, summed by cell."""
    known = vectors.sparkSession.sparkContext.broadcast((mean, basis))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, basis = known.value
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            projected = (number_matrix(batch.column(0), len(mean)) - mean) @ basis
            total += projected.T @ projected
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = map_batches(vectors.select("vector"), run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros((basis.shape[1], basis.shape[1]))
    out.flat[np.asarray(cells["cell"])] = np.asarray(cells["total"]) / n
    return out


class Whitening(NamedTuple):
    """What maps rows to uncorrelated components of variance 1, strongest first."""

    n: int
    sums: np.ndarray
    #: One column per component: the unit eigenvector over the component's standard deviation.
    basis: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: np.ndarray
    #: Largest entry by which the whitened rows' covariance differs from the identity.
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fits the whitening to all rows of ``vectors`` (vector array<long>: whole numbers, none null).

    There are fewer components if the rows vary in fewer directions.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    spectrum = incremental_spectrum(vectors, width)
    if not spectrum.n or not width:
        return Whitening(spectrum.n, spectrum.sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    mean = spectrum.sums / spectrum.n
    basis, _ = np.linalg.qr(spectrum.vectors[:, ::-1])
    values, turn = np.linalg.eigh(_covariance(vectors, mean, basis, spectrum.n))
    chosen = np.flatnonzero(values > width * _EPS * values[-1])[::-1][:components]
    basis = basis @ turn[:, chosen] / np.sqrt(values[chosen])
    error = np.abs(_covariance(vectors, mean, basis, spectrum.n) - np.eye(len(chosen))).max(initial=0.0)
    return Whitening(spectrum.n, spectrum.sums, basis, values[chosen] / values.sum(), float(error))


def _squared_deviations(rows: np.ndarray, whitening: Whitening) -> list[int | None]:
    """Exact sums of (n x - S)^2 over the components; null beyond 64 bits."""
    size = whitening.n * int(np.abs(rows).max(initial=0)) + int(np.abs(whitening.sums).max(initial=0))
    exact = np.int64 if rows.shape[1] * size * size < 2**63 else object
    apart = rows.astype(exact) * whitening.n - whitening.sums.astype(exact)
    return [x if x < 2**63 else None for x in (apart * apart).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row of ``vectors`` (vec_id, embedding array<long>) in up to ``components`` whitened components.

    One row per input row and component, numbered from 1 by falling variance:
    ``whitened`` value, the share of variance ``explained``, the number ``n`` of
    rows, ``deviation`` (squared distance from the mean, times n squared; null
    beyond 64 bits) and the fit's ``identity_error``. Rows whose vector is null
    or holds a null take no part; short vectors count as filled up with zeros;
    repeated rows count each; rows that are all equal, or none, give no components.
    """
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", F.isnotnull)).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>").alias("vector"))
    fitted = fit_whitening(usable, components)
    known = vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = known.value
        found = len(fit.explained)
        for batch in batches:
            rows = number_matrix(batch.column(1), len(fit.sums))
            whitened = (rows - fit.sums / fit.n) @ fit.basis
            row = np.repeat(np.arange(len(rows)), found)
            columns = {
                "vec_id": batch.column(0).take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(row), fit.n)),
                "deviation": pa.array(_squared_deviations(rows, fit), pa.int64()).take(pa.array(row)),
                "whitened": pa.array(whitened.ravel()),
                "explained": pa.array(np.tile(fit.explained, len(rows))),
                "identity_error": pa.array(np.full(len(row), fit.identity_error)),
            }
            yield pa.record_batch(columns)

    return map_batches(usable, run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
