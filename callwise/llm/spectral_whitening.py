"""Whiten embeddings along their principal components.

Spark sums the vectors and their centred products; the covariance that results is
as small as the vectors are wide.  Its components come from spectral
divide-and-conquer: the polar factor of the shifted covariance tells the
directions above the shift from those below it, and each side is divided again.
The components are then sent to all tasks, which project the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components below this share of the greatest variance are rounding noise.
NOISE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by dynamically weighted
    Halley steps: eigenvalues turn into 1 or -1, eigenvectors stay."""
    x, low, eye = a / np.linalg.norm(a), 1e-17, np.eye(len(a))
    while abs(1 - low) > 1e-15:
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        s = np.sqrt(1 + d)
        p = s + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * s)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:len(a)] @ basis[len(a):].T
        low = min(1.0, low * (p + q * square) / (1 + r * square))
    return (x + x.T) / 2


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below a shift between the
    eigenvalues; None when all of them are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size))
    if spread <= 1e-15 * size * max(abs(mean), np.finfo(float).tiny):
        return None
    for shift in (np.median(np.diag(a)), *(mean + spread * step / size for step in (0, 1e-3, -1e-3, 1e-2, -1e-2))):
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10:
            start = above @ np.random.default_rng(size).standard_normal((size, rank))
            basis, _ = np.linalg.qr(above @ np.linalg.qr(start)[0], mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def components_of(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, greatest first, and unit eigenvectors as columns."""
    values, vectors = np.zeros(len(a)), np.zeros_like(a)
    parts, done = [np.eye(len(a))] if len(a) else [], 0
    while parts:
        basis = parts.pop()
        inside = basis.T @ a @ basis
        inside = (inside + inside.T) / 2
        halves = _halves(inside) if len(inside) > 1 else None
        if halves:
            parts += [basis @ half for half in halves]
        else:
            upto = done + len(inside)
            values[done:upto], vectors[:, done:upto] = np.diag(inside), basis
            done = upto
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; one that is shorter ends in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def vector_sums(df: DataFrame, vec_col: str) -> tuple[int, list]:
    """Number of vectors and the sum in each dimension, exact for whole numbers."""
    kind = "bigint" if df.schema[vec_col].dataType.elementType == T.LongType() else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            width = int(sizes.max(initial=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, width)), pa.array(np.append(len(sizes), np.zeros(width, np.int64))),
                 pa.array(np.append(0, matrix(batch.column(0), width).sum(axis=0)), pa.int64() if kind == "bigint" else pa.float64())],
                names=["dimension", "n", "total"])

    sums = (df.select(vec_col).mapInArrow(run, f"dimension bigint, n bigint, total {kind}")
            .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect())
    return (sums[0]["n"], [r["total"] for r in sums[1:]]) if sums else (0, [])


def covariance(df: DataFrame, vec_col: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors, centred before they are multiplied.  Each task
    sends one matrix, which is summed row by row."""
    width = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["dimension", "products"])

    def add(rows: pa.Table) -> pa.Table:
        total = matrix(rows.column(1).combine_chunks(), width).sum(axis=0)
        return pa.table({"dimension": rows.column(0)[:1], "products": pa.array([total], pa.list_(pa.float64()))})

    kind = "dimension bigint, products array<double>"
    rows = df.select(vec_col).mapInArrow(run, kind).groupBy("dimension").applyInArrow(add, kind).collect()
    return np.array([r["products"] for r in sorted(rows, key=lambda r: r["dimension"])]).reshape(width, width) / max(n, 1)


@dataclass
class Whitening:
    """``n`` vectors with the dimensions' ``sums``; each column of ``vectors`` is a
    component with a variance in ``variances`` and its share in ``explained``."""

    n: int
    sums: list
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def apply(self, df: DataFrame, keep: list[str], vec_col: str) -> DataFrame:
        """``keep`` columns and ``whitened``, the vector's value along each component."""
        mean, project = np.array(self.sums, np.float64) / max(self.n, 1), self.vectors / np.sqrt(self.variances)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                white = (matrix(batch.column(len(keep)), len(mean)) - mean) @ project
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(list(white), pa.list_(pa.float64()))], names=[*keep, "whitened"])

        schema = T.StructType([df.schema[c] for c in keep]).add("whitened", T.ArrayType(T.DoubleType()))
        return df.select(*keep, vec_col).mapInArrow(run, schema)


def fit_whitening(df: DataFrame, vec_col: str, most: int | None = None) -> Whitening:
    """Fit to all vectors of ``df``, which hold no nulls and only finite numbers.

    Up to ``most`` components are kept, by falling variance; directions in which
    the vectors do not differ are none.  Without vectors there are no components.
    A vector shorter than the longest counts as ending in zeros.
    """
    n, sums = vector_sums(df, vec_col)
    values, vectors = components_of(covariance(df, vec_col, np.array(sums, np.float64) / max(n, 1), n))
    kept = (values > NOISE * values.max(initial=0)).nonzero()[0][:most]
    return Whitening(n, sums, values[kept], vectors[:, kept], values[kept] / max(values.sum(), np.finfo(float).tiny))


def identity_error(model: Whitening, df: DataFrame, vec_col: str) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    size = len(model.variances)
    spread = covariance(model.apply(df, [], vec_col), "whitened", np.zeros(size), model.n)
    return float(np.abs(spread - np.eye(size)).max(initial=0))
