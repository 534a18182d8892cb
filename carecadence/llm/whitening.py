"""Whitening of embeddings from exact variances.

Entries are scaled to whole numbers, so all sums are exact in whatever order executors add
them. The polarisation identity gives every covariance from variances alone:
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. So one pass squares the centred values of each
dimension and of each sum of two dimensions, and the driver assembles the matrix, whose size
depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.llm.common import col, shared_folder

#: Entries become whole multiples of 1 / SCALE.
SCALE = 256
#: Rows with an entry of this size or more are left out like non-finite ones.
LARGEST = float(1 << 31)
LONG = 1 << 63


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, totals: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact column sums of what ``totals`` makes of each batch of vectors, added up by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if len(batch):
                own = totals(_matrix(batch["x"])).astype(object)
                sums = own if sums is None else sums + own
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(
                [Decimal(int(v)) for v in sums], pa.decimal128(38, 0))], ["at", "total"])

    rows = (vectors.select("x").mapInArrow(add, "at long, total decimal(38,0)")
                   .groupBy("at").agg(F.sum("total").cast("string").alias("total")).collect())
    return [int(total) for _, total in sorted((r["at"], r["total"]) for r in rows)]


def _squares(middle: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of (x_a + x_b)^2 for a < b, of x_a^2, and of x_a, of values centred on ``middle``.

    Whole numbers as centres keep the squares small and exact; what they are off the mean is
    corrected from the last sums.
    """
    def totals(x: np.ndarray) -> np.ndarray:
        x = x - middle
        if 4 * int(np.abs(x).max(initial=0)) ** 2 * len(x) >= LONG:
            x = x.astype(object)
        pairs = [((x[:, a + 1:] + x[:, a:a + 1]) ** 2).sum(axis=0) for a in range(x.shape[1] - 1)]
        return np.concatenate([*pairs, (x ** 2).sum(axis=0), x.sum(axis=0)])

    return totals


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with column ``sums``; leading ``eigenvalues``, with their unit vectors as columns."""
    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean on each component, in units of its deviation; NaN where nothing varies."""
        with np.errstate(divide="ignore", invalid="ignore"):
            varies = self.eigenvalues > 1e-12 * max(self.trace, 1e-300)
            return np.where(varies, self.centred(x).astype(np.float64) / self.n @ self.vectors / np.sqrt(np.abs(self.eigenvalues)), np.nan)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, in whole numbers of any size."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in self.sums)
        if x.shape[1] * largest ** 2 < LONG:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Exact covariance of the distinct vectors ``x`` and its leading eigenvectors; none without rows."""
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0))
    middle, dims = np.array([s // n for s in sums]), len(sums)
    totals = _summed(vectors, _squares(middle))
    pairs, own, off = totals[:-2 * dims], totals[-2 * dims:-dims], totals[-dims:]
    variance = [n * q - s * s for q, s in zip(own, off, strict=True)]
    matrix, at = np.diag([v / n ** 2 for v in variance]), iter(pairs)
    for a in range(dims):
        for b in range(a + 1, dims):
            of_sum = n * next(at) - (off[a] + off[b]) ** 2
            matrix[a, b] = matrix[b, a] = (of_sum - variance[a] - variance[b]) / (2 * n ** 2)
    values, unit = np.linalg.eigh(matrix)
    first = slice(None, -1 - min(components, dims), -1)
    return Whitening(n, np.array(sums, object), values[first], unit[:, first], sum(variance) / n ** 2)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    k = len(model.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                z = model.apply(_matrix(batch["x"]))
                sums += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(sums.ravel())], ["at", "total"])

    rows = (vectors.select("x").mapInArrow(products, "at long, total double")
                   .groupBy("at").agg(F.sum("total").alias("total")).collect())
    found = np.array([total for _, total in sorted(map(tuple, rows))]).reshape(k, k) / model.n
    return float(np.abs(found - np.eye(k)).max())


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Leading whitened coordinates of every usable vector.

    Returns one row (vec_id, component, n, deviation, whitened, explained, identity_error) per
    usable row and component. The fit counts each distinct vector once, ``n`` in all.
    ``deviation`` is the exact squared distance from the mean, times n squared, in units of
    1 / SCALE. ``whitened`` has variance 1 over the fitted vectors; ``explained`` is the
    component's share of all variance; ``identity_error`` tells how far the whitened
    coordinates are from being uncorrelated with variance 1.

    Rows whose vector is null or empty, has a null, non-finite or huge entry, or isn't of the
    most common length (the longest of several) are left out. Where nothing varies, as with a
    single distinct vector, ``whitened`` and ``identity_error`` are NaN. Repeated rows and ids
    are answered one by one.
    """
    v = F.col("vector")
    usable = (rows.select(col(vec_id).alias("vec_id"), col(vector).alias("vector"))
                  .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(v) > 0)))
    lengths = usable.groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    scaled = usable.where(F.size("vector") == (common["dims"] if common else 0)).select(
        "vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))
    folder = shared_folder(rows.sparkSession, "whitening")
    scaled.select("x").distinct().write.parquet(folder)
    distinct = rows.sparkSession.read.parquet(folder)
    model = fit(distinct, components)
    schema = (f"vec_id {dict(scaled.dtypes)['vec_id']}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    k, error = len(model.eigenvalues), _identity_error(distinct, model)
    explained = model.eigenvalues / model.trace if model.trace else np.full(k, np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            each = np.repeat(np.arange(len(x)), k)
            far = (model.centred(x) ** 2).sum(axis=1)
            far = pa.array([Decimal(int(d)) for d in far], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.n)), far.take(pa.array(each)), pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return scaled.mapInArrow(project, schema)
