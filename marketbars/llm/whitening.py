"""Whiten embedding vectors: their leading principal components, uncorrelated and of equal spread.

Vectors are rounded down to whole steps, so that sums are exact and equal vectors are
found. Components are fitted to each distinct vector once: Spark adds up the covariance,
a matrix of a fixed size however many vectors there are, and the fitted directions are
broadcast to whiten every row.

The covariance is taken apart by spectral divide and conquer. Shifted by a value amid its
eigenvalues, its polar factor (by dynamically weighted Halley iterations, QDWH) has the
eigenvalues 1 and -1, and so gives projectors on the directions of more and of less
variance than the shift. Each half is split again, until single directions are left.

Vectors of different lengths are fitted apart. Vectors that are null or empty, or hold null, NaN
or infinite entries, give no rows; an empty table gives none either. Repeated rows are
whitened each, and weigh nothing more in the fit. A component without any variance (of
few or flat vectors) has a null whitened value. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import written

STEPS = 256  # of one unit
LARGEST = 2.0**31 - 1  # entries beyond this many steps count as this many
SOUND = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


@dataclass(frozen=True)
class Whitening:
    """The fit for vectors of one length: ``n`` distinct vectors, their sums, and the leading components."""

    n: int
    sums: np.ndarray  # of each dimension
    axes: np.ndarray  # a component in each column, scaled to a variance of 1; NaN if it has none
    explained: np.ndarray  # each component's share of the whole variance
    error: float = 0.0  # how far the covariance of whitened vectors is from the identity, at most

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.n) @ self.axes

    def deviation(self, steps: np.ndarray) -> list[int]:
        """The squared distance of each vector from the mean, times the square of ``n``, exactly."""
        reach = float(self.n) * np.abs(steps).max(initial=0) + float(np.abs(self.sums).max())
        kind = np.int64 if reach**2 * len(self.sums) < 2.0**62 else object
        return ((self.n * steps.astype(kind) - self.sums.astype(kind)) ** 2).sum(axis=1).tolist()


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of the symmetric matrix ``a``: the same eigenvectors, with eigenvalues 1 and -1."""
    x = a / np.linalg.norm(a)
    low = np.finfo(float).eps / len(a)  # no smaller singular value counts
    eye = np.eye(len(a))
    last = False
    while not last:
        last = low > 1 - 1e-6  # errors shrink to their third power: this step leaves none
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
    return x


def components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of the symmetric matrix ``a``, falling, and their eigenvectors as columns."""
    tolerance = 4 * len(a) * np.finfo(float).eps * np.linalg.norm(a)

    def split(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Eigenvectors of ``part``, the matrix within the span of ``basis``, greatest first."""
        size = len(part)
        middle = np.trace(part) / size  # some eigenvalues lie on each side, unless all are equal
        spread = part - middle * np.eye(size)
        if size == 1 or np.linalg.norm(spread) <= tolerance:
            return list(basis.T[:wanted])
        start = np.random.default_rng(size).normal(size=(size, size))
        for step in range(8):  # a shift that meets an eigenvalue doesn't split cleanly: try one beside it
            sign = polar(spread - np.eye(size) * step * 0.01 * np.linalg.norm(spread) / size)
            upper = round((size + np.trace(sign)) / 2)
            projected = (start + sign @ start) / 2
            for _ in range(2):
                turned, _ = np.linalg.qr(projected[:, :upper], mode="complete")
                projected = (turned + sign @ turned) / 2
            high, low = turned[:, :upper], turned[:, upper:]
            if 0 < upper < size and np.linalg.norm(high.T @ part @ low) <= tolerance:
                break
        else:
            return list(basis.T[:wanted])
        found = split(high.T @ part @ high, basis @ high, wanted)
        return found + (split(low.T @ part @ low, basis @ low, wanted - len(found)) if len(found) < wanted else [])

    vectors = np.stack(split(a, np.eye(len(a)), count), axis=1)
    return np.einsum("ij,ik,kj->j", vectors, a, vectors), vectors


def _rounded(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``size`` and ``steps`` (little-endian 32-bit integers) of each sound vector."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            steps = np.clip(np.floor(STEPS * values), -LARGEST, LARGEST).astype("<i4")
            ends = np.concatenate([[0], np.cumsum(4 * batch["size"].to_numpy())]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(steps)])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["size"], packed], names=["vec_id", "size", "steps"])

    sound = vectors.select("vec_id", "embedding").where(SOUND).withColumn("size", F.size("embedding"))
    return sound.select("vec_id", "size", "embedding").mapInArrow(pack, "vec_id long, size int, steps binary")


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows whose vectors have one length, with their vectors as the rows of a matrix."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes).tolist():
            some = batch.filter(pa.array(sizes == size))
            yield size, some, np.frombuffer(b"".join(some["steps"].to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _totals(distinct: DataFrame, part: Callable[[int, np.ndarray], np.ndarray], kind: type) -> dict[int, np.ndarray]:
    """For each length, the sum of the matrices that ``part`` makes of its vectors.

    Every task adds up its own; their rows are then added up apart, each by one task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for size, _, steps in _by_size(batches):
            sums[size] = sums.get(size, 0) + part(size, steps)
        for size, total in sums.items():
            rows = [row.astype(kind).tobytes() for row in total]
            yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(rows), pa.int32()), "row": pa.array(range(len(rows)), pa.int32()), "total": pa.array(rows, pa.binary())})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(row.as_buffer(), kind) for batch in batches for row in batch["total"])
        yield pa.RecordBatch.from_arrays([pa.array([k.as_py()], pa.int32()) for k in key] + [pa.array([total.tobytes()], pa.binary())], names=["size", "row", "total"])

    schema = "size int, row int, total binary"
    found: dict[int, list[np.ndarray]] = {}
    for row in distinct.mapInArrow(add, schema).groupBy("size", "row").applyInArrow(merge, schema).orderBy("size", "row").collect():
        found.setdefault(row["size"], []).append(np.frombuffer(row["total"], kind))
    return {size: np.array(rows) for size, rows in found.items()}


def fit_whitening(vectors: DataFrame, count: int = 4) -> dict[int, Whitening]:
    """The leading ``count`` components of ``vectors`` (``vec_id``, ``embedding``), for each length of vectors."""
    distinct = written(_rounded(vectors).select("size", "steps").distinct(), "distinct-vectors")
    sums = _totals(distinct, lambda size, x: np.concatenate([[len(x)], x.sum(axis=0)])[None], np.int64)
    counts, sums = {size: int(x[0, 0]) for size, x in sums.items()}, {size: x[0, 1:] for size, x in sums.items()}

    def products(size: int, steps: np.ndarray) -> np.ndarray:
        centred = steps - sums[size] / counts[size]
        return centred.T @ centred

    fits = {}
    for size, total in _totals(distinct, products, np.float64).items():
        covariance = total / counts[size]
        variances, axes = components(covariance, count)
        flat = variances <= 4 * size * np.finfo(float).eps * np.trace(covariance)
        axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes.T))] < 0, -1, 1)
        scaled = axes / np.sqrt(np.where(flat, np.nan, variances))
        fits[size] = Whitening(counts[size], sums[size], scaled, np.where(flat, 0, variances) / (np.trace(covariance) or 1))

    means = {size: x[0] / counts[size] for size, x in _totals(distinct, lambda size, x: fits[size].apply(x).sum(axis=0)[None], np.float64).items()}

    def whitened_products(size: int, steps: np.ndarray) -> np.ndarray:
        centred = fits[size].apply(steps) - means[size]
        return centred.T @ centred

    for size, total in _totals(distinct, whitened_products, np.float64).items():
        off = np.abs(total / counts[size] - np.eye(len(total)))
        fits[size] = replace(fits[size], error=float(np.nanmax(off, initial=0)))
    return fits


def whiten(vectors: DataFrame, fits: dict[int, Whitening]) -> DataFrame:
    """A row for each of ``vectors`` and each component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance of the rounded vector from the mean, times the
    square of ``n``, the number of distinct vectors. Vectors of a length without a fit give no rows.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fits)  # a few numbers for each dimension

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, rows, steps in _by_size(batches):
            fit = shared.value.get(size)
            if fit is None:
                continue
            count = len(fit.explained)
            each = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": rows["vec_id"].take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    "n": pa.array(np.full(len(each), fit.n)),
                    "deviation": pa.array(fit.deviation(steps), pa.decimal128(38, 0)).take(pa.array(each)),
                    "whitened": pa.array(fit.apply(steps).ravel(), from_pandas=True),
                    "explained": pa.array(np.tile(fit.explained, len(rows))),
                }
            )

    return _rounded(vectors).mapInArrow(run, WHITENED)
