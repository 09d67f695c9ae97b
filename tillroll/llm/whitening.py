"""Whitening of embedding vectors on their largest principal components.

Vectors are put on a fixed grid first, so that their moments are sums of whole numbers:
exact, and the same however rows are partitioned. Every distinct vector counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contour_eigen import largest_eigenpairs
from tillroll.session import cut_lineage

STEPS = 256  # grid steps in a unit
ROWS = 8192  # rows of a batch that are worked on at once
_LONG = 2**63
_EXACT = 2**53  # floats hold whole numbers exactly up to here


def grid_bytes(vectors: pa.Array, steps: int = STEPS) -> pa.Array:
    """Each vector on the grid, as whole numbers of the least width that holds them, behind a byte with that width.

    Null for a null vector or one with null or infinite entries or NaN. Entries beyond
    64 bits become the nearest 64-bit number.
    """
    out = []
    values = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False))
    with np.errstate(invalid="ignore"):
        grid = np.floor(values * steps)
    low, high = grid <= -float(_LONG), grid >= float(_LONG)
    whole = np.where(low | high | ~np.isfinite(values), 0, grid).astype(np.int64)
    whole[low], whole[high] = -_LONG, _LONG - 1
    good = np.isfinite(values)
    for valid, a, b in zip(vectors.is_valid().to_pylist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        if not valid or not good[a:b].all():
            out.append(None)
            continue
        part = whole[a:b]
        width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(part) or (-(1 << 8 * w - 1) <= part.min() and part.max() < 1 << 8 * w - 1))
        out.append(bytes([width]) + part.astype(f"<i{width}").tobytes())
    return pa.array(out, pa.binary())


def grid_matrix(coded: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(coded), size), np.int64)
    for row, value in zip(out, coded.to_pylist(), strict=True):
        part = np.frombuffer(value, f"<i{value[0]}", offset=1)
        row[: len(part)] = part
    return out


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS))


def _whole_product(a: np.ndarray) -> np.ndarray:
    """The exact sum of the products of all pairs of columns, as Python integers."""
    top = max(1, int(np.abs(a).max(initial=0)) if a.dtype != object else _EXACT)
    rows = _EXACT // top**2
    if rows == 0:
        return a.astype(object).T @ a.astype(object)
    total = np.zeros((a.shape[1], a.shape[1]), object)
    for at in range(0, len(a), rows):
        part = a[at : at + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


@dataclass(frozen=True)
class Whitening:
    """What turns vectors of the grid into whitened ones."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # unit eigenvectors as columns
    explained: np.ndarray

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates, one row for each vector."""
        whole = np.array([s // self.n for s in self.sums], object)
        part = np.array([s % self.n / self.n for s in self.sums])
        near = np.abs(whole).max(initial=0) < _LONG // 2 and np.abs(grid.astype(float)).max(initial=0) < _LONG // 2
        centred = (grid - whole.astype(np.int64)).astype(float) if near else (grid.astype(object) - whole).astype(float)
        return (centred - part) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """The squared distance of n times each vector from the sums; null where it passes 64 bits."""
        sums = np.array(self.sums, object)
        top = max(map(abs, self.sums), default=0) + self.n * int(np.abs(grid.astype(float)).max(initial=0))
        if top**2 * max(1, grid.shape[1]) < _LONG:
            return ((self.n * grid - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        found = ((self.n * grid.astype(object) - sums) ** 2).sum(axis=1)
        return [d if d < _LONG else None for d in found]


_HALVES = "high decimal(38,0), low decimal(38,0)"


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("high").alias("high"), F.sum("low").alias("low"))


def _joined(row: Row) -> int:
    return (int(row.high) << 64) + int(row.low)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fits on a table of distinct grid vectors in the column ``grid``, with their ``size``; None if it is empty.

    Components without variance can't be whitened and are left out. Only sums for pairs
    of dimensions reach Spark's driver.
    """
    size, n = distinct.agg(F.max("size"), F.count("*")).first()
    if not n:
        return None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in _pieces(batches):
            grid = grid_matrix(batch.column(0), size)
            total += (grid >> 32).sum(axis=0).astype(object) * (1 << 32) + (grid & 0xFFFFFFFF).sum(axis=0)
        yield _whole_numbers({"i": np.arange(size)}, total)

    rows = _added(distinct.select("grid").mapInArrow(add, f"i int, {_HALVES}"), "i").collect()
    sums = [_joined(r) for r in sorted(rows, key=lambda r: r.i)]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], object)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in _pieces(batches):
            grid = grid_matrix(batch.column(0), size)
            near = np.abs(grid.astype(float)).max(initial=0) < _LONG // 4 and np.abs(centre).max(initial=0) < _LONG // 4
            total += _whole_product(grid - centre.astype(np.int64) if near else grid.astype(object) - centre)
        yield _whole_numbers({"i": upper[0], "j": upper[1]}, total[upper])

    products = _added(distinct.select("grid").mapInArrow(multiply, f"i int, j int, {_HALVES}"), "i", "j")
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    covariance = np.zeros((size, size))
    for r in products.toLocalIterator():
        covariance[r.i, r.j] = covariance[r.j, r.i] = float(Fraction(n * _joined(r) - rest[r.i] * rest[r.j], n * n))
    values, vectors = largest_eigenpairs(covariance, components)
    real = values > size * np.finfo(float).eps * values.max(initial=0)
    trace = float(np.trace(covariance)) or 1.0
    return Whitening(n, tuple(sums), values[real], vectors[:, real], values[real] / trace)


def _whole_numbers(keys: dict[str, np.ndarray], total: np.ndarray) -> pa.RecordBatch:
    """Sums of one task in two halves, each short enough for Spark to add up."""
    halves = ([t >> 64 for t in total], [t & (1 << 64) - 1 for t in total])
    numbers = [pa.array(map(str, half), pa.string()).cast(pa.decimal128(38, 0)) for half in halves]
    return pa.RecordBatch.from_arrays([*(pa.array(k, pa.int32()) for k in keys.values()), *numbers], names=[*keys, "high", "low"])


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at most, in any entry."""
    k, size = len(model.values), len(model.sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in _pieces(batches):
            rows = model.project(grid_matrix(batch.column(0), size))
            rows = np.column_stack([rows, np.ones(len(rows))])
            total += rows.T @ rows
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.reshape(-1))], names=["i", "j", "total"])

    total = np.zeros((k + 1, k + 1))
    for r in distinct.select("grid").mapInArrow(multiply, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r.i, r.j] = r.total
    mean = total[:k, k] / model.n
    return float(np.abs(total[:k, :k] / model.n - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, steps: int = STEPS) -> DataFrame:
    """One row for each vector and component: (key, component, n, deviation, whitened, explained, identity_error).

    Rows whose vector is null or has null or infinite entries or NaN are left out. Repeated
    rows each have their rows in the result but count once in the fit, and a null key stays
    null. Vectors of different lengths are filled up with zeros. A table without vectors, or
    with one distinct vector, gives no rows, as nothing varies. Other columns are dropped.
    """
    schema = vectors.select(key).schema

    def put_on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            yield pa.RecordBatch.from_arrays([grid_bytes(batch.column(0), steps), pc.list_value_length(batch.column(0))], names=["grid", "size"])

    distinct = cut_lineage(vectors.select(vector).mapInArrow(put_on_grid, "grid binary, size int").where("grid is not null").distinct(), "grid-vectors")
    model = fit_whitening(distinct, components)
    out = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or len(model.values) == 0:
        return vectors.sparkSession.createDataFrame([], f"`{key}` {schema[0].dataType.simpleString()}, {out}")
    error, k, size = identity_error(distinct, model), len(model.values), len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            coded = grid_bytes(batch.column(1), steps)
            there = pc.indices_nonzero(coded.is_valid())
            grid = grid_matrix(coded.take(there), size)
            repeat = np.repeat(np.arange(len(grid)), k)
            columns = [
                batch.column(0).take(there).take(pa.array(repeat)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(len(repeat), model.n)),
                pa.array(model.deviations(grid), pa.int64()).take(pa.array(repeat)),
                pa.array(model.project(grid).reshape(-1)),
                pa.array(np.tile(model.explained, len(grid))),
                pa.array(np.full(len(repeat), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(key, vector).mapInArrow(project, f"`{key}` {schema[0].dataType.simpleString()}, {out}")


def document_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four largest whitened components of every embedding, to compare vectors by distances that no single direction rules."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
