"""Whitening: vectors along their leading principal components, each scaled to variance one.

Entries become whole numbers first, so that sums over any number of rows are exact. Each different vector
counts once. Tasks add up sums, then centred products, one row of the covariance matrix at a time. The
matrix, whose size depends on the vectors' length alone, is solved here: Householder reflections make it
tridiagonal, counts of sign changes (Sturm) enclose the leading eigenvalues by bisection, and inverse
iteration gives their vectors, kept at right angles within clusters of close values. All rows are then
projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.text import map_slices
from eventmart.session import materialize

SCALE = 256
SLICE = 10_000
_PARTS = "position int, part binary"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that turn a symmetric matrix into them."""
    work, size, mirrors = matrix.astype(float), len(matrix), []
    for at in range(size - 2):
        mirror = work[at + 1:, at].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        mirrors.append(mirror)
        rest = work[at + 1:, at + 1:]
        image = 2 * (rest @ mirror)
        image -= (image @ mirror) * mirror
        rest -= np.outer(mirror, image) + np.outer(image, mirror)
        work[at + 1:, at] -= 2 * mirror * (mirror @ work[at + 1:, at])
    return np.diag(work).copy(), np.diag(work, -1).copy(), mirrors


def _count_below(diagonal: np.ndarray, squares: np.ndarray, bounds: np.ndarray, tiny: float) -> np.ndarray:
    """How many eigenvalues lie below each bound: the negative terms of the Sturm sequence."""
    below, term = np.zeros(len(bounds), np.int64), np.ones(len(bounds))
    for value, square in zip(diagonal, np.append(0.0, squares)):
        term = value - bounds - square / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first."""
    reach = np.append(0.0, np.abs(off)) + np.append(np.abs(off), 0.0)
    size = float(np.max(np.abs(diagonal) + reach)) or 1.0
    low, high = np.full(count, -1.1 * size), np.full(count, 1.1 * size)
    wanted = len(diagonal) - np.arange(count)  # so many values lie below a bound above the k-th largest
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low < 1e-17 * size)).all():
            return middle
        above = _count_below(diagonal, off ** 2, middle, 1e-300 + 1e-18 * size) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination that swaps neighbouring rows where the pivot is smaller."""
    size = len(diagonal)
    main, above, second, right = diagonal.copy(), np.append(off, 0.0), np.zeros(size), right.copy()
    for at in range(size - 1):
        low, low_main, low_above = off[at], main[at + 1], above[at + 1]
        if abs(low) > abs(main[at]):
            row = low, low_main, low_above
            low, low_main, low_above = main[at], above[at], second[at]
            main[at], above[at], second[at] = row
            right[at], right[at + 1] = right[at + 1], right[at]
        factor = low / (main[at] if main[at] else tiny)
        main[at + 1], above[at + 1] = low_main - factor * above[at], low_above - factor * second[at]
        right[at + 1] -= factor * right[at]
    found = np.zeros(size + 2)
    for at in reversed(range(size)):
        pivot = main[at] if abs(main[at]) > tiny else tiny
        found[at] = (right[at] - above[at] * found[at + 1] - second[at] * found[at + 2]) / pivot
    return found[:size]


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a symmetric matrix and their unit vectors, one a row."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(matrix)))
    size = float(np.abs(values).max(initial=0)) or 1.0
    start, found = np.random.default_rng(0), []
    for value in values:
        close = [vector for vector, other in zip(found, values) if abs(value - other) <= 1e-3 * size]
        vector = start.normal(size=len(matrix))
        for _ in range(5):
            vector = _solve(diagonal - value, off, vector / np.linalg.norm(vector), 1e-16 * size)
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in close:
                    vector -= (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    vectors = np.array(found)
    for at in reversed(range(len(mirrors))):
        part = vectors[:, at + 1:]
        part -= 2 * np.outer(part @ mirrors[at], mirrors[at])
    return values, vectors


def _whole(part: pa.RecordBatch) -> np.ndarray:
    column = part.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _add_up(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of the matrices that ``work`` makes of slices of vectors; tasks add up, then each row does."""

    def send(batches):
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                found = work(_whole(batch.slice(start, SLICE)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "position": pa.array(range(len(total)), pa.int32()), "part": [row.astype(kind).tobytes() for row in total]
            })

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, kind) for part in table.column("part").to_pylist())
        return pa.table({"position": pa.array([key[0].as_py()], pa.int32()), "part": [total.tobytes()]})

    rows = vectors.mapInArrow(send, _PARTS).groupBy("position").applyInArrow(add, _PARTS).collect()
    return np.array([np.frombuffer(row.part, kind) for row in sorted(rows, key=lambda row: row.position)])


def whole_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``x``, the entries times 256 rounded down, of rows whose entries are all finite numbers.

    Vectors of another length than most are left out too; of equally frequent lengths the larger counts.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = materialize(table.filter(sound & (F.size(vector) > 0)).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda c: F.floor(c * SCALE)).alias("x")
    ), "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("x") == (lengths["size"] if lengths else 0))


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """``id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` has ``id`` and ``x`` as :func:`whole_vectors` gives them. There is one row for each vector
    and each of the ``count`` leading components in which the different vectors vary at all. ``n`` is their
    number. ``deviation`` is the exact sum of (n x - S)^2, where S holds their sums, or null if it
    exceeds a long. ``identity_error`` is the largest difference between the covariance of their whitened
    values and the identity matrix.
    """
    different = materialize(vectors.select("x").distinct(), "different-vectors")
    sums = _add_up(different, lambda x: np.append(x.sum(axis=0), len(x))[:, None], np.int64).ravel()
    *sums, n = sums.tolist() or [0]
    sums, n = np.array(sums, np.int64), int(n)
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _add_up(different, products, np.float64) / max(n, 1)
    values, components = principal_components(covariance, count) if n else (np.empty(0), np.empty((0, 0)))
    varied = values > 1e-12 * values.max(initial=0)
    values, components = values[varied], components[varied]
    explained = values / np.trace(covariance) if len(values) else values
    scaled = components / np.sqrt(values)[:, None] if len(values) else components

    def project(part: pa.RecordBatch) -> np.ndarray:
        return (_whole(part) - mean) @ scaled.T

    if len(values):
        tested = map_slices(different, lambda part: {"w": list(project(part))}, "w array<double>")
        pairs = [(a, b) for a in range(len(values)) for b in range(a + 1)]
        found = tested.agg(*(F.covar_pop(F.col("w")[a], F.col("w")[b]) for a, b in pairs)).first()
        error = max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))

    def rows(part: pa.RecordBatch) -> dict:
        size, kept = part.num_rows, len(values)
        apart = n * _whole(part) - sums if kept else np.empty((size, 0), np.int64)
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        deviation = pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits)
        each = np.repeat(np.arange(size), kept)
        return {
            "id": part.column("id").take(pa.array(each)), "component": np.tile(np.arange(1, kept + 1), size),
            "n": np.full(len(each), n), "deviation": deviation.take(pa.array(each)),
            "whitened": project(part).ravel() if kept else [], "explained": np.tile(explained, size),
            "identity_error": np.full(len(each), error if kept else 0.0),
        }

    return map_slices(
        vectors, rows, "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
