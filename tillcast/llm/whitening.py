"""Whitening of embeddings: their strongest components, uncorrelated and with unit variance.

The covariance is summed exactly centred over all rows. Its eigenpairs come from contour integration (FEAST): the
resolvent of the covariance, solved at a few complex shifts around an interval, projects random vectors onto the
eigenvectors inside; a Rayleigh-Ritz step extracts them. The inertia of the shifted covariance counts the eigenvalues
of an interval beforehand, so the search knows where to cut and that it has missed none.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

#: Vectors become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Points on the half circle around an interval, eigenvalues that one interval may hold, and its bounds' largest ratio.
POINTS, TOGETHER, RATIO = 8, 8, 8
#: Share of the total variance under which an eigenvalue is rounding error.
NOISE = 1e-12
_ROWS = 4096
_LONG = 2**62


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """The strongest components of every vector, whitened over all of them.

    Returns one row per vector and component: id_col, component (from 1 by falling variance), n (vectors), deviation
    (decimal, n squared times the squared distance from the mean, exact), whitened, explained (the component's share
    of the total variance) and identity_error (how far the covariance of the whitened vectors is from the identity).

    Vectors that are null, or hold null, non-finite or such large entries that no long can hold them, are left out; so
    are those of another length than most (the longer of two equally frequent ones). Repeated rows and ids count row
    by row. There are fewer components if the vectors span fewer dimensions: none for an empty table or equal vectors.
    Other columns are not read.
    """
    fits = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < _LONG / SCALE))
    rows = vectors.where(fits & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sums: dict[int, tuple[int, list[int]]] = {}
    # One row for each task and length.
    for size, n, total in rows.select("vector").mapInArrow(_sums, "size int, n long, total array<string>").toLocalIterator():
        before = sums.get(size, (0, [0] * size))
        sums[size] = before[0] + n, [x + int(y) for x, y in zip(before[1], total, strict=True)]
    size = max(sums, key=lambda s: (sums[s][0], s), default=0)
    n, total = sums.get(size, (0, []))
    rows = rows.where(F.size("vector") == size)

    matrix = covariance(rows.select("vector"), size, lambda x: centred(x, n, total).astype(float) / n, n)
    values, axes = strongest(matrix, components)
    scaled = axes / np.sqrt(values)
    id_type = rows.schema["id"].dataType.simpleString()
    out = cut_lineage(rows.mapInArrow(lambda b: _projected(b, n, total, scaled), f"id {id_type}, deviation decimal(38,0), vector array<double>"))
    check = covariance(out.select("vector"), len(values), lambda x: x, n)
    error = float(np.max(np.abs(check - np.eye(len(values))), initial=0))
    explained = F.array(*[F.lit(float(v / np.trace(matrix))) for v in values]).cast("array<double>")
    return out.select("id", "deviation", F.posexplode("vector").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whole_numbers(x: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * x).astype(np.int64) + SHIFT


def centred(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """n times the distance of each whole-number vector from the mean, exactly; in Python's numbers if longs are too short."""
    x = whole_numbers(x)
    wide = n * max(int(np.abs(x).max(initial=0)), *(abs(t) // n + 1 for t in total)) >= _LONG
    return n * x.astype(object if wide else np.int64) - np.array(total, object if wide else np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of the batches as matrices; all have one length."""
    for batch in batches:
        column = batch["vector"]
        if len(column):
            flat = column.flatten().to_numpy(zero_copy_only=False)
            matrix = flat.reshape(len(column), -1)
            for i in range(0, len(matrix), _ROWS):
                yield matrix[i : i + _ROWS]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            same = pa.RecordBatch.from_arrays([batch["vector"].filter(pa.array(sizes == size))], ["vector"])
            for x in map(whole_numbers, _blocks([same])):
                n, total = found.get(size, (0, 0))
                high, low = np.divmod(x, 1 << 31)  # two short sums, as one of large entries may not fit a long
                found[size] = n + len(x), total + high.sum(axis=0).astype(object) * (1 << 31) + low.sum(axis=0)
    rows = [{"size": int(s), "n": n, "total": [str(t) for t in total]} for s, (n, total) in found.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("size", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.string()))]))


def covariance(vectors: DataFrame, size: int, centre, n: int) -> np.ndarray:
    """The covariance (divisor n) of all vectors, of which `centre` takes the mean away before they are multiplied."""

    def products(batches):
        total = np.zeros((size, size))
        for x in map(centre, _blocks(batches)):
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    matrix = np.zeros((size, size))
    if size:
        cells = vectors.mapInArrow(products, "row int, products array<double>").select("row", F.posexplode("products").alias("column", "x"))
        by_row = cells.groupBy("row", "column").agg(F.sum("x").alias("x")).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("column", "x"))).alias("cells"))
        for row, values in by_row.select("row", "cells.x").toLocalIterator():  # as large as the covariance
            matrix[row] = values
    return (matrix + matrix.T) / (2 * max(n, 1))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of its symmetric elimination."""
    a, found = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        r = int(np.argmax(np.abs(np.diag(a))))
        off = np.abs(np.triu(a, 1))
        p, q = np.unravel_index(np.argmax(off), a.shape)
        if abs(a[r, r]) >= 0.64 * off[p, q]:
            if a[r, r] == 0:
                break
            found, pivot = found + (a[r, r] > 0), [r]
        else:  # a block with one eigenvalue of either sign
            found, pivot = found + 1, [p, q]
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return int(found)


def intervals(matrix: np.ndarray, components: int, floor: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that hold the largest eigenvalues, few in each where they lie apart."""
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    found, left, open_ = [], components, [(floor, top, count_above(matrix, floor), 0)]
    while open_ and left > 0:
        low, high, inside, above = open_.pop()
        if not inside:
            continue
        middle = (low * high) ** 0.5
        if high > RATIO * low or (inside > min(TOGETHER, left) and high - low > 1e-9 * high):
            upper = count_above(matrix, middle) - above
            open_ += [(low, middle, inside - upper, above + upper), (middle, high, upper, above)]
        else:
            found.append((low, high, inside))
            left -= inside
    return found


def contour_vectors(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The eigenvectors of the `inside` eigenvalues between `low` and `high`."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = (high - low) / 2 * np.exp(-0.5j * np.pi * (nodes - 1))
    shifted = [(low + high) / 2 * np.eye(size) + t * np.eye(size) - matrix for t in turn]
    width, scale = min(size, 3 * inside + 8), np.linalg.norm(matrix)
    basis = np.random.Generator(np.random.PCG64(1)).standard_normal((size, width))
    for _ in range(40):
        basis = sum(w / 2 * (t * np.linalg.solve(z, basis)).real for w, t, z in zip(weights, turn, shifted, strict=True))
        basis = np.linalg.qr(basis)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        # Directions that belong to eigenvalues outside settle last, or not at all.
        good = (values > low) & (values <= high) & (residuals <= 1e-13 * scale * size**0.5)
        if good.sum() == inside:
            return basis[:, good]
    raise ArithmeticError(f"{int(good.sum())} of {inside} eigenvalues between {low} and {high} were found")


def strongest(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns."""
    total = float(np.trace(matrix)) if len(matrix) else 0.0
    if total <= 0:
        return np.empty(0), np.empty((len(matrix), 0))
    unit = matrix / total
    basis = np.linalg.qr(np.hstack([contour_vectors(unit, *found) for found in intervals(unit, components, NOISE)]))[0]
    values, mix = np.linalg.eigh(basis.T @ unit @ basis)
    return values[::-1][:components] * total, (basis @ mix)[:, ::-1][:, :components]


def _projected(batches: Iterator[pa.RecordBatch], n: int, total: list[int], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        far = [centred(x, n, total) for x in _blocks([batch])]
        if not far:
            continue
        squares = []
        for x in far:
            fits = x.dtype != object and int(np.abs(x).max()) ** 2 * x.shape[1] < _LONG
            squares += map(Decimal, ((x if fits else x.astype(object)) ** 2).sum(axis=1).tolist())
        whitened = np.concatenate([x.astype(float) / n @ axes for x in far])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(squares, pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))], ["id", "deviation", "vector"]
        )
