"""Whitening of vectors along their principal components.

Components are numbered in steps (``floor(scale * entry)``), so that equal vectors are
exactly equal and sums are exact whatever the order of rows. Each distinct vector counts
once: the many copies of a popular text would bend the components towards it.

The covariance is gathered in tasks and split on the driver by spectral divide and conquer.
The polar decomposition of the covariance, shifted by a number, tells the directions with more
variance than that number from those with less. Both subspaces are orthogonal and unaffected
by the covariance, so each is split further by itself, down to single components; subspaces
below the wanted components are left whole. What tasks get to whiten their rows is a small
matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.storage import stored

_EPS = np.finfo(np.float64).eps
_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def polar_sign(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    It has the eigenvectors of ``a``, with 1 for each positive and -1 for each negative
    eigenvalue. Steps use only QR decompositions, so even tiny eigenvalues find their sign.
    """
    size = len(a)
    x = a / np.linalg.norm(a)
    least = max(1 / (np.linalg.norm(np.linalg.inv(x)) if np.linalg.matrix_rank(x) == size else np.inf), _EPS)
    for _ in range(50):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
        if change <= np.cbrt(_EPS) and 1 - least < _EPS * 10:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, that with the larger eigenvalues first."""
    diagonal = np.diag(a)
    low, high = diagonal.min(), diagonal.max()
    spread = max(high - low, np.abs(a - np.diag(diagonal)).max())
    middle = [np.median(diagonal), diagonal.mean()]
    # A shift that hits an eigenvalue splits badly, so others follow.
    shifts = middle + [diagonal.mean() + spread * part for part in (0.01, -0.01, 0.037, -0.037, 0.11, -0.11)]
    best = None
    for shift in shifts:
        projector = (polar_sign(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < len(a):
            continue
        basis = np.random.default_rng(len(a)).standard_normal((len(a), rank))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.abs(upper.T @ a @ lower).max()
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 4 * _EPS * len(a) * np.linalg.norm(a):
            break
    if best is None:
        raise ArithmeticError("no shift splits the matrix")
    return best[1:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors."""
    diagonal = np.diag(a)
    if np.abs(a - np.diag(diagonal)).max() <= _EPS * np.abs(diagonal).max():
        order = np.argsort(-diagonal, kind="stable")[:count]
        return diagonal[order], np.eye(len(a))[:, order]
    values, vectors = [], []
    for basis in _split(a):
        wanted = count - sum(map(len, values))
        if wanted > 0:
            inner = basis.T @ a @ basis
            found, within = leading_components((inner + inner.T) / 2, wanted)
            values.append(found)
            vectors.append(basis @ within)
    return np.concatenate(values), np.concatenate(vectors, axis=1)


@dataclass
class Centre:
    """The mean of whole-number vectors: ``total / n``, kept exactly."""

    n: int
    total: list[int]

    def __post_init__(self):
        near = [(2 * t + self.n) // (2 * self.n) for t in self.total]
        self.near = np.array(near, dtype=np.float64)
        self.rest = np.array([(t - m * self.n) / self.n for t, m in zip(self.total, near, strict=True)])
        self.wrapped = np.array([t % 2**64 for t in self.total], dtype=np.uint64)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        return x - self.near - self.rest

    def exact_squares(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - total)**2`` of each row; null where it takes over 63 bits."""
        with np.errstate(over="ignore"):
            apart = x.astype(np.uint64) * np.uint64(self.n % 2**64) - self.wrapped
            squares = (apart * apart).sum(axis=1, dtype=np.uint64)
        fits = ((self.n * self.deviations(x)) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return [int(s) if ok else None for s, ok in zip(squares, fits, strict=True)]


def matrix(column: pd.Series) -> np.ndarray:
    """A column of whole-number vectors as the rows of a matrix."""
    return np.array(column.tolist(), dtype=np.int64)


def products(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over the rows (x) of a table of ``values(x)`` times itself, as a matrix.

    A task sends one matrix. While the values are whole, sums below 2**53 are exact.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            found = values(matrix(batch["x"]))
            total += found.T @ found
        yield pd.DataFrame({"row": range(size), "entries": list(total)})

    parts = vectors.mapInPandas(multiply, "row int, entries array<double>")
    cells = parts.select("row", F.posexplode("entries").alias("column", "entry"))
    cells = cells.groupBy("row", "column").agg(F.sum("entry").alias("entry")).toPandas()
    out = np.zeros((size, size))
    out[cells["row"], cells["column"]] = cells["entry"]
    return out


def in_steps(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of each entry; null unless all entries are finite numbers.

    Numbers beyond 64 bits become the nearest that fits.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: F.coalesce((c > float("-inf")) & (c < float("inf")), F.lit(False)))
    return F.when(sound, F.transform(entries, lambda c: F.floor(c * scale)))


def whitened(
    vectors: DataFrame, components: int = 4, *, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row for each row of ``vectors`` and leading component.

    Columns: vec_id; component, from 1 by falling variance; n, the number of distinct vectors;
    deviation, the exact sum of ``(n * x - sum)**2`` over the entries x of the row (null beyond
    63 bits); whitened, the row's centred value along the component in units of its standard
    deviation; explained, the component's share of all variance; identity_error, the largest
    entry by which the covariance of the whitened distinct vectors, as measured on them, differs
    from the identity.

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do those
    of another length than most distinct ones. Repeated rows and null ids stay. Directions in
    which the vectors don't differ are no components, so equal vectors alone, like an empty
    table, give no rows.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), in_steps(F.col(vector), scale).alias("x"))
    rows = rows.where(F.size("x") > 0)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    none = vectors.sparkSession.createDataFrame([], _SCHEMA)
    if sizes is None:
        return none
    size, n = sizes["size"], sizes["count"]
    rows, distinct = (t.where(F.size("x") == size) for t in (rows, distinct))

    entries = distinct.select(F.posexplode("x").alias("at", "entry"))
    totals = entries.groupBy("at").agg(F.sum(F.col("entry").cast("decimal(20,0)")).alias("total")).orderBy("at")
    centre = Centre(n, [int(r.total) for r in totals.collect()])

    # About the nearest whole mean, all products are whole numbers; the rest is made up for.
    covariance = products(distinct, lambda x: x - centre.near, size) / n - np.outer(centre.rest, centre.rest)
    values, directions = leading_components(covariance, min(components, size))
    kept = values > size * _EPS * max(values[0], 0.0)
    values, directions = values[kept], directions[:, kept]
    if not len(values):
        return none
    weights, explained = directions / np.sqrt(values), values / np.trace(covariance)
    identity = products(distinct, lambda x: centre.deviations(x) @ weights, len(values)) / n
    error = float(np.abs(identity - np.eye(len(values))).max())

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["x"])
            along = centre.deviations(x) @ weights if len(x) else np.zeros((0, len(values)))
            deviation = pd.array(centre.exact_squares(x) if len(x) else [], dtype="Int64")
            for at, share in enumerate(explained):
                yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "component": at + 1, "n": n}).assign(
                    deviation=deviation, whitened=along[:, at], explained=share, identity_error=error
                )

    return rows.mapInPandas(whiten, _SCHEMA)
