"""Whitening vectors by their principal components.

The components are the right singular vectors of the centred vectors, found by
Golub-Kahan-Lanczos bidiagonalisation: each step multiplies the centred rows by a
direction and the result by the transposed rows, in one pass over them, and makes
both new directions orthogonal to all earlier ones.  The singular values of the
small bidiagonal matrix give the variances.  A left direction is a combination of
the rows' columns and is kept as its few coefficients, so that no step writes
anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.storage import SavedTable
from topiclens.llm.vectors import is_finite, matrix, on_grid, summed

#: Grid steps between whole numbers of the given components.
STEPS = 256
#: Error, relative to the largest singular value, at which a direction counts as found.
PRECISION = 1e-14
#: Largest number that fits into 64 bits.
LARGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; components and variances fall by variance."""

    #: Distinct vectors, and the sum of each of their components.
    n: int
    sums: list[int]
    #: Unit vectors, one a row, and the variance along each.
    components: np.ndarray
    variances: np.ndarray
    #: The variance along all directions together.
    total: float
    #: Largest difference between the whitened vectors' covariance and the identity.
    identity_error: float


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, wanted: int,
                  total: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a tall matrix X with ``width`` columns, and their right vectors.

    ``multiply(p)`` gives ``Xᵀ(Xp)`` and the squared length of ``Xp``; ``total``
    is the sum of all squared singular values.  Stops when ``wanted`` vectors are
    precise and what is left of ``total`` is too little to hide a larger one.
    """
    random = np.random.default_rng(5)
    right = np.zeros((0, width))
    # Left vectors u = Xp, by their coefficients p, with the products Xᵀu.
    left, products = np.zeros((0, width)), np.zeros((0, width))
    alphas, betas, scale = [], [], np.sqrt(total)

    def orthogonal(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right.T @ (right @ vector)
        return vector

    def fresh() -> np.ndarray:
        vector = orthogonal(random.standard_normal(width))
        return vector / np.linalg.norm(vector)

    new, beta = fresh(), 0.0
    while True:
        right = np.vstack([right, new])
        p = new - (beta * left[-1] if beta else 0)
        product, square = multiply(p)
        shares = left @ product
        p, product = p - left.T @ shares, product - products.T @ shares
        alpha = np.sqrt(max(square - shares @ shares, 0))
        if alpha <= PRECISION * scale:  # Nothing new on the left side.
            alpha, p, product, rest = 0.0, np.zeros(width), np.zeros(width), np.zeros(width)
        else:
            p, product = p / alpha, product / alpha
            rest = orthogonal(product)
        left, products = np.vstack([left, p]), np.vstack([products, product])
        alphas.append(alpha)
        beta = np.linalg.norm(rest)

        outer, values, inner = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        errors = beta * np.abs(outer[-1, :wanted])
        hidden = total - (values ** 2).sum() + beta * values[0]
        found = len(values) >= wanted and errors.max() <= PRECISION * values[0] and hidden < values[wanted - 1] ** 2
        if found or len(right) == width:
            return values[:wanted], inner[:wanted] @ right
        if beta <= PRECISION * scale:  # These directions are closed in themselves; go on with another.
            new, beta = fresh(), 0.0
        else:
            new = rest / beta
        betas.append(beta)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(f"`{vector_col}`")
    return vectors.where(is_finite(vector)).select(F.col(f"`{id_col}`").alias("id"), on_grid(vector, STEPS).alias("x"))


def _filled(x: str, width: int):
    """Vectors filled up with zeros to ``width`` components."""
    return F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x)))


def fit(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """Find the first ``components`` principal components of the distinct vectors.

    Vectors that are null or have null or infinite components are left out, and
    shorter ones are filled up with zeros; components are rounded down to
    multiples of ``1/STEPS``.  There are fewer components if the vectors vary in
    fewer directions, and none if there are no two different vectors.
    """
    usable = _usable(vectors, id_col, vector_col)
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    saved = SavedTable(usable.select(_filled("x", width).alias("x")).distinct(), "distinct-vectors")
    rows = saved.rows
    n, *sums = summed(rows, lambda batch: np.array(
        [batch.num_rows, *matrix(batch.column(0), width).sum(axis=0)], np.int64), exact=True) or [0] * (width + 1)
    mean = np.array([total / max(n, 1) for total in sums])

    def over_rows(each: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return np.array(summed(rows, lambda batch: each(matrix(batch.column(0), width) - mean), exact=False))

    def multiply(p: np.ndarray) -> tuple[np.ndarray, float]:
        def each(centred: np.ndarray) -> np.ndarray:
            u = centred @ p
            return np.append(u @ centred, u @ u)
        *product, square = over_rows(each)
        return np.array(product), square

    total = float(over_rows(lambda centred: np.array([(centred * centred).sum()]))[0]) if n else 0.0
    values, found = np.zeros(0), np.zeros((0, width))
    if total:
        values, found = bidiagonalise(multiply, width, min(components, width), total)
        real = values > 1e-10 * values[0]
        values, found = values[real], found[real]
    variances, error = values ** 2 / max(n, 1), 0.0
    if len(values):
        scaled = found.T / np.sqrt(variances)
        covariance = over_rows(lambda centred: ((centred @ scaled).T @ (centred @ scaled)).ravel()) / n
        error = float(np.abs(covariance - np.eye(len(values)).ravel()).max())
    saved.remove()
    return Whitening(n, sums, found, variances, total / max(n, 1), error)


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, deviation, whitened`` of every usable vector.

    ``whitened`` has one number for each component.  ``deviation`` is the squared
    distance from the mean of the fitted vectors, times the square of their
    number, which makes it a whole number; it is null if 64 bits can't hold it.
    """
    width = len(fitted.sums)
    mean = np.array(fitted.sums) / max(fitted.n, 1)
    scaled = fitted.components.T / np.sqrt(fitted.variances)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fitted.sums, object)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1), width)
            rough = ((fitted.n * (x - mean)) ** 2).sum(axis=1)
            if rough.max() < LARGEST / 2:
                deviations = ((fitted.n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviations = [int(value) if value <= LARGEST else None
                              for value in ((fitted.n * x.astype(object) - sums) ** 2).sum(axis=1)]
            whitened = (x - mean) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))], [id_col, "deviation", "whitened"])

    usable = _usable(vectors, id_col, vector_col)
    kind = usable.schema["id"].dataType.simpleString()
    return usable.select("id", F.slice(_filled("x", width), 1, width).alias("x")).mapInArrow(
        each, f"`{id_col}` {kind}, deviation long, whitened array<double>")
