"""Clustering vectors around centroids, in whole numbers.

Every vector carries its dot product with each centroid.  When centroids move,
only the products with the components that changed are added to it, and the
nearest centroid follows from the products and the squared lengths.  Whole
numbers make this exact, however many rounds there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.storage import SavedTable
from topiclens.llm.vectors import is_finite, matrix, on_grid, summed

#: Grid steps between whole numbers of the given components.
STEPS = 64
#: Components on the grid count as no further from zero than this, so that distances fit into 64 bits.
FURTHEST = 1 << 27


def cluster(vectors: DataFrame, clusters: int, rounds: int, components: int, id_col: str = "vec_id",
            vector_col: str = "embedding", seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """``id_col, cluster, distance`` of every usable vector, and the centroids.

    A vector is usable if it has ``components`` components, all of them finite
    numbers; they are rounded down to multiples of ``1/STEPS``, and centroids and
    squared distances are in such steps.  The vectors whose ids have the smallest
    hashes are the first centroids.  In each round all vectors go to the nearest
    centroid, the one with the smaller number in a tie, and every centroid that
    has any becomes their mean, rounded down.  With fewer vectors there are fewer
    clusters.  A null id hashes like an empty one.
    """
    vector, own_id = F.col(f"`{vector_col}`"), F.col(f"`{id_col}`")
    bounded = F.transform(on_grid(vector, STEPS), lambda x: F.greatest(F.least(x, F.lit(FURTHEST)), F.lit(-FURTHEST)))
    usable = (vectors.where(is_finite(vector) & (F.size(vector) == components))
              .select(own_id.alias("id"), bounded.cast("array<int>").alias("x")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.select(digest.alias("digest"), "x").orderBy("digest", "x").limit(clusters).collect()
    centroids = np.array([row.x for row in first], np.int64).reshape(-1, components)

    # Dot products with centroids at the origin are zero.
    nothing = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    rows = usable.withColumn("dots", nothing)
    saved, before = None, np.zeros_like(centroids)
    for left in range(rounds, -1, -1):
        last = saved
        saved = SavedTable(_moved(rows, before, centroids), "centroid-distances")
        rows = saved.rows
        if last:
            last.remove()
        before = centroids
        if left:
            centroids = _means(rows, centroids)
        if (before == centroids).all():
            break
    return rows.select(F.col("id").alias(id_col), "cluster", "distance"), centroids.tolist()


def _moved(rows: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``id, x, dots, cluster, distance`` once the centroids have moved from ``before`` to ``after``."""
    moves = after - before
    lengths = (after * after).sum(axis=1)

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1), after.shape[1]).astype(np.int64)
            dots = matrix(batch.column(2), len(after)).copy()
            for k, move in enumerate(moves):
                changed = np.flatnonzero(move)
                dots[:, k] += x[:, changed] @ move[changed]
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(after)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.ListArray.from_arrays(pa.array(ends), pa.array(dots.ravel())),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(x)), nearest])],
                ["id", "x", "dots", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x", "dots").mapInArrow(
        update, f"id {kind}, x array<int>, dots array<long>, cluster int, distance long")


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means, rounded down, of the vectors of each cluster; a centroid without any stays."""
    clusters, width = centroids.shape

    def add(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((clusters, width + 1), np.int64)
        own, x = batch.column(0).to_numpy(), matrix(batch.column(1), width)
        for k in np.unique(own):
            chosen = x[own == k]
            sums[k] = [*chosen.sum(axis=0, dtype=np.int64), len(chosen)]
        return sums.ravel()

    totals = summed(rows.select("cluster", "x"), add, exact=True)
    means = centroids.copy()
    for k in range(clusters):
        *sums, count = totals[k * (width + 1):(k + 1) * (width + 1)] or [0]
        if count:
            means[k] = [total // count for total in sums]
    return means
