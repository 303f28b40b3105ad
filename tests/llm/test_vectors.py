import hashlib
import math
import random

import numpy as np
import pytest

from topiclens.llm import centroids, whitening

VECTORS = "vec_id long, embedding array<float>, x int, id string, cluster string"


def vectors(n, width, seed=4):
    """Vectors made up for the tests, with copies and unusable ones."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    made = {k: [c + pick.gauss(0, 0.2) for c in pick.choice(centres)] for k in range(n)}
    made |= {n + k: made[k] for k in range(0, n, 4)}
    made |= {-1: None, -2: [math.nan] * width, -3: [math.inf] + [0.0] * (width - 1), -4: [None] + [0.0] * (width - 1)}
    return made


def table(spark, made):
    return spark.createDataFrame([(k, v, 1, "a", "b") for k, v in made.items()], VECTORS).repartition(5)


def grid(made, steps, width=None):
    """The usable vectors in whole steps, from single-precision components."""
    usable = {k: v for k, v in made.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    return {k: [math.floor(steps * float(np.float32(c))) for c in v] for k, v in usable.items()
            if width is None or len(v) == width}


def test_clusters_equal_plain_rounds(spark):
    made = vectors(300, 6) | {-5: [1.0] * 5, -6: []}
    x = grid(made, 64, 6)
    order = sorted(x, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centres = [x[k] for k in order[:8]]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest = lambda v: min((far(v, c), k) for k, c in enumerate(centres))
    for _ in range(3):
        own = {k: nearest(v)[1] for k, v in x.items()}
        for c in range(8):
            members = [x[k] for k in x if own[k] == c]
            if members:
                centres[c] = [sum(column) // len(members) for column in zip(*members)]
    found, final = centroids.cluster(table(spark, made), 8, 3, 6)
    assert final == centres
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == {k: nearest(v) for k, v in x.items()}


def test_few_and_huge_vectors(spark):
    found, final = centroids.cluster(table(spark, {}), 8, 3, 6)
    assert (found.count(), final) == (0, [])
    made = {1: [1e30, -1e30], 2: [-1e30, 1e30], 3: [0.0, 0.0], 4: [0.0, 0.0]}
    found, final = centroids.cluster(table(spark, made), 8, 3, 2)
    rows = found.collect()
    assert len(final) == 4 and len({r.cluster for r in rows}) == 3 and {r.distance for r in rows} == {0}


@pytest.mark.parametrize("n, width", [(400, 12), (30, 3)])
def test_whitening_equals_the_full_decomposition(spark, n, width):
    made = vectors(n, width) | {-5: [1.0, 2.0], -6: []}
    x = {k: v + [0] * (width - len(v)) for k, v in grid(made, 256).items()}
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, directions = values[::-1][:4], directions.T[::-1][:4]
    fitted = whitening.fit(table(spark, made), 4)
    assert (fitted.n, fitted.sums) == (len(distinct), distinct.sum(axis=0).tolist())
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-10)
    np.testing.assert_allclose(np.abs((fitted.components * directions).sum(axis=1)), 1, atol=1e-12)
    assert fitted.identity_error < 1e-9
    rows = {r.vec_id: r for r in whitening.whiten(table(spark, made), fitted).collect()}
    assert rows.keys() == x.keys()
    signs = np.sign((fitted.components * directions).sum(axis=1))
    for k, v in x.items():
        assert rows[k].deviation == sum((fitted.n * c - s) ** 2 for c, s in zip(v, fitted.sums))
        want = (np.array(v) - distinct.mean(axis=0)) @ directions.T / np.sqrt(values) * signs
        np.testing.assert_allclose(rows[k].whitened, want, atol=1e-8)


def test_equal_variances_are_all_found(spark):
    # One Krylov sequence sees only one direction of each variance.
    made = {2 * k + side: [(-1.0) ** side * (3.0 if k < 3 else 1.0) * (k == c) for c in range(6)]
            for k in range(6) for side in (0, 1)}
    fitted = whitening.fit(table(spark, made), 4)
    np.testing.assert_allclose(fitted.variances, np.array([9, 9, 9, 1]) * 256 ** 2 / 6, rtol=1e-12)


def test_vectors_that_hardly_vary(spark):
    for made, components in (({}, 0), ({1: [1.0, 2.0]}, 0), ({1: [1.0, 2.0], 2: [3.0, 2.0]}, 1), ({1: None}, 0), ({1: []}, 0)):
        fitted = whitening.fit(table(spark, made), 4)
        rows = whitening.whiten(table(spark, made), fitted).collect()
        assert len(fitted.components) == components
        assert len(rows) == sum(v is not None for v in made.values())
    fitted = whitening.fit(table(spark, {1: [1e15, 0.0], 2: [0.0, 0.0]}), 4)
    assert [r.deviation for r in whitening.whiten(table(spark, {1: [1e15, 0.0]}), fitted).collect()] == [None]
