"""Whitening against numpy's eigenvectors of the whole covariance."""

import math
import random

import numpy as np
import pytest

from routemeter.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", "n") for i, v in rows], SCHEMA).repartition(3)


def exact(rows):
    kept = [(i, [math.floor(1024 * c) + 100_000 for c in v]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    n, total = len(kept), [sum(c) for c in zip(*(x for _, x in kept))]
    deviation = [(i, sum((n * c - s) ** 2 for c, s in zip(x, total))) for i, x in kept]
    x = np.array([x for _, x in kept], float)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return n, deviation, centred, values[::-1], directions[:, ::-1]


def vectors(n, width, seed=1):
    chance = random.Random(seed)
    return [(i, [float(np.float32(chance.gauss(0, 1 + j % 5) / 4)) for j in range(width)]) for i in range(n)]


@pytest.mark.parametrize("width", [3, 40, 150])
def test_equals_eigenvectors(spark, width):
    odd = [(9000, None), (9001, [None] * width), (9002, [float("nan")] * width), (9003, [1.0, float("-inf")]), (None, [0.5] * width)]
    rows = vectors(600, width) + odd + [(7, [0.25] * width)] * 3
    n, deviation, centred, values, directions = exact(rows)
    found = whitened_embeddings(table(spark, rows)).collect()
    k = min(8, width)
    assert len(found) == n * k and {r.n for r in found} == {n}
    assert sorted({(str(r.vec_id), r.deviation) for r in found}) == sorted({(str(i), d) for i, d in deviation})
    assert found[0].identity_error < 1e-9
    for c in range(k):
        mine = {(r.vec_id, r.deviation): r for r in found if r.component == c + 1}
        white = centred @ directions[:, c] / math.sqrt(values[c])
        got = np.array([mine[key].whitened for key in deviation])
        assert np.abs(got * np.sign(got @ white) - white).max() < 1e-7
        assert abs(found[c].explained - values[found[c].component - 1] / values.sum()) < 1e-9


def test_without_variance_there_are_no_rows(spark):
    assert whitened_embeddings(table(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    line = whitened_embeddings(table(spark, [(i, [float(i), 2.0, -float(i)]) for i in range(50)])).collect()
    assert len(line) == 50 and abs(sum(r.whitened**2 for r in line) / 50 - 1) < 1e-9


def test_empty_tables(spark):
    for rows in ([], [(1, None), (2, [])]):
        assert whitened_embeddings(table(spark, rows)).count() == 0


def test_shorter_vectors_are_followed_by_zeros(spark):
    rows = [*vectors(30, 4), (100, [1.0]), (101, [])]
    padded = [(i, (v + [0.0] * 4)[:4]) for i, v in rows]
    one, other = (sorted((r.vec_id, r.component, r.deviation) for r in whitened_embeddings(table(spark, t)).collect()) for t in (rows, padded))
    assert one == other and len(one) == 4 * len(rows)
