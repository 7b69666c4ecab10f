"""Top-k search against all inner products."""

import math
import random

import numpy as np

from routemeter.llm import inner_products
from routemeter.llm.inner_products import first_thresholds, nearest_embeddings, needed_length

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, every, k):
    scaled = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q, a in scaled.items():
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in scaled.items() if i != q)
            found |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return found


def vectors(n, width=24):
    chance = random.Random(n)
    rows = [(i, [float(int(chance.gauss(0, 4) * (1 + i % 7)) / 8) for _ in range(width)], 0) for i in range(n)]
    rows += [(n + i, rows[3][1], 0) for i in range(50)]  # many ties
    return rows + [(None, [1.0] * width, 0), (9000, None, 0), (9001, [None] * width, 0), (9002, [float("nan")] * width, 0), (9003, [float("inf")] * width, 0), (9004, [0.0] * width, 0), (9005, [5.0, 5.0], 0), (9006, [], 0)]


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 20)
    monkeypatch.setattr(inner_products, "LONGEST", 40)
    monkeypatch.setattr(inner_products, "CHUNK", 32)
    rows = vectors(400)
    found = {tuple(r) for r in nearest_embeddings(spark.createDataFrame(rows, SCHEMA), 10, 20).collect()}
    assert found == brute(rows, 10, 20)


def test_short_vectors_are_not_sent_to_queries_out_of_reach(spark):
    chance = random.Random(4)
    rows = [(i, [chance.gauss(0, 1) * (30 if i % 10 == 0 else 0.5) for _ in range(8)], 0) for i in range(1000)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in nearest_embeddings(table, 20, 5).collect()} == brute(table.collect(), 20, 5)
    queries = np.array([rows[0][1], [0.0] * 8])
    floor = first_thresholds(queries, np.array([0, -1]), np.array([r[1] for r in rows[::10]]), np.arange(0, 1000, 10), 5)
    need = needed_length(queries, floor)
    short = [r[1] for r in rows if math.hypot(*r[1]) < need[0]]
    assert need[1] == 0 and len(short) > 850 and max(queries[0] @ v for v in short) < floor[0]


def test_fewer_vectors_than_asked_for(spark):
    rows = vectors(9)[:3]
    assert {tuple(r) for r in nearest_embeddings(spark.createDataFrame(rows, SCHEMA), 1, 20).collect()} == brute(rows, 1, 20)


def test_empty_table(spark):
    assert nearest_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
