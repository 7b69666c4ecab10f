"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re

import pytest

from odd_rows import documents, empty, texts
from routemeter.llm import ranked_search
from routemeter.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERIES = "item_id long, text string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(docs, queries, k):
    words = [terms(text) for text in docs]
    filled, total = sum(map(bool, words)), sum(map(len, words))
    asked, found = {}, []
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        df = {t: sum(t in w for w in words) for t in wanted}
        scored = []
        for i, w in enumerate(words):
            if w:
                m = 50 + 50 * len(w) * filled // total
                score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t in wanted if t in w)
                scored.append((-score, i))
        found += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k]) if s]
    return found


@pytest.mark.parametrize("block", [60, 100_000])
def test_equals_a_full_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "CHUNK", 60)
    chance = random.Random(block)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(200)]
    pick = lambda n: " ".join(vocabulary[int(chance.random() ** 3 * 200)] for _ in range(n))
    docs = [pick(chance.randint(0, 40)) for _ in range(600)] + [None, "", "- !"] + ["w1 w2, w3"] * 80
    queries = [(i, pick(chance.randint(1, 12))) for i in range(25)] + [(50, None), (51, "!"), (None, "W1 w5"), (7, "w150")]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    found = ranked_documents(table, spark.createDataFrame([(*q, "x") for q in queries], QUERIES), 10, block)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute(docs, queries, 10), key=str)


def test_odd_rows(spark):
    rows = texts()
    queries = spark.createDataFrame([(1, rows[5][1], "x"), (2, "日本語 É é", "x"), (3, "a repeated row", "x")], QUERIES)
    found = {i: [r for r in ranked_documents(documents(spark), queries).collect() if r.item_id == i] for i in (1, 2, 3)}
    assert [r.rank for r in found[1]] == list(range(1, 51)) and {50, 3008} <= {r.doc_id for r in found[1]}
    assert found[2][0].doc_id == 3009
    assert [r.doc_id for r in found[3][:3]] == [3006] * 3


def test_empty_tables(spark):
    one = spark.createDataFrame([(1, "green house", "x")], QUERIES)
    assert ranked_documents(empty(spark), one).count() == 0
    assert ranked_documents(documents(spark), one.limit(0)).count() == 0
