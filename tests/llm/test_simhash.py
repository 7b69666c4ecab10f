"""Fingerprints and groups against plain comparisons of all pairs."""

import re
import random

import numpy as np
import xxhash
from odd_rows import documents, empty, texts

from routemeter.llm.components import connected_components
from routemeter.llm.simhash import document_duplicates, drop_near_duplicates, linked_fingerprints


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values):
    """The smallest index reachable by links of at most two bits."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = sorted((r for r in texts() if r[0] is not None and len(r[1] or "") < 10_000), key=lambda r: r[0])
    found = {r.doc_id: r for r in document_duplicates(documents(spark, rows)).collect()}
    prints = [plain(r[1]) for r in rows]
    for row, bits, root in zip(rows, prints, roots(prints), strict=True):
        assert found[row[0]].fingerprint == f"{bits:016x}"
        assert found[row[0]].component_id == rows[root][0]


def test_near_fingerprints_are_all_linked(spark):
    chance = random.Random(9)
    values = [chance.getrandbits(64) for _ in range(30)]
    for _ in range(300):  # chains, and one crowded neighbourhood
        base = values[0] if chance.random() < 0.5 else chance.choice(values)
        values.append(base ^ 1 << chance.randrange(64) ^ 1 << chance.randrange(64))
    values = sorted(set(values), key=lambda v: np.uint64(v).astype(np.int64))
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"))
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in edges.collect())
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert [found.get(v, v) for v in signed] == [signed[r] for r in roots(values)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0) for i in range(101)} | {(500, 500), (501, 500)}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3006) == 1 and ids.count(50) == 1 and not any(1000 <= (i or 0) < 1040 for i in ids)
    groups = {r.component_id for r in document_duplicates(docs).collect()}
    assert {i for i in ids if i is not None} == {g for g in groups if g is not None}
    assert sum(r.text == "a row without an id" for r in kept.collect()) == 1


def test_empty_table(spark):
    assert document_duplicates(empty(spark)).count() == 0
    assert drop_near_duplicates(empty(spark)).count() == 0
