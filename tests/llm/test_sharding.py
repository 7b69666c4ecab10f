"""Shards: exact row counts, whole tables, and equal texts together."""

import random
import zlib
from collections import Counter, defaultdict

from odd_rows import documents, empty, texts

from routemeter.llm import sharding
from routemeter.llm.sharding import _quotas, document_shards


def check(rows, found, shards):
    want = sorted((r[0] is None, r[0] or 0, len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in found) == want
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_are_all_placed_evenly(spark):
    found = document_shards(documents(spark), 5).collect()
    check(texts(), found, 5)
    places = defaultdict(Counter)
    for r in found:
        places[r.text_crc32][r.shard] += 1
    large = places[zlib.crc32(texts()[5][1].encode())]
    assert sum(large.values()) == 41 and len(large) <= 3  # a shard holds 23 rows
    small = [p for p in places.values() if 1 < sum(p.values()) < 10]
    assert small and all(len(p) == 1 for p in small)


def test_only_copies_still_come_out_even(spark):
    rows = [(i, "abc"[i % 3], "en", "s") for i in range(50)]
    check(rows, document_shards(documents(spark, rows), 4).collect(), 4)


def test_pairs_come_together_when_all_rows_are_copies(spark):
    rows = [(i, f"text {i // 2}", "en", "s") for i in range(1600)]
    found = document_shards(documents(spark, rows), 4).collect()
    check(rows, found, 4)
    places = defaultdict(set)
    for r in found:
        places[r.doc_id // 2].add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 8  # at most a few at the shards' ends


def test_rounds_end_soon_when_copies_are_skewed(spark, monkeypatch):
    chance, rounds = random.Random(1), []
    monkeypatch.setattr(sharding, "_quotas", lambda asked, room: rounds.append(_quotas(asked, room)) or rounds[-1])
    rows = [(i, f"text {int(2600 * chance.random() ** 4)}", "en", "s") for i in range(6000)]
    check(rows, document_shards(documents(spark, rows), 16).collect(), 16)
    assert len(rounds) <= 12


def test_empty_table(spark):
    assert document_shards(empty(spark)).count() == 0


def test_quotas_never_overfill():
    quota = _quotas({(0, 1): 9, (1, 0): 4, (2, 1): 5}, [0, 3, 0])
    moved = [0, 0, 0]
    for (a, b), n in quota.items():
        moved[a] -= n
        moved[b] += n
    assert moved[1] == 3 and moved[0] <= 0 and quota[1, 0] == 4
