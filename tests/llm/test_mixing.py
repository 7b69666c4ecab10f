"""Mixed streams: every document once, and sources near their weights all along."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from odd_rows import documents, empty, texts

from routemeter.llm import mixing
from routemeter.llm.mixing import block_quotas, in_stream_order, mix_sources, pfair_period


@given(st.dictionaries(st.text(max_size=3), st.floats(0.01, 100), min_size=1, max_size=12))
def test_sources_stay_within_one_block_of_their_weight(weights):
    quotas = block_quotas(weights, 200)
    slots, seen = pfair_period(quotas), Counter()
    assert sum(quotas.values()) == len(slots)
    for t, (source, block) in enumerate(slots, 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - t * q / len(slots)) < 1 for s, q in quotas.items())


def test_odd_rows_all_get_a_position(spark):
    found = mix_sources(documents(spark), block_bytes=500).collect()
    assert sorted(r.position for r in found) == list(range(len(texts())))
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in texts())
    assert all(r.release <= r.slot < r.deadline for r in found)


def test_stream_follows_the_weights(spark):
    rows = [(i, "x" * 99, "en", "ab"[i % 2]) for i in range(800)]
    found = sorted(mix_sources(documents(spark, rows), {"a": 3, "b": 1}, block_bytes=100, period=8).collect(), key=lambda r: r.position)
    for n in range(40, 500, 20):
        assert abs(sum(r.source == "a" for r in found[:n]) - 0.75 * n) <= 1.01
    assert {r.source for r in found[540:]} == {"b"}


def test_order_equals_plain_earliest_deadline_first(spark):
    weights = {"a": 5, "b": 2, "c": 1}
    rows = [(i, "x" * (1 + i * 37 % 150), "en", "aaabbc"[i % 6]) for i in range(300)]
    found = sorted(mix_sources(documents(spark, rows), weights, block_bytes=200, period=16).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(300))
    quotas, following, slots = block_quotas(weights, 16), dict.fromkeys(weights, 0), {}
    length = sum(quotas.values())
    for now in range(max(r.slot for r in found) + 1):
        ready = [s for s, b in following.items() if b * length // quotas[s] <= now]
        first = min(ready, key=lambda s: -(-(following[s] + 1) * length // quotas[s]))
        slots[now] = first, following[first]
        following[first] += 1
    assert all(slots[r.slot] == (r.source, r.block) for r in found)
    assert [r.slot for r in found] == sorted(r.slot for r in found)
    size, begun = {r[0]: len(r[1]) + 1 for r in rows}, dict.fromkeys(weights, 0)
    for r in found:  # a document begins in the block that its first byte falls into
        assert r.block == begun[r.source] // 200
        begun[r.source] += size[r.doc_id]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_as_many_sources_as_documents(spark, monkeypatch, most):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", most)
    rows = [(i, "x", "en", f"source {i}") for i in range(5000)]
    assert sorted(r.position for r in mix_sources(documents(spark, rows)).collect()) == list(range(5000))


def test_stage_keeps_rows_and_columns(spark):
    docs = documents(spark)
    mixed = in_stream_order(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))


def test_empty_table(spark):
    assert mix_sources(empty(spark)).count() == 0 and in_stream_order(empty(spark)).count() == 0
