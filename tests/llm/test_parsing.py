"""Fingerprints of locally consistent parsing."""

import random

from odd_rows import documents, empty, sentence, texts

from routemeter.llm.parsing import fingerprints, likeness, with_fingerprints


def near(a, b):
    cells = [(a[i : i + 4], b[i : i + 4]) for i in range(0, 256, 4)]
    held = [c for c in cells if c != ("0000", "0000")]
    return sum(x == y for x, y in held) / len(held) if held else 1.0


def letters(chance, n):
    return "".join(chance.choices("abcdefghijklmnop ", k=n))


def test_likeness_follows_the_shared_part_at_any_offset():
    chance = random.Random(2)
    for _ in range(20):
        a, b = letters(chance, 3000), letters(chance, 3000)
        whole, moved, half, other = fingerprints([a, letters(chance, 37) + a, a[:1500] + b[:1500], b])
        assert near(whole, moved) > 0.85
        assert 0.1 < near(whole, half) < 0.6
        assert near(whole, other) < 0.1


def test_a_text_has_one_fingerprint_in_any_company():
    chance = random.Random(8)
    many = [sentence(chance, "en", n) for n in (0, 1, 2, 5, 200)] + ["", "a", "aa", "a" * 5000, "ab" * 5000, None, "x y" * 400_000]
    together = fingerprints(many)
    assert together == [fingerprints([t])[0] for t in many]
    assert together[-2] == "0" * 256 and len({together[6], together[7], together[8], together[9]}) == 4


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark).select("doc_id", "text", "source")
    found = with_fingerprints(docs, {"text": "mark"})
    assert found.columns == ["doc_id", "source", "mark"]
    assert sorted((r.doc_id or -1, r.mark) for r in found.collect()) == sorted((r[0] or -1, m) for r, m in zip(texts(), fingerprints([r[1] for r in texts()]), strict=True))
    marks = {r.doc_id: r.mark for r in found.collect()}
    pair = spark.createDataFrame([(marks[50], marks[1000], marks[60]), (marks[3002], marks[3002], marks[50])], "a string, b string, c string")
    one, two = pair.select(likeness(pair.a, pair.b).alias("same"), likeness(pair.a, pair.c).alias("other")).collect()
    assert one.same == two.same == 1.0 and two.other == 0.0 and one.other == near(marks[50], marks[60])
    assert with_fingerprints(empty(spark), {"text": "mark"}).count() == 0
