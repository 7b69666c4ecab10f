"""Licence scans against a plain search. Notices are made up for the tests."""

import random
import re

import pytest
from odd_rows import documents, empty, texts

from routemeter.llm.licences import BASE_PHRASES, evaluate, scan, scan_licences


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_places_equal_a_plain_search():
    chance = random.Random(4)
    parts = ["GNU general", "public", "License", "apache license", "cc by", "CC-BY.", "mit", "license", "é", "gnu", "日本", "\n", "7"]
    for _ in range(500):
        text = chance.choice([" ", "--", "_"]).join(chance.choices(parts, k=chance.randint(0, 15)))
        found = scan(text)
        assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == plain(text), text


@pytest.mark.parametrize(
    ("expression", "names", "value"),
    [
        ("MIT", {"mit"}, 1.0),
        ("GPL-2.0 OR MIT AND MPL-2.0", {"gpl-2.0", "mit", "mpl-2.0"}, 0.6),
        ("(GPL-2.0 OR MIT) AND AGPL-3.0", {"gpl-2.0", "mit", "agpl-3.0"}, 0.2),
        ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2.0"}, 0.65),
        ("LicenseRef-own", {"licenseref-own"}, 0.0),
    ],
)
def test_expressions(expression, names, value):
    assert evaluate(expression) == (names, pytest.approx(value))


@pytest.mark.parametrize("expression", ["", "(", ")", "MIT OR", "OR MIT", "MIT MIT", "(MIT", "MIT)", "()", "MIT (MIT)", "AND"])
def test_malformed_expressions_say_nothing(expression):
    assert evaluate(expression) is None


def test_tags_add_labels():
    found = scan("x SPDX-License-Identifier: MIT OR GPL-2.0\nunder the Apache License")
    assert found["labels"] == "apache,gpl-2.0,mit" and found["base_labels"] == "apache" and found["score"] == 1.0


@pytest.mark.parametrize(
    ("tag", "labels", "score"),
    [
        ("MIT.", "mit", 1.0),
        ("MIT Copyright 2020 X", "mit", 1.0),
        ("(MIT OR GPL-2.0) */ int x", "gpl-2.0,mit", 1.0),
        ("GPL-2.0 WITH Classpath-exception-2.0, see below", "gpl-2.0", 0.65),
        ("MIT) and more", "mit", 1.0),
        ("mitre-own", "mitre-own", 0.0),
        ("GPLv3", "gplv3", 0.3),
        ("OR", "", 0.0),
    ],
)
def test_tags_end_with_their_expression(tag, labels, score):
    found = scan(f"x SPDX-License-Identifier: {tag}")
    assert (found["labels"], found["score"]) == (labels, pytest.approx(score))


def test_odd_rows_and_empty_table(spark):
    found = scan_licences(documents(spark)).collect()
    assert sorted((r.doc_id or -1, r.n_words) for r in found) == sorted((r[0] or -1, plain(r[1])[0]) for r in texts())
    assert scan_licences(empty(spark)).count() == 0
