"""The word chain model, and the language and toxicity models built on it."""

import itertools
import random

import numpy as np
from odd_rows import documents, empty, sentence, texts

from routemeter.llm.languages import document_language_labels, fit_language_model, keep_known_languages, language_runs
from routemeter.llm.toxicity import document_toxicity, find_toxicity, fit_toxicity_model, keep_civil, known_labels
from routemeter.llm.word_chains import find_words, forward_backward, text_pieces


def test_marginals_equal_a_sum_over_all_labellings():
    chance = np.random.default_rng(1)
    scores, moves = chance.normal(size=(4, 2, 3)), chance.normal(size=(3, 3))
    real = np.ones((4, 2), bool)
    real[2:, 1] = False
    found, pairs = forward_backward(scores, real, moves, pairs=True)
    expected = np.zeros((3, 3))
    for chain, n in ((0, 4), (1, 2)):
        total, marginal, moved = 0.0, np.zeros((4, 3)), np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[t, chain, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            for t, k in enumerate(labels):
                marginal[t, k] += weight
            for a, b in itertools.pairwise(labels):
                moved[a, b] += weight
        np.testing.assert_allclose(found[:n, chain], marginal[:n] / total)
        expected += moved / total
    np.testing.assert_allclose(pairs, expected)


def test_words_and_pieces():
    words = find_words(["Über 7 Äpfel!", "", "x"])
    assert list(zip(words.string.tolist(), words.start.tolist(), words.end.tolist(), strict=True)) == [(0, 0, 4), (0, 7, 12), (2, 0, 1)]
    parts = list(text_pieces(["ab cd ef", None, "", "xyzxyzxyz", "q"], 5))
    assert ["".join(s for strings, rows, _ in parts for s, r in zip(strings, rows, strict=True) if r == i) for i in range(5)] == ["ab cd ef", "", "", "xyzxyzxyz", "q"]
    assert all(sum(map(len, strings)) <= 5 for strings, _, _ in parts)


def test_languages(spark):
    docs = documents(spark)
    found = {r.doc_id: r for r in document_language_labels(docs).collect()}
    known = [r for r in texts() if r[0] is not None and r[0] < 600 and len(r[1].split()) > 5]
    assert sum(found[r[0]].lang_pred == r[2] for r in known) >= 0.95 * len(known)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (3001, 3002, 3003, 3005))
    assert document_language_labels(docs).count() == len(texts())
    model = fit_language_model(docs)
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns and not {3001, 3002, 3005} & {r.doc_id for r in kept.collect()}
    chance = random.Random(1)
    mixed = sentence(chance, "en", 30) + " " + sentence(chance, "de", 30)
    assert [r[2] for r in language_runs(mixed, model) if r[1] - r[0] > 30] == ["en", "de"]
    assert document_language_labels(empty(spark)).count() == 0


def test_toxicity(spark):
    """The toxic words are made up."""
    chance, rows, labels = random.Random(6), [], []
    for i in range(600):
        words = sentence(chance, "en", chance.randint(20, 60)).split()
        if i % 5 == 0:
            words[chance.randrange(len(words))] = "zorpf" + chance.choice(["", "er", "ing", "ling", "heit"])
        rows.append((i, " ".join(words), "en", "s"))
        labels.append((i, 1, int(i % 5 == 0)))
    rows += texts()[-8:] + [(3001, None, None, None), (3002, "", "en", "s1")]
    docs, marks = documents(spark, rows), spark.createDataFrame([*labels, (1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = document_toxicity(docs, marks).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(held) > 80 and sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    model = fit_toxicity_model(docs, known_labels(marks))
    text = "the green zorpfing house"
    scores, spans = find_toxicity([text, None], model)
    assert scores[0] > 0.5 > scores[1] and [text[s["start"] : s["end"]] for s in spans[0]] == ["zorpfing"]
    kept = keep_civil(docs, model)
    assert kept.columns == docs.columns and {3001, 3002} <= {r.doc_id for r in kept.collect()}
    assert document_toxicity(empty(spark), marks.limit(0)).count() == 0
