"""Toxic spans and document scores from a chain model over words.

Only whole documents carry labels. Words and word beginnings that toxic documents hold far
more often than others label the tokens; a chain model (see ``word_chains``) learns from
those tokens which words and contexts are toxic. At prediction, its marginals give the
offending character spans. Their squares, summed over a text, count its toxic words, each
by its certainty, so that the many faint doubts of a long text don't add up; a logistic
curve makes the document's score of that count."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.llm.batches import small_batches
from routemeter.llm.languages import keep_rows
from routemeter.llm.samples import is_held_out, sample_texts
from routemeter.llm.word_chains import CHAIN, PREFIXES, Words, WordModel, chain_places, find_all_words, find_words, text_pieces, train

PER_LABEL = 2500
MAX_TRAINING_CHARS = 10_000
EVIDENCE = 9.0
MIN_RATIO = 10.0


@dataclass
class ToxicityModel:
    """The word model, and the logistic curve from the count of toxic words to a score."""

    words: WordModel
    slope: float
    shift: float

    def scores(self, toxic_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(toxic_words + 1e-3) + self.shift, -30, 30)))


def unlike_texts(texts: list[str]) -> np.ndarray:
    """Which of the texts to learn from: one of each group of near copies, since the chance
    words of a much copied text would look like evidence.

    Near copies share most of their runs of three words, so some of several random smallest
    ones; unlike texts share hardly any. Texts are read a few at a time."""
    none = np.iinfo(np.uint64).max
    salts = np.random.default_rng(3).integers(1, 1 << 63, 8, np.uint64) | np.uint64(1)
    least = np.full((len(salts), len(texts)), none, np.uint64)
    for strings, rows, _ in text_pieces(texts):
        words = find_words(strings)
        same = np.flatnonzero(words.string[2:] == words.string[:-2])
        word, text = words.hashes[:, 0], np.array(rows)[words.string[same]]
        runs = word[same] + np.uint64(3) * word[same + 1] + np.uint64(5) * word[same + 2]
        for smallest, salt in zip(least, salts, strict=True):
            mixed = (runs ^ salt) * salt
            mixed ^= mixed >> np.uint64(32)
            np.minimum.at(smallest, text, mixed * salt)
    kept = np.ones(len(texts), bool)
    for smallest in least:
        first = np.zeros(len(texts), bool)
        first[np.unique(smallest, return_index=True)[1]] = True
        kept &= first | (smallest == none)
    return kept


def toxic_tokens(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic texts are the toxic ones. ``toxic`` tells it of each text.

    A word is toxic if the word, or its first four or five letters, occurs in toxic texts
    at least ``MIN_RATIO`` times as often as in others, with a log-likelihood ratio of at
    least ``EVIDENCE`` against chance."""
    positive, negative = max(1, toxic.sum()), max(1, (~toxic).sum())
    base = positive / (positive + negative)
    found = np.zeros(len(words), bool)
    for column, least in ((0, 2), (1 + PREFIXES.index(4), 5), (1 + PREFIXES.index(5), 6)):
        long = np.flatnonzero(words.end - words.start >= least)
        keys, index = np.unique(words.hashes[long, column], return_inverse=True)
        seen = np.unique(index * len(toxic) + words.string[long])
        key, text = np.divmod(seen, len(toxic))
        a = np.bincount(key[toxic[text]], minlength=len(keys))
        b = np.bincount(key[~toxic[text]], minlength=len(keys))
        n = np.maximum(a + b, 1)
        evidence = a * np.log(np.maximum(a, 1) / n / base) + b * np.log(np.maximum(b, 1) / n / (1 - base))
        strong = (a / positive >= MIN_RATIO * b / negative) & (evidence >= EVIDENCE)
        found[long] |= strong[index]
    return found & toxic[words.string]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, max_chars: int = MAX_TRAINING_CHARS) -> ToxicityModel:
    """Learn from a bounded sample of ``docs`` with ``labels`` (doc_id, toxic: 0 or 1)."""
    texts = sample_texts(docs, "toxic", per_label, max_chars, labels)
    strings = texts.get(0, []) + texts.get(1, [])
    toxic = np.arange(len(strings)) >= len(texts.get(0, []))
    unlike = unlike_texts(strings)
    strings, toxic = [t for t, k in zip(strings, unlike, strict=True) if k], toxic[unlike]
    words = find_all_words(strings)
    tokens = toxic_tokens(words, toxic)
    if not tokens.any():
        blank = WordModel([0, 1], np.zeros((1 << 18, 2), np.float32), np.array([8, -8], np.float32), np.zeros((2, 2), np.float32))
        return ToxicityModel(blank, 1.0, 0.0)
    chain, place, count = chain_places(words.string)
    chains, truth = np.full((count, CHAIN), -1), np.zeros((count, CHAIN), np.int64)
    chains[chain, place] = np.arange(len(words))
    truth[chain, place] = tokens
    random = np.random.default_rng(5)
    useful = truth.any(1) | (random.random(count) < max(0.05, min(1.0, 8000 / count)))
    model = train(words, chains[useful], truth[useful], [0, 1])
    return ToxicityModel(model, *_curve(_toxic_words(strings, model), toxic))


def _toxic_words(texts: list[str | None], model: WordModel) -> np.ndarray:
    """Per text: the count of its toxic words, each by its squared marginal."""
    counted = np.zeros(len(texts))
    for strings, rows, _ in text_pieces(texts):
        words = find_words(strings)
        counted += np.bincount(np.array(rows)[words.string], model.marginals(words)[:, 1] ** 2, len(texts))
    return counted


def _curve(toxic_words: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the log of the count of toxic words. Civil
    texts together weigh three times as much as toxic ones, as most texts are civil."""
    x = np.log(toxic_words + 1e-3)
    weight = np.where(toxic, 0.25 / max(1, toxic.sum()), 0.75 / max(1, (~toxic).sum()))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        design = np.stack([x, np.ones_like(x)])
        gradient = design @ (weight * (toxic - p)) - 1e-3 * np.array([slope, 0])
        curvature = (design * weight * p * (1 - p)) @ design.T + np.diag([1e-3, 1e-6])
        step = np.linalg.solve(curvature, gradient)
        slope, shift = slope + np.clip(step[0], -1, 1), shift + np.clip(step[1], -2, 2)
    return float(max(slope, 1e-3)), float(shift)


def find_toxicity(texts: list[str | None], model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Per text: its score, and its toxic spans as character offsets with a probability."""
    counted, spans = np.zeros(len(texts)), [[] for _ in texts]
    for strings, rows, offsets in text_pieces(texts):
        words = find_words(strings)
        marginal = model.words.marginals(words)[:, 1]
        counted += np.bincount(np.array(rows)[words.string], marginal**2, len(texts))
        last = -2
        for i in np.flatnonzero(marginal >= 0.5).tolist():
            string = words.string[i]
            start, end, p = int(words.start[i]) + offsets[string], int(words.end[i]) + offsets[string], float(marginal[i])
            own = spans[rows[string]]
            if last == i - 1 and own and words.string[last] == string:
                own[-1] = {"start": own[-1]["start"], "end": end, "probability": max(p, own[-1]["probability"])}
            else:
                own.append({"start": start, "end": end, "probability": p})
            last = i
    return model.scores(counted), spans


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and toxic ``spans`` of every document, from ``text`` alone.

    Missing and empty texts score as texts without toxic words; repeated rows score each."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, spans = find_toxicity(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(spans, span)], ["doc_id", "score", "spans"])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start: long, end: long, probability: double>>")


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of the labels that are not held out, one for each id."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return keep_rows(docs, lambda texts: find_toxicity(texts, model)[0] < threshold)


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, learned from labels that are not held out."""
    scored = score_toxicity(docs, fit_toxicity_model(docs, known_labels(labels)))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
