"""Language identification of mixed-language text, word by word.

A chain model labels every word with a language (see ``word_chains``). A document's
language is the one with the largest expected share of its words; that share is the
score. Texts without a letter, empty texts and missing texts are ``und`` with score 0."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.llm.batches import small_batches
from routemeter.llm.samples import is_held_out, sample_texts
from routemeter.llm.word_chains import CHAIN, WordModel, chain_places, find_all_words, find_words, text_pieces, train

UNKNOWN = "und"
PER_LANGUAGE = 250
MAX_TRAINING_CHARS = 10_000


def fit_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE, max_chars: int = MAX_TRAINING_CHARS) -> WordModel:
    """Learn from ``text`` and ``lang`` of a bounded sample of ``docs``.

    Each sampled text teaches its words as its language. To learn how languages follow
    each other, half of the training chains continue with the words of another one."""
    texts = sample_texts(docs, "lang", per_language, max_chars)
    labels = list(texts)
    strings = [t for k in labels for t in texts[k]]
    language = np.repeat(np.arange(len(labels)), [len(texts[k]) for k in labels])
    words = find_all_words(strings)
    if not len(words):
        return WordModel(labels, np.zeros((1 << 18, len(labels)), np.float32), np.zeros(len(labels), np.float32), np.zeros((len(labels),) * 2, np.float32))
    chain, place, count = chain_places(words.string)
    chains, truth = np.full((count, CHAIN), -1), np.zeros((count, CHAIN), np.int64)
    chains[chain, place] = np.arange(len(words))
    truth[chain, place] = language[words.string]
    random = np.random.default_rng(11)
    other, cut = random.permutation(count), random.integers(1, CHAIN, count)
    joined = (np.arange(CHAIN) >= cut[:, None]) & (random.random(count) < 0.5)[:, None] & (chains[np.arange(count), cut - 1] >= 0)[:, None]
    return train(words, np.where(joined, chains[other], chains), np.where(joined, truth[other], truth), labels)


def document_languages(texts: list[str | None], model: WordModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Per text: its language, the expected share of its words in it, and how many times
    the most likely language changes from one word to the next."""
    width = max(1, len(model.labels))
    mass, switches = np.zeros((len(texts), width)), np.zeros(len(texts), np.int64)
    for strings, rows, _ in text_pieces(texts) if model.labels else ():
        words, row = find_words(strings), np.array(rows)
        marginal = model.marginals(words)
        at = row[words.string]
        for k in range(width):
            mass[:, k] += np.bincount(at, marginal[:, k], len(texts))
        best = marginal.argmax(1)
        switches += np.bincount(at[1:][(best[1:] != best[:-1]) & (at[1:] == at[:-1])], minlength=len(texts))
    total = mass.sum(1)
    names = [model.labels[k] if n else UNKNOWN for k, n in zip(mass.argmax(1), total, strict=True)]
    return names, np.clip(mass.max(1) / np.maximum(total, 1e-9), 0, 1), switches


def language_runs(text: str, model: WordModel) -> list[tuple[int, int, str]]:
    """The stretches of a text in one language: first character, end, language."""
    runs: list[tuple[int, int, str]] = []
    for strings, _, offsets in text_pieces([text]):
        words = find_words(strings)
        best = model.marginals(words).argmax(1)
        for string, start, end, k in zip(words.string.tolist(), words.start.tolist(), words.end.tolist(), best.tolist(), strict=True):
            start, end, name = start + offsets[string], end + offsets[string], model.labels[k]
            if runs and runs[-1][2] == name:
                runs[-1] = (runs[-1][0], end, name)
            else:
                runs.append((start, end, name))
    return runs


def label_languages(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``n_switches`` of every document.

    Only ``text`` is looked at. Repeated rows are labelled each; other columns are ignored."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, scores, switches = document_languages(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(switches)], ["doc_id", "lang_pred", "score", "n_switches"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(label, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, n_switches long")


def keep_rows(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes ``keep``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(keep(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def keep_known_languages(docs: DataFrame, model: WordModel, min_share: float = 0.3) -> DataFrame:
    """The documents that have a language: at least ``min_share`` of their words are
    expected to be in it. Texts without letters go."""

    def known(texts: list[str | None]) -> np.ndarray:
        names, scores, _ = document_languages(texts, model)
        return (np.array(names, object) != UNKNOWN) & (scores >= min_share)

    return keep_rows(docs, known)


def document_language_labels(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    return label_languages(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "n_switches")
