"""Licence notices, identifier tags and licence expressions in texts.

One Aho-Corasick pass over a text's words finds all notice phrases, and the words of a
licence tag. The expression behind a tag is parsed by the shunting-yard method and
evaluated: ``or`` leaves the freer choice, ``and`` binds to the stricter licence, and an
exception (``with``) frees halfway. The score is how freely the text may be used by its
strictest notice, from 0 (no notice, or none that is known) to 1."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from routemeter.llm.batches import small_batches

#: Notice phrases that are counted, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: More notice phrases, which add labels only.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "eclipse public license": "epl",
    "all rights reserved": "all-rights-reserved",
}
#: How freely works under a licence may be used, by the beginning of its name.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.5, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "all-rights-reserved": 0.0,
}
TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*", re.IGNORECASE)
_GOES_ON = re.compile(r"(?!v\d)[a-z]")
_BINDS = {"or": 1, "and": 2, "with": 3}
#: Digits, a-z and everything beyond ASCII make words; A-Z turn into a-z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def freedom(licence: str) -> float:
    """By the longest known beginning of the licence's name that ends where a word or version
    does ("gplv3", but not "mitre"); 0 if none is known."""
    known = (k for k in FREEDOM if licence.startswith(k) and not _GOES_ON.match(licence, len(k)))
    return FREEDOM.get(max(known, key=len, default=""), 0.0)


def leading_expression(line: str) -> str:
    """The licence expression with which a line begins, up to the first word that can't belong
    to it: texts that lost their line breaks go on behind a tag."""
    taken, complete, depth = [], False, 0
    for token in _TOKEN.findall(line.lower()):
        token = token.rstrip(".:-")
        follows = token == ")" or token in _BINDS
        if follows != complete or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        complete = complete if token in ("(", ")") else not follows
        taken.append(token)
    return " ".join(taken)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences named in an expression, and its freedom; None if it is malformed."""
    values: list[float] = []
    waiting: list[str] = []
    names: set[str] = set()

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2}[operator])

    operand = False
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if operand:
                return None
            waiting.append(token)
        elif token == ")" or token in _BINDS:
            if not operand:
                return None
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS.get(token, 0):
                apply(waiting.pop())
            if token in _BINDS:
                waiting.append(token)
                operand = False
            elif waiting:
                waiting.pop()
            else:
                return None
        elif operand:
            return None
        else:
            if not waiting or waiting[-1] != "with":
                names.add(token)
            values.append(freedom(token))
            operand = True
    if not operand or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return names, values[0]


@cache
def _phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG_WORDS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """What one text says about its licence; see ``scan_licences``."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    base, labels, values, first, last, count = set(), set(), [], None, None, 0
    seen, at, tagged = 0, 0, False
    for end, phrase in _phrases().iter(line):
        if phrase == TAG_WORDS:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        values.append(freedom(label))
        if phrase in BASE_PHRASES:
            seen, at = seen + line.count(" ", at, end), end
            start = seen - phrase.count(" ") - 1
            base.add(label)
            count += 1
            first, last = start if first is None else min(first, start), start if last is None else max(last, start)
    for tag in _TAG.findall(text) if tagged else ():
        if parsed := evaluate(leading_expression(tag)):
            labels |= parsed[0]
            values.append(parsed[1])
    return {"n_words": len(words), "n_base": count, "first_word": first, "last_word": last, "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": min(values, default=0.0)}


def scan_licences(docs: DataFrame) -> DataFrame:
    """For every document: ``n_words``, the number of places with a base phrase
    (``n_base``) and the first and last word at which one starts, the labels of base
    phrases and of everything found, and the ``score``.

    Missing texts count as empty. A malformed expression adds nothing. Repeated rows are
    scanned each."""
    fields = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [scan(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([f[n] for f in found], k) for n, k in fields)], ["doc_id", *(n for n, _ in fields)])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(scanned, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
