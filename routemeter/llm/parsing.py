"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by its content alone. Deterministic coin tossing gives every
symbol a small label from the lowest bit in which it differs from the one before, until six
labels are left and neighbours still differ; phrases begin where labels are smallest. Each
phrase's name is a hash of its symbols, and the names are parsed again, level by level. A
symbol's place in a phrase depends on a few neighbours only, so equal substrings have equal
phrases inside, wherever they stand.

The fingerprint samples the names of the phrases of all levels but the lowest: each of 64
cells keeps the smallest name that falls into it. The part of cells in which two
fingerprints agree estimates how many phrases their texts share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemeter.llm.batches import small_batches
from routemeter.llm.word_chains import _powers, text_pieces

CELLS = 64
FIRST_LEVEL = 2
#: From 64 bits, labels shrink to at most 127, 13, 7 and 5.
TOSSES = 4


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below six; neighbours that differ still do. ``first`` marks the beginnings of
    texts, which toss against their own complement."""
    for _ in range(TOSSES):
        before = np.empty_like(names)
        before[1:] = names[:-1]
        before[first] = ~names[first]
        differs = names ^ before
        lowest = differs & (~differs + names.dtype.type(1))
        names = 2 * np.bitwise_count(lowest - names.dtype.type(1)) + ((names & lowest) != 0)
    return names


def _mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (names ^ (names >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def _without_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one symbol turn into one symbol, so that neighbours differ."""
    new = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=new[1:])
    new[first] = True
    at = np.flatnonzero(new)
    if len(at) == len(names):
        return names, first
    length = np.empty_like(at)
    length[:-1] = at[1:] - at[:-1]
    length[-1] = len(names) - at[-1]
    runs = np.flatnonzero(length > 1)
    names = names[at]
    names[runs] += ((length[runs] % 3847) * 0x110000).astype(names.dtype)
    return names, np.searchsorted(at, first)


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: the names of the phrases of the symbols. ``first`` has the
    place at which each text begins, in the symbols and in the result."""
    names, first = _without_runs(names, first)
    label = _toss(names, first)
    begins = np.zeros(len(names), bool)
    begins[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] <= label[2:])
    begins[first[1:] - 1] = False  # a text's last symbol ends a phrase
    begins[first] = True
    at = np.flatnonzero(begins)
    power, inverse = _powers(1 << max(16, int(len(names) + 1).bit_length()))
    total = np.zeros(len(names) + 1, np.uint64)
    np.cumsum((names + names.dtype.type(1)) * power[: len(names)], out=total[1:])
    return _mix((total[np.append(at[1:], len(names))] - total[at]) * inverse[at]), np.searchsorted(at, first)


def fingerprints(texts: list[str | None]) -> list[str]:
    """256 hexadecimal digits for each text, four for each cell. Empty: all zeros."""
    cells = np.full(len(texts) * CELLS, np.iinfo(np.uint64).max, np.uint64)
    for strings, rows, _ in text_pieces(texts):
        names = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.fromiter(map(len, strings), np.int64, len(strings))
        first, row, level = np.cumsum(size) - size, np.array(rows, np.int64), 0
        while len(first):
            names, first = phrases(names, first)
            level += 1
            size = np.append(first[1:], len(names)) - first
            alone = size == 1
            if level < FIRST_LEVEL:
                used, owner = names[first[alone]], row[alone]
            else:
                used, owner = names, np.repeat(row, size)
            np.minimum.at(cells, owner * CELLS + (used >> np.uint64(58)).astype(np.int64), used)
            if alone.any():
                names = names[np.repeat(~alone, size)]
                size, row = size[~alone], row[~alone]
                first = np.cumsum(size) - size
    empty = cells == np.iinfo(np.uint64).max
    short = np.where(empty, 0, cells % np.uint64(65535) + np.uint64(1)).astype(">u2").reshape(-1, CELLS)
    return [cell.tobytes().hex() for cell in short]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` without the text columns that are keys of ``columns``, and with their
    fingerprints under the names given there. Missing texts count as empty."""
    rest = [c for c in docs.columns if c not in columns]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [pa.array(fingerprints(batch.column(c).to_pylist()), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *prints], [*rest, *columns.values()])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest]
    return docs.mapInArrow(marked, ", ".join([*kinds, *(f"`{c}` string" for c in columns.values())]))


def likeness(a: Column, b: Column) -> Column:
    """The part of phrases that two fingerprints share, from 0 to 1; of two empty texts, 1."""
    cells = F.sequence(F.lit(0), F.lit(CELLS - 1))
    pair = F.transform(cells, lambda i: F.struct(F.substring(a, i * 4 + 1, F.lit(4)).alias("a"), F.substring(b, i * 4 + 1, F.lit(4)).alias("b")))
    held = F.filter(pair, lambda p: (p["a"] != "0000") | (p["b"] != "0000"))
    return F.when(F.size(held) == 0, 1.0).otherwise(F.size(F.filter(held, lambda p: p["a"] == p["b"])) / F.size(held))
