"""Packing tokenized documents into sequences of a fixed length.

Bounded-space online best-fit: pieces arrive in any order and go to the open sequence with
the least free space that still holds them. A bitset keyed by free space finds it in one
step. A fixed number of sequences is open; when one more is needed, the fullest closes.
Pieces wait in a small queue that hands out its longest first, since short ones fill gaps.

Documents keep the order of their table, which may be a mixed stream. Contiguous ranges of it
are packed one by one. What a range's open sequences hold at its end, if they have much free
space, is packed once more with that of its neighbours. A sequence's number is the place of
its first piece, so sequences read by number follow the stream."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from routemeter.llm.batches import ROWS, small_batches, small_transfers
from routemeter.llm.stored_order import with_positions
from routemeter.sources.storage import new_folder

CAPACITY = 2048
OPEN_SEQUENCES = 4096
QUEUE = 1000
END_ID = 0
#: Documents in a range of the stream.
RANGE = 10_000
#: Open sequences with less free space than this at the end of a range stay as they are.
WORTH_FILLING = 32
PIECES_PER_TASK = 4000
CACHED_WORDS = 250_000

#: A piece's place in the stream, document, number there, first token there, and ids.
Piece = tuple[int, object, int, int, bytes]

#: Texts in which a full stop or comma is not a token of its own, or that need care as a
#: whole: separators that are no white space to the tokenizer, special tokens, sigma.
_JOINED_MARKS = re.compile(r"(?:[^\w\s]|_)[.,]|[.,](?:[^\w\s]|_)")
_WHOLE = re.compile("[\x1c-\x1fΣ]|<\\|")
#: What a tokenizer must do with a text for its words to be tokens of their own.
_WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordIds(dict):
    """A tokenizer's ids of white-space separated words, as little-endian bytes.

    If the tokenizer lower-cases texts and splits them at white space first, a text's ids are
    those of its words one after the other, and the ids of frequent words are remembered.
    Any other tokenizer gets whole texts."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())
        normalizers = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        splitters = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_words = normalizers == _WORD_NORMALIZERS and splitters[0].get("pattern") == {"Regex": _WORD_PATTERN}
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < "ɐ":
            letters = word if word.isascii() else self.bytes_as_letters.pre_tokenize_str(word)[0][0]
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as the tokenizer gives them for it."""
        if not self.by_words or _WHOLE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = text.lower()
        if not _JOINED_MARKS.search(text):
            text = text.replace(".", " . ").replace(",", " , ")
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """The tokenizer of a file, loaded once in each worker."""
    return WordIds(path)


class BestFit:
    """Open sequences, by free space. ``place`` gives each piece a sequence and an offset;
    ``closed`` lists the sequences that take no more."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.open: dict[int, list[int]] = {}
        self.free, self.held, self.made = 0, 0, 0
        self.closed: list[int] = []

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free >> length
        if fitting:
            space = (fitting & -fitting).bit_length() - 1 + length
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.open.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.held += 1
            if self.held > self.most:
                self.closed.append(self._take((self.free & -self.free).bit_length() - 1))
        else:
            self.closed.append(sequence)
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        same = self.open[space]
        sequence = same.pop()
        self.held -= 1
        if not same:
            del self.open[space]
            self.free ^= 1 << space
        return sequence


def _piece_bits(capacity: int) -> int:
    """Bits for the number of a piece in its document, as long as a text can be."""
    return ((1 << 32) // capacity).bit_length()


def _cut_texts(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[Piece]:
    """The token pieces of every document (``doc_id``, ``text``, ``position``)."""
    encode, bits = word_ids(tokenizer).encode, _piece_bits(capacity)
    for batch in small_batches(batches):
        for text, doc_id, position in zip(batch.column("text"), batch.column("doc_id").to_pylist(), batch.column("position").to_pylist()):
            raw = encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
            for k, at in enumerate(range(0, len(raw), 4 * capacity)):
                yield (position << bits) + k, doc_id, k, at // 4, raw[at : at + 4 * capacity]


def _stored_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in small_batches(batches):
        ids = (x.as_py() if isinstance(x, pa.BinaryScalar) else x.values.to_numpy().tobytes() for x in batch.column("ids"))
        yield from zip(*(batch.column(c).to_pylist() for c in ("place", "doc_id", "piece", "start")), ids)


def _fill(pieces: Iterator[Piece], capacity: int, most: int, last: bool) -> Iterator[tuple[list[tuple], bool]]:
    """The (piece, offset) pairs of every sequence of one range, and whether they should be
    packed anew; such pieces come one by one."""
    fit, held = BestFit(capacity, most), {}
    for queue in batched(pieces, QUEUE):
        for piece in sorted(queue, key=lambda p: len(p[-1]), reverse=True):
            sequence, offset = fit.place(len(piece[-1]) // 4)
            held.setdefault(sequence, []).append((piece, offset))
            while fit.closed:
                yield held.pop(fit.closed.pop()), False
    for space, same in fit.open.items():
        for sequence in same:
            if last or space < WORTH_FILLING:
                yield held.pop(sequence), False
            else:
                yield from (([(piece, 0)], True) for piece, _ in held.pop(sequence))


def _pack(rows: DataFrame, pieces: Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]], ids: str, capacity: int, most: int, last: bool) -> DataFrame:
    """``sequence_id``, ``ids``, ``parts`` and whether to pack them ``again``.

    Each task makes its ``pieces`` from its ``rows`` as it goes, so that the ids of a text
    pass no further process on their way into a sequence."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"sequence_id long, again boolean, ids {ids}, parts array<struct<doc_id: {kind}, piece: int, start: long, length: long, offset: long>>")
    arrow, bits = to_arrow_schema(schema), _piece_bits(capacity)

    def sequence(held: list[tuple], again: bool) -> dict:
        parts = [{"doc_id": d, "piece": k, "start": start, "length": len(ids) // 4, "offset": offset} for (_, d, k, start, ids), offset in held]
        whole = b"".join(p[-1] for p, _ in held)
        return {"sequence_id": min(p[0] for p, _ in held), "again": again, "ids": whole if ids == "binary" else np.frombuffer(whole, "<i4"), "parts": parts}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = groupby(pieces(batches), key=lambda p: None if last else (p[0] >> bits) // RANGE)
        filled = (sequence(*x) for _, same in ranges for x in _fill(same, capacity, most, last))
        for some in batched(filled, ROWS):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    return rows.mapInArrow(pack, schema)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, ids: str = "array<int>") -> DataFrame:
    """The sequences that hold all ``docs``: ``sequence_id``, their ``ids`` (``array<int>``, or
    ``binary`` for little-endian bytes), and ``parts``, the place of every piece in its
    document and in the sequence.

    A document is its text's ids and an end id, so an empty or missing text is one token.
    Only documents longer than ``capacity`` are cut. Repeated rows are packed each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(docs.sparkSession, "packed")
    slim = with_positions(docs.select("doc_id", "text"))
    with small_transfers(docs.sparkSession):
        _pack(slim, partial(_cut_texts, tokenizer=tokenizer, capacity=capacity), ids, capacity, OPEN_SEQUENCES, last=False).write.parquet(folder)
    once = docs.sparkSession.read.parquet(folder)
    left = once.where("again").select(F.col("sequence_id").alias("place"), "parts", "ids")
    left = left.select("place", *[F.col("parts")[0][c].alias(c) for c in ("doc_id", "piece", "start")], "ids")
    tasks = max(1, round(left.count() / PIECES_PER_TASK))
    near = left.repartitionByRange(tasks, "place").sortWithinPartitions("place")
    return once.where("not again").union(_pack(near, _stored_pieces, ids, capacity, OPEN_SEQUENCES, last=True)).drop("again")


def piece_places(packed: DataFrame) -> DataFrame:
    """Where every piece of every document went, with a checksum of the ids found there."""
    part = packed.select("sequence_id", "ids", F.explode("parts").alias("part")).select("part.*", "sequence_id", "ids")
    ids = F.expr("substring(ids, cast(4 * offset + 1 as int), cast(4 * length as int))")
    return part.select("doc_id", "piece", "start", "length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "offset")


def training_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All documents as sequences: ``sequence_id``, in the order of the table, their token
    ``ids``, the ``doc_ids`` they hold and the ``offsets`` at which these begin.

    ``tokenizer`` is a file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names."""
    packed = pack_texts(docs, tokenizer, capacity)
    return packed.select("sequence_id", "ids", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document is in the sequences of ``training_sequences``."""
    return piece_places(pack_texts(docs, tokenizer, capacity, ids="binary"))
