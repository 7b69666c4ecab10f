"""Packed sequences against the tokenizer itself."""

import os
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import documents, empty, texts
from tokenizers import Tokenizer

from routemeter.llm.packing import BestFit, pack_documents, training_sequences, word_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("abZ é.,'s_!%\n\x1c Σσİ5½中́<|>")), max_size=30))
def test_word_by_word_ids_equal_those_of_the_text(text):
    tokenizer = Tokenizer.from_file(PATH)
    for t in (text, text + "<|endoftext|>.", "don't " + text):
        assert np.frombuffer(word_ids(PATH).encode(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids


def test_ids_of_another_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    rows = [(1, "Hello World, again.  It's  HERE", "en", "s"), (2, None, None, None), (3, "É 😀 x_y", "en", "s")]
    for r in training_sequences(documents(spark, rows), path, 32).collect():
        assert r.ids == [i for d in r.doc_ids for i in ids(other, next(t for n, t, *_ in rows if n == d))]


def test_all_pieces_of_odd_rows_are_placed_once(spark, tokenizer):
    found = pack_documents(documents(spark)).collect()
    want = []
    for doc_id, text, *_ in texts():
        all_ids = ids(tokenizer, text)
        for piece, start in enumerate(range(0, len(all_ids), 2048)):
            part = all_ids[start : start + 2048]
            want.append((doc_id or -1, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted((d if d else -1, *x) for d, *x in want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * -(-sum(w[3] for w in want) // 2048) + 1


def test_sequences_hold_their_documents(spark, tokenizer):
    rows = [(i, f"house number {i}", "en", "s") for i in range(30)]
    held = []
    for r in training_sequences(documents(spark, rows), PATH, 64).collect():
        at = 0
        for doc_id in r.doc_ids:
            own = ids(tokenizer, f"house number {doc_id}")
            assert r.ids[at : at + len(own)] == own
            at += len(own)
            held.append(doc_id)
        assert at == len(r.ids) <= 64
    assert sorted(held) == list(range(30))


def test_the_pipeline_ends_in_sequences_of_all_token_ids(spark, tokenizer):
    found = corpus_pipeline.packed(spark, documents(spark), "").collect()
    pieces = []
    for r in found:
        assert r.offsets[0] == 0 and len(r.ids) <= 2048
        pieces += [(d or -1, tuple(r.ids[a:b])) for d, a, b in zip(r.doc_ids, r.offsets, [*r.offsets[1:], len(r.ids)])]
    want = [(d or -1, tuple(x[i : i + 2048])) for d, text, *_ in texts() for x in [ids(tokenizer, text)] for i in range(0, len(x), 2048)]
    assert sorted(pieces) == sorted(want)


def test_sequences_are_numbered_in_the_order_of_the_stored_stream(spark, tmp_path):
    # Later files are larger, and Spark reads large files first. No two texts share a sequence.
    stream = spark.range(0, 400, 1, 4).where("id % (4 - id div 100) = 0").selectExpr("id as doc_id", "repeat('house ', 69) as text")
    stream.write.parquet(str(tmp_path / "stream"))
    stored = spark.read.parquet(str(tmp_path / "stream"))
    found = training_sequences(stored, PATH, 128).orderBy("sequence_id").collect()
    assert [r.doc_ids for r in found] == [[i] for i in range(400) if i % (4 - i // 100) == 0]


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 6))
def test_every_piece_goes_where_it_fits_best(lengths, most):
    fit, open_ones, closed = BestFit(40, most), {}, []
    for length in lengths:
        fitting = [free for free in open_ones.values() if free >= length]
        sequence, offset = fit.place(length)
        assert 40 - offset == (min(fitting) if fitting else 40) and (sequence in open_ones) == bool(fitting)
        open_ones[sequence] = 40 - offset - length
        if len(open_ones) - (not open_ones[sequence]) > most:
            closed.append(min(free for free in open_ones.values() if free))
        for s in fit.closed:
            left = open_ones.pop(s)
            assert not left or left == closed.pop()
        fit.closed.clear()
    assert not closed


def test_the_fullest_sequence_closes_first():
    fit = BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert fit.place(2) == (1, 7)  # sequence 2 was the fullest of three and is closed


def test_empty_table(spark):
    assert pack_documents(empty(spark)).count() == 0
