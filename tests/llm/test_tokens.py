import os
import random
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm.packing import fullest_combination, pack_documents, plan_sequences
from feedlens.llm.token_files import EliasFano, read_token_files, write_token_files
from feedlens.llm.token_ids import TextEncoder, encoded_blocks, read_vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@cache
def word_encoder():
    return TextEncoder(read_vocabulary())


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("aAIbé É\u0301\u0307\u00a0\u2003\n\t .,'sS1²<|endoftext|>ſK漢😀…\x1c\x85\x00"), max_size=60))
def test_words_encode_as_in_whole_texts(text):
    encode = word_encoder()
    assert encode.by_word
    whole = encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert encode([text.encode(), None]) == [packed(whole), b""]


def test_words_stay_right_when_others_are_forgotten(tokenizer):
    encode = TextEncoder(read_vocabulary(), limit=3)
    for text in ("one two, two", "two three four É", "one İ two five", "", "Kelvin K two ᄀ\u1161"):
        assert encode([text.encode()]) == [packed(tokenizer.encode(text, add_special_tokens=False).ids)]


def test_later_tasks_know_the_words_of_earlier_ones(monkeypatch):
    batch, vocabulary = pa.RecordBatch.from_pydict({"text": ["some words, and more words"]}), read_vocabulary()
    (first,) = [ids for _, ids in encoded_blocks([batch], vocabulary)]
    monkeypatch.setattr(TextEncoder, "_encode", None)
    monkeypatch.setattr(TextEncoder, "_encode_letters", None)
    assert [ids for _, ids in encoded_blocks([batch], vocabulary)] == [first]


def test_vocabularies_with_spaces_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = TextEncoder(file.read())
    assert not encode.by_word
    assert encode([b"a  b "]) == [packed(encode.tokenizer.encode("a  b ", add_special_tokens=False).ids)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1 << 20), min_size=1, max_size=200))
def test_elias_fano_round_trip(steps):
    values = np.cumsum(steps)
    coded = EliasFano(len(values), *EliasFano.encode(values))
    assert coded[np.arange(len(values))].tolist() == values.tolist()
    assert 8 * (len(coded.low) + len(coded.high)) <= len(values) * (3 + int(values[-1] // len(values)).bit_length()) + 16


def test_files_hold_all_documents_in_order(spark, documents_of, invented_texts, tokenizer, scratch):
    texts = dict(zip(random.Random(5).sample(range(1000), len(invented_texts)), invented_texts))
    write_token_files(documents_of(texts.items(), 5), os.path.join(scratch, "ids"), end_id=1, segment_ids=2000)
    rows = sorted(map(tuple, read_token_files(spark, os.path.join(scratch, "ids")).collect()))
    start = 0
    for row, (doc, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert row == (doc, start, len(ids), crc32(packed(ids)))
        start += len(ids)


def test_files_of_odd_rows(spark, documents_of, scratch):
    write_token_files(documents_of([(None, "a"), (3, None), (3, "b")]), os.path.join(scratch, "odd"), end_id=1)
    rows = read_token_files(spark, os.path.join(scratch, "odd")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (3, 1), (3, 2)]
    write_token_files(documents_of([]), os.path.join(scratch, "none"), end_id=1)
    assert read_token_files(spark, os.path.join(scratch, "none")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
def test_fullest_combination(lengths, space):
    sums = {0}
    for n in lengths:
        sums |= {s + n for s in sums}
    chosen = fullest_combination({n: lengths.count(n) for n in lengths}, space)
    assert sum(chosen) == max(s for s in sums if s <= space)
    assert all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_plan_is_small_and_dense():
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(6, 1.2, 100_000).astype(int) + 1, 2048)
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    plan = plan_sequences(histogram, 2048)
    sequences = max(s + (last - first) // copies for _, first, last, copies, s, _ in plan)
    assert sequences <= -(-lengths.sum() // 2048) * 1.01 + 1
    assert len(plan) < 50_000


def test_every_piece_has_its_own_place(documents_of, invented_texts, tokenizer):
    texts = list(enumerate(invented_texts)) + [(None, "a b"), (3, "c")]
    rows = pack_documents(documents_of(texts), capacity=128).collect()
    expected = []
    for doc, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for n, at in enumerate(range(0, len(ids), 128)):
            part = ids[at : at + 128]
            expected.append((-1 if doc is None else doc, n, at, len(part), crc32(packed(part))))
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5]) for r in rows) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 128
    assert len(sequences) <= sum(e[3] for e in expected) / 128 * 1.03 + 1
    assert pack_documents(documents_of([])).count() == 0
