import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from feedlens.llm.lexical_packing import (
    Distinct,
    LexicalIndex,
    _document_frequencies,
    _encoded,
    pack_similar_documents,
    powers_of_two,
)
from feedlens.llm.token_ids import read_vocabulary


def check_sequences(rows, texts, capacity):
    """Every document's ids lie once in gapless pieces; every sequence is full or a power of two long."""
    tokenizer, pieces, sequences = Tokenizer.from_str(read_vocabulary()), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, found in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, crc, tokens in sorted(found):
            assert (start, tokens, crc) == (at, len(ids), crc32(ids[at : at + length].tobytes()))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity and (end == capacity or end & (end - 1) == 0)
    return sequences


def test_sequences_hold_every_id_once_without_padding(spark, documents_of, invented_texts):
    texts = dict(enumerate(invented_texts))
    for capacity, shard in ((64, 3000), (2048, 1 << 20), (100, 500)):
        rows = pack_similar_documents(documents_of(texts.items(), 4), capacity, shard_tokens=shard).collect()
        if capacity & (capacity - 1) == 0:
            sequences = check_sequences(rows, texts, capacity)
            total = sum(r.length for r in rows)
            assert len(sequences) <= total // capacity + (1 + total // shard) * capacity.bit_length()
        assert max(Counter(r.sequence_id for r in rows).values()) > 1


def test_similar_documents_share_sequences(spark, documents_of):
    """Made-up texts on ten subjects, each with words of its own."""
    rng = random.Random(3)
    letters = [c for c in "abcdefghijklmnopqrstuvwxyz"]
    words = [["".join(rng.choices(letters, k=6)) for _ in range(60)] for _ in range(11)]
    texts = {i: " ".join(rng.choices(words[i % 10] + words[10][:20], k=40)) for i in range(400)}
    together = defaultdict(set)
    for r in pack_similar_documents(documents_of(texts.items()), 1024).collect():
        together[r.sequence_id].add(r.doc_id)
    pairs = [a % 10 == b % 10 for docs in together.values() for a in docs for b in docs if a < b]
    assert sum(pairs) > 0.6 * len(pairs)


def test_bm25_scores():
    rng = np.random.default_rng(2)
    documents = [rng.integers(0, 50, rng.integers(1, 80)).astype(np.uint32) for _ in range(40)]
    counts = [Counter(d.tolist()) for d in documents]
    idf, mean = rng.random(50), np.mean([len(d) for d in documents])
    query = [3, 7, 20, 49]
    expected = [
        sum(idf[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in query) for d, c in zip(documents, counts)
    ]
    np.testing.assert_allclose(LexicalIndex(documents, idf, mean).scores(np.array(query)), expected)


def test_bm25_scores_of_rare_and_common_terms():
    rng = np.random.default_rng(4)
    documents = [np.concatenate([rng.integers(0, 9, 20), rng.integers(9, 900, 5)]).astype(np.uint32) for _ in range(60)]
    index = LexicalIndex(documents, np.ones(900), 25)
    assert 0 < len(index.rows) < 20
    query = np.unique(documents[7])
    expected = [sum(c[t] * 2.2 / (c[t] + 1.2) for t in query.tolist()) for c in (Counter(d.tolist()) for d in documents)]
    np.testing.assert_allclose(index.scores(query), expected)


def test_document_frequencies(documents_of, spark, scratch):
    texts = ["some words", 'some " quotes', None, "words words"]
    _encoded(documents_of(enumerate(texts), 3), 1, read_vocabulary()).write.parquet(f"{scratch}/encoded")
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = Counter(t for text in texts for t in {1, *tokenizer.encode(text or "", add_special_tokens=False).ids})
    found = _document_frequencies(spark.read.parquet(f"{scratch}/encoded"))
    assert {int(t): int(found[t]) for t in np.flatnonzero(found)} == expected


def test_small_parts():
    assert powers_of_two(2047) == [1 << b for b in range(10, -1, -1)] and powers_of_two(0) == []
    assert sorted(Distinct()(np.array([5, 70_000, 5, 1, 70_000], np.uint32)).tolist()) == [1, 5, 70_000]
    assert all(math.log2(p).is_integer() for p in powers_of_two(777))


def test_odd_rows(spark, documents_of):
    assert pack_similar_documents(documents_of([])).count() == 0
    twice = documents_of([(1, "some words"), (1, "some words"), (None, None), (None, "")])
    rows = pack_similar_documents(twice.withColumn("ids", twice.text)).collect()
    assert sorted((r.doc_id is None, r.doc_tokens) for r in rows if r.start == 0) == [(False, 3), (False, 3), (True, 1), (True, 1)]
