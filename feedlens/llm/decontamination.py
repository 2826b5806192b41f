"""Find benchmark passages in training documents with an FM-index per shard.

Every task cuts its documents into shards and builds an FM-index over each shard's words.
All test phrases are searched backwards at once through the ranks of a wavelet matrix, their
places are read from sampled suffix positions, and overlapping places merge into removal
spans. Words that no phrase uses can't be part of a match, so the index holds only the runs
of words that the phrases use. Documents are never shuffled.

The phrases travel to every task. They are bounded: a benchmark of more than
``block_words`` words is searched block by block, each in its own pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.texts import add_columns, plain_words, texts_of
from feedlens.session import checkpoint_dir

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_WORD = re.compile("[^\\x00-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7f]+")  # as in plain_words, in any case
_END, _BREAK, _FIRST_WORD = 0, 1, 2  # symbols: end of the index text, break between runs, words


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(text), 1
    rank = text.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - step)] = rank[step:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Ranks and symbols of an integer sequence, one bit per level, for arrays of queries."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = n_symbols.bit_length()
        self.ones, self.zeros, self.level_bits = [], [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.level_bits.append(bit.astype(bool))
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def _down(self, level: int, bit: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = self.ones[level][at]
        return np.where(bit, self.zeros[level] + ones, at - ones)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        first = np.zeros_like(at)
        for level in range(self.bits):
            bit = (symbol >> (self.bits - 1 - level)) & 1 == 1
            first, at = self._down(level, bit, first), self._down(level, bit, at)
        return at - first

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for level in range(self.bits):
            bit = self.level_bits[level][at]
            found, at = found * 2 + bit, self._down(level, bit, at)
        return found


class FMIndex:
    """Counts and locates phrases in a text of symbols that ends with its only ``_END``."""

    def __init__(self, text: np.ndarray, n_symbols: int, sample: int = 8):
        suffixes = suffix_array(text)
        self.wavelet = WaveletMatrix(text[suffixes - 1], n_symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.sampled = suffixes % sample == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.positions = suffixes[self.sampled]

    def _back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.wavelet.rank(symbol, at)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase: phrases are right-aligned rows of symbols."""
        width = phrases.shape[1]
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for step in range(width):
            active = np.flatnonzero((lengths > step) & (low < high))
            symbol = phrases[active, width - 1 - step]
            low[active], high[active] = self._back(symbol, low[active]), self._back(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to the nearest sampled position."""
        found, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            known = self.sampled[rows]
            found[left[known]] = self.positions[self.sample_rank[rows[known]]] + steps
            rows, left, steps = rows[~known], left[~known], steps + 1
            rows = self._back(self.wavelet.symbol(rows), rows)
        return found


class Phrases:
    """Distinct test phrases as symbols, and the items that hold each of them."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            symbols = [self.vocabulary.setdefault(w, len(self.vocabulary) + _FIRST_WORD) for w in plain_words(text)]
            for start in range(max(1, len(symbols) - window + 1) if symbols else 0):
                holders.setdefault(tuple(symbols[start : start + window]), set()).update({item} - {None})
        self.items = [sorted(h) for h in holders.values()]
        self.lengths = np.array([len(p) for p in holders], np.int64)
        self.symbols = np.zeros((len(holders), window), np.int64)
        for row, phrase in enumerate(holders):
            self.symbols[row, window - len(phrase) :] = phrase

    def find(self, documents: list[list[bytes]]) -> tuple[list[list[tuple[int, int]]], list[list[str]]]:
        """For each document of a shard, its merged hit spans (in words) and the items found."""
        counts = np.array([len(d) for d in documents], np.int64)
        ends = np.cumsum(counts)
        spans, items = [[] for _ in documents], [set() for _ in documents]
        symbols = np.concatenate(
            [np.fromiter(map(self.vocabulary.get, d, repeat(0)), np.int64, len(d)) for d in documents] or [np.zeros(0, np.int64)]
        )
        text, source = self._index_text(symbols, ends)
        if len(text) > 1:
            index = FMIndex(text, len(self.vocabulary) + _FIRST_WORD)
            low, high = index.search(self.symbols, self.lengths)
            phrase = np.repeat(np.arange(len(low)), high - low)
            rows = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[phrase]
            start = source[index.locate(rows)]
            document = np.searchsorted(ends, start, side="right")
            for d, p in np.unique(np.stack([document, phrase], 1), axis=0).tolist():
                items[d].update(self.items[p])
            edges = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + self.lengths[phrase], -1)
            covered = np.cumsum(edges[:-1]) > 0
            first = np.concatenate([[0], ends[:-1]])
            opens, closes = _runs(covered, first)
            for d, a, b in zip(np.searchsorted(ends, opens, side="right").tolist(), opens.tolist(), closes.tolist()):
                spans[d].append((a - int(first[d]), b - int(first[d])))
        return spans, [sorted(i) for i in items]

    def _index_text(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of phrase words that are long enough for a match, and where each symbol comes from."""
        known = symbols > 0
        starts, stops = _runs(known, np.concatenate([[0], ends[:-1]]))
        long = stops - starts >= self.lengths.min(initial=1 << 30)
        starts, sizes = starts[long], (stops - starts)[long] + 1  # one more for the break after each run
        offsets = np.cumsum(sizes) - sizes
        source = np.arange(int(sizes.sum())) + np.repeat(starts - offsets, sizes)
        text = np.append(symbols, 0)[source]
        text[offsets + sizes - 1] = _BREAK
        return np.append(text, _END), np.append(source, 0)


def _runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags, cut at the documents' first words."""
    new = np.zeros(len(flags) + 1, bool)
    new[first[first < len(flags)]] = new[-1] = True
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(flags & (new[:-1] | ~padded[:-2])), np.flatnonzero(flags & (new[1:] | ~padded[2:])) + 1


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    block, words = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text")).toLocalIterator():
        text = (row[1] or "").encode()
        if block and words + len(text) // 2 > block_words:
            yield block
            block, words = [], 0
        block.append((row[0], text))
        words += len(text) // 2
    yield block


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges that cover the same words and don't touch."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(merged.pop()[1], end)
        merged.append((start, end))
    return merged


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with each range of words cut to one space."""
    words = [m.span() for m in _WORD.finditer(text)]
    starts = [0, *(words[end - 1][1] for _, end in spans)]
    ends = [*(words[start][0] for start, _ in spans), len(text)]
    return " ".join(text[a:b] for a, b in zip(starts, ends))


def _find(documents: DataFrame, benchmark: DataFrame, window: int, shard_words: int, block_words: int, cut: bool) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` and ``hit_items``; with ``cut``, hits are cut out of ``text``.

    Each block of benchmark items has a pass of its own; its result is checkpointed and the block
    freed before the next one starts.
    """
    checkpoint_dir(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(SPAN)),
        T.StructField("hit_items", T.ArrayType(T.StringType())),
    ]
    found, phrases, coming = documents, None, _blocks(benchmark, block_words)
    block = next(coming)
    while block is not None:
        following = next(coming, None)
        last, again = following is None, phrases is not None
        if again:
            found = found.checkpoint()
            phrases.destroy()
        phrases = sc.broadcast(Phrases(block, window))

        def start(phrases=phrases, last=last, again=again):
            def compute(batch: pa.RecordBatch) -> list:
                spans, items, counts, shard, size = [], [], [], [], 0
                for text in [*texts_of(batch), False]:
                    words = plain_words(text) if text is not False else []
                    if shard and (text is False or size + len(words) > shard_words):
                        for whole, part in zip((spans, items), phrases.value.find(shard)):
                            whole += part
                        shard, size = [], 0
                    if text is not False:
                        shard.append(words)
                        counts.append(len(words))
                        size += len(words)
                if again:
                    earlier = batch.column("_earlier_spans").to_pylist()
                    spans = [_merged([*own, *((s["start"], s["end"]) for s in before)]) for own, before in zip(spans, earlier)]
                    items = [sorted({*own, *before}) for own, before in zip(items, batch.column("_earlier_items").to_pylist())]
                columns = [counts, [[{"start": a, "end": b} for a, b in s] for s in spans], items]
                if cut and last:
                    columns.append([_without(t.as_py(), s) if s else t.as_py() for t, s in zip(batch.column("text"), spans)])
                return columns

            return compute

        earlier = found.withColumnsRenamed({"hit_spans": "_earlier_spans", "hit_items": "_earlier_items"}) if again else found
        text = [T.StructField("text", T.StringType())] if cut and last else []
        found = add_columns(earlier, [*fields, *text], start)
        if again:
            found = found.drop("_earlier_spans", "_earlier_items")
        block = following
    return found


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, shard_words: int = 1 << 18, block_words: int = 1 << 22
) -> DataFrame:
    """``documents`` with the passages they share with ``benchmark`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    Adds ``n_words``, ``hit_spans`` (merged word ranges, end exclusive, in order) and
    ``hit_items`` (sorted distinct ids, as strings). A null or empty text has no words and no
    hits; items without words match nothing; an item without an id marks its spans but is not
    listed; repeated items count once. Columns of these names are replaced, others are kept.
    """
    return _find(documents, benchmark, window, shard_words, block_words, cut=False)


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, shard_words: int = 1 << 18, block_words: int = 1 << 22
) -> DataFrame:
    """``documents`` without the passages they share with ``benchmark``, each cut to one space.

    Documents without hits stay as they are, empty ones included. A document of which no word
    is left is dropped.
    """
    found = _find(documents, benchmark, window, shard_words, block_words, cut=True)
    return found.where((F.size("hit_spans") == 0) | (hit_words("hit_spans") < F.col("n_words"))).select(*documents.columns)


def hit_words(spans):
    """Number of words in an array of merged ranges."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
