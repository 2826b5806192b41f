"""Token ids of whole texts, encoded once per distinct word and worker."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, compress, pairwise
from operator import not_
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedlens.llm.texts import blocks, release_memory, texts_of

#: ASCII punctuation right after a letter or digit; the two never share a token.
_MARK = r"([\pL\pN])([!-/:-@\[-`{-~])"
#: Words of letters that a vocabulary's rules may change or set apart.
_LETTERS = ["ab", "aB", "éÉ", "ßı", "aΣ", "ς", "ﬁ", "ｆ", "漢字", "각"]


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text, to send to the workers; by default ``name`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Characters(dict):
    """How a tokenizer's rules write single characters for its model, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({ord(" "): " "})
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        text = self.normalizer.normalize_str(chr(code)) if self.normalizer else chr(code)
        self[code] = "".join(part for part, _ in self.splitter.pre_tokenize_str(text)) if self.splitter else text
        return self[code]


class TextEncoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids.

    Where white space only separates words and case is ignored, as in word vocabularies, a text's
    ids are those of its words in order. Words repeat, so each call encodes its distinct words
    once, and the ids of about ``limit`` words are kept for later calls. Other vocabularies,
    and texts that may hold a special token (``<|``), are encoded as a whole.
    """

    def __init__(self, vocabulary: str, limit: int = 1 << 19):
        self.tokenizer, self.limit = Tokenizer.from_str(vocabulary), limit
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        spaced, apart = self._encode(["A ab\n\tb, ", "a", "ab", "b", ",", " \r\n"]), slice(1, 5)
        self.by_word = spaced[0] == b"".join(spaced[apart]) and not spaced[5]
        self.characters = Characters(self.tokenizer)
        self.letters_pass = self.by_word and self._encode_letters(_LETTERS) == self._encode(_LETTERS)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [_pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of composed words of letters, which the rules change character by character, if at all."""
        written = " ".join(words).translate(self.characters).split(" ") if words else []
        tokens = list(map(self.tokenizer.model.tokenize, written))
        ids = _pack([token.id for word in tokens for token in word])
        return [ids[start:end] for start, end in pairwise(accumulate((4 * len(word) for word in tokens), initial=0))]

    def _encode_new(self, words: list[str]) -> pa.BinaryArray:
        """Ids of words not seen before."""
        # İ is a letter and a mark in lower case
        plain = [self.letters_pass and w.isalpha() and "İ" not in w and is_normalized("NFC", w) for w in words]
        letters = iter(self._encode_letters(list(compress(words, plain))))
        others = iter(self._encode(list(compress(words, map(not_, plain)))))
        return pa.array([next(letters if p else others) for p in plain], pa.binary())

    def _ids_of(self, words: pa.StringArray, repeated: np.ndarray) -> pa.BinaryArray:
        """Ids of distinct words; when too many are known, only words met repeatedly are kept."""
        at = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        unknown = at < 0
        at[unknown] = np.arange(len(self.words), len(self.words) + np.count_nonzero(unknown))
        new = words.filter(pa.array(unknown))
        listed = new.to_numpy(zero_copy_only=False).tolist()
        found = [self._encode_new(listed[start : start + 1024]) for start in range(0, len(new), 1024)]
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, *found])
        ids = self.ids.take(pa.array(at))
        if len(self.words) > self.limit:
            kept = pa.array(repeated | ~unknown)
            self.words, self.ids = words.filter(kept), ids.filter(kept)
        return ids

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        if not self.by_word:
            return self._encode([(t or b"").decode() for t in texts])
        whole = {i: t for i, t in enumerate(texts) if t and b"<|" in t}
        column = pa.array([b"" if i in whole else t or b"" for i, t in enumerate(texts)], pa.binary()).cast(pa.string())
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(column), _MARK, r"\1 \2"))
        words = split.values.dictionary_encode()
        ids = self._ids_of(words.dictionary, np.bincount(words.indices, minlength=len(words.dictionary)) > 1).take(words.indices)
        _, edges, data = ids.buffers()
        edges, data = np.frombuffer(edges, np.int32)[split.offsets].tolist(), memoryview(data or b"")
        found = [data[start:end].tobytes() for start, end in zip(edges, edges[1:])]
        for i, text in whole.items():
            (found[i],) = self._encode([text.decode()])
        return found


_of_worker = lru_cache(maxsize=1)(TextEncoder)


def encoded_blocks(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A task's batches in blocks of bounded size, each with the ids of its texts.

    The vocabulary and the ids of common words stay loaded for the worker's later tasks.
    """
    encoder = _of_worker(vocabulary)
    try:
        for batch in blocks(batches):
            yield batch, encoder(texts_of(batch))
    finally:
        release_memory()
