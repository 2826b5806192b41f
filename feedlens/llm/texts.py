"""Words, word hashes and added columns: what the text operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWER)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: bytes | None, lower: bool = False) -> list[bytes]:
    """The words between ASCII white space, unchanged or with A-Z lower-cased."""
    text = text or b""
    return (text.translate(_LOWER) if lower else text).split()


def plain_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of letters and digits; every non-ASCII character counts as a letter."""
    return (text or b"").translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive values, in order of their start."""
    count = max(0, len(hashes) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for shift in range(width):
        mixed = mixed * _FACTOR + hashes[shift : shift + count]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A string column of an Arrow batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def blocks(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut where their texts add up to about ``most_bytes``, to bound a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give freed memory back to the system, so that a reused Python worker doesn't hold its last task's peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def add_columns(
    df: DataFrame, fields: list[T.StructField], start: Callable[[], Callable[[pa.RecordBatch], list]]
) -> DataFrame:
    """``df`` with columns that a Python function computes from each Arrow batch.

    ``start`` runs once in each task and returns the function, which returns one list (or
    Arrow array) of values for each field. Columns of ``df`` with the same name, in any
    case, are replaced. Nothing is shuffled.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    schema = T.StructType([*df.select(*kept).schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        compute, batch, added = start(), None, None
        try:
            for batch in batches:
                added = [pa.array(v, t) if not isinstance(v, pa.Array) else v.cast(t) for v, t in zip(compute(batch), types)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [f.name for f in schema])
        finally:
            del compute, batch, added
            release_memory()

    return df.mapInArrow(run, schema)
