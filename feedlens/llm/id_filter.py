"""Set documents that a join can't touch apart before it, so their texts are not shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.names import free_names

#: Bits of the filter: its table has at most a 64th as many rows, about 4 MB, whatever the input.
SLOTS = 1 << 24


def split_by_ids(documents: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Documents whose ``key`` may be among those of ``ids``, and those whose surely isn't.

    The ids set bits at their hashes, and the words of bits are broadcast. With very many ids
    more documents land in the first part; an exact join of that part follows where it matters.
    """
    at, word, bits = free_names(documents, "at", "word", "bits")
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = ids.groupBy(F.floor(slot / 64).alias(word)).agg(F.bit_or(bit).alias(bits))
    marked = documents.withColumn(at, F.floor(slot / 64)).join(F.broadcast(words), F.col(at) == F.col(word), "left")
    maybe = F.coalesce(F.col(bits).bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(maybe).select(*documents.columns), marked.where(~maybe).select(*documents.columns)
