"""Scalar column expressions: comment counts, posting dates, text lengths, split buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERMALINK_BASE = "https://www.facebook.com/"

# 0.8 x 2^32, floored: a row trains when its 32-bit hash bucket is below this.
TRAIN_FRACTION = 0.8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comment_count(comments: str | Column = "comments") -> Column:
    """Number of comments from the API's ``comments.summary.total_count``; 0 when missing at any level."""
    c = _col(comments)
    return F.coalesce(c.getField("summary").getField("total_count"), F.lit(0)).cast("int")


def post_date(created_time: str | Column = "created_time") -> Column:
    """Calendar date written at the start of the API creation time.

    The first ten characters must be a valid ``yyyy-mm-dd`` date followed by ``T``, a
    space or nothing. The UTC offset is ignored, so the written (local) date is kept.
    Anything else gives null; no input raises, whatever the ANSI setting.
    """
    c = _col(created_time)
    head = F.substring(c, 1, 10)
    well_formed = head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & (
        (F.length(c) == 10) | F.substring(c, 11, 1).isin("T", " ")
    )
    return F.when(well_formed, head.try_cast("date"))


def created_at(created_time: str | Column = "created_time") -> Column:
    """The instant that an API creation time states, written exactly as ``yyyy-mm-ddThh:mm:ss+hhmm``.

    The offset may be at most 18 hours; an impossible date or any other form gives null.
    """
    c = _col(created_time)
    written = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z")
    return F.when(written, F.concat(F.substring(c, 1, 22), F.lit(":"), F.substring(c, 23, 2)).try_cast("timestamp"))


def text_length(text: str | Column) -> Column:
    """Length in Unicode code points; null text counts as 0."""
    return F.length(F.coalesce(_col(text), F.lit(""))).cast("int")


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units (a character above U+FFFF counts 2); null counts as 0."""
    encoded = F.encode(F.coalesce(_col(text), F.lit("")), "UTF-16BE")
    return (F.octet_length(encoded) / 2).cast("int")


def contains_keyword(text: str | Column, keyword: str) -> Column:
    """True when the lower-cased text contains ``keyword`` (lower-cased) as a substring; false for null."""
    return F.coalesce(F.lower(_col(text)).contains(keyword.lower()), F.lit(False))


def permalink(post_id: str | Column = "post_id", base_url: str = DEFAULT_PERMALINK_BASE) -> Column:
    return F.concat(F.lit(base_url), _col(post_id))


def split_bucket(key: str | Column, seed: int) -> Column:
    """Unsigned 32-bit bucket of a key: the first 8 hex digits of md5('<seed>:<key>').

    Membership depends only on the key and the seed, never on partitioning, so a split
    is reproducible on any cluster and in any engine that has md5.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def train_threshold(train: float = TRAIN_FRACTION) -> int:
    return int(train * 2**32)


def is_train(key: str | Column, seed: int, train: float = TRAIN_FRACTION) -> Column:
    return split_bucket(key, seed) < F.lit(train_threshold(train))
