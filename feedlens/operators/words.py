"""Tokens, the description corpus and word frequencies.

Word counts explode token arrays and aggregate by word. The aggregation is partial in
every task before the shuffle, so the hottest token (the empty token, often a third of
all tokens) moves as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import (
    ENGLISH_STOP_WORDS,
    clean_text,
    has_arabic_letter,
    remove_stop_words,
    tokenize,
)
from feedlens.operators.numbering import number_rows


def non_empty_text(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither null nor ''; whitespace-only text stays."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != ""))


def tokens(df: DataFrame, column: str, keep_empty: bool = True) -> DataFrame:
    """Non-empty texts of ``column`` with ``cleaned`` and ``words`` added."""
    return (
        non_empty_text(df, column)
        .withColumn("cleaned", clean_text(column))
        .withColumn("words", tokenize("cleaned", keep_empty=keep_empty))
    )


def corpus(df: DataFrame, column: str = "description", stop_words: list[str] | None = None) -> DataFrame:
    """Tokenized texts with stop words removed (``filtered_words``), order and repeats kept."""
    return tokens(df, column).withColumn("filtered_words", remove_stop_words("words", stop_words))


def frequent_words(df: DataFrame, words: str = "filtered_words", k: int = 100, tracked: int = 10_000) -> DataFrame:
    """At most ``k`` (word, count) pairs with the largest estimated counts.

    Spark's frequent-items sketch keeps about ``tracked`` counters a task, so no shuffle of all
    words is needed. An estimate is off by at most 3.5 / ``tracked`` of all words.
    """
    top = df.select(F.explode(words).alias("word")).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), "count")


def exploded_words(df: DataFrame, words: str = "filtered_words", keys: list[str] | None = None) -> DataFrame:
    """One row for each ``word`` of each row, with ``keys``.

    Before a plain explode Spark looks for rows without words, which tokenizes every text twice.
    """
    return df.select(*(keys or []), F.explode_outer(words).alias("word")).where(F.col("word").isNotNull())


def word_counts(df: DataFrame, words: str = "filtered_words", keys: list[str] | None = None) -> DataFrame:
    """Occurrences of each token (the empty token included), optionally per ``keys``."""
    keys = keys or []
    exploded = exploded_words(df, words, keys)
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame) -> DataFrame:
    """All words with rank 1..N by count descending, ties by word (distributed numbering)."""
    return number_rows(counts, [F.desc("count"), F.asc("word")], "rank").select("rank", "word", "count")


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words (ties by word) with rank; a top-k, not a full sort."""
    head = counts.orderBy(F.desc("count"), "word").limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), "word")).cast("long"))


def top_words_per_key(df: DataFrame, key: str, k: int = 10, words: str = "filtered_words") -> DataFrame:
    """Per ``key`` (for example a page), its k most frequent words.

    Counts are pre-aggregated per (key, word); the per-key top-k keeps k rows per key in
    every task before the shuffle on the key, so a hot key cannot overload one task.
    """
    counts = word_counts(df, words, keys=[key])
    order = Window.partitionBy(key).orderBy(F.desc("count"), "word")
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select(key, "rank", "word", "count")
    )


def term_document_frequency(df: DataFrame, words: str = "filtered_words") -> DataFrame:
    """Per word: rows that contain it (document frequency) and total occurrences.

    Each row emits its tokens once as occurrences and its distinct tokens once as
    document hits, all in one generator; a single partially-aggregated shuffle on word
    then produces both counts.
    """
    occurrences = F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(False).alias("first")))
    hits = F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(True).alias("first")))
    events = df.select(F.inline(F.concat(occurrences, hits)))
    return events.groupBy("word").agg(
        F.count_if("first").alias("posts"),
        F.count_if(~F.col("first")).alias("occurrences"),
    )


def token_counts(df: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Per row: tokens, tokens kept after stop-word removal, and empty tokens."""
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    return df.select(
        "post_id",
        F.size("words").cast("int").alias("tokens"),
        F.size(remove_stop_words("words", stop)).cast("int").alias("kept"),
        F.size(F.filter("words", lambda w: w == "")).cast("int").alias("empty_tokens"),
    )


def custom_stop_list(stop_words: DataFrame) -> DataFrame:
    """A custom stop list as distinct words: trimmed of surrounding white space and lower-cased."""
    return stop_words.select(F.lower(F.regexp_replace("word", r"^\s+|\s+$", "")).alias("word")).distinct()


def arabic_word_counts(tokenized: DataFrame, stop_list: DataFrame, words: str = "words") -> DataFrame:
    """Occurrences of tokens with at least one Arabic letter that are not in ``stop_list``.

    The stop list is a small dimension: it is joined as a left anti join, and Spark
    broadcasts it only while its measured size is under the broadcast threshold.
    """
    exploded = tokenized.select(F.explode(words).alias("word")).filter(has_arabic_letter("word"))
    counts = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(stop_list, "word", "left_anti")


def trending_words(df: DataFrame, k: int = 10, words: str = "filtered_words") -> DataFrame:
    """Per month, the ``k`` words whose share of the posts rose most since the calendar month before.

    ``df`` has ``date``; posts without one are left out, and so are months that follow one without
    posts. Within a month all shares have the same two denominators, so gains are compared as whole
    numbers, without rounding. Ties go to the first word in code-point order.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    dated = df.where(F.col("date").isNotNull()).select(month, F.array_remove(F.array_distinct(words), "").alias("words"))
    sizes = dated.groupBy("month").agg(F.count(F.lit(1)).alias("size"))
    counts = dated.select("month", F.explode("words").alias("word")).groupBy("month", "word").agg(F.count(F.lit(1)).alias("posts"))
    # Each count serves its own month and, as the earlier one, the next.
    own = counts.select("month", "word", "posts", F.lit(0).cast("long").alias("earlier"))
    as_earlier = counts.select((F.col("month") + 1).alias("month"), "word", F.lit(0).cast("long").alias("posts"), F.col("posts").alias("earlier"))
    both = own.unionByName(as_earlier).groupBy("month", "word").agg(F.sum("posts").alias("posts"), F.sum("earlier").alias("earlier"))
    known = sizes.join(sizes.select((F.col("month") + 1).alias("month"), F.col("size").alias("earlier_size")), "month")

    def product(a: str, b: str):
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    order = Window.partitionBy("month").orderBy(F.desc("gain"), "word")
    return (
        both.join(known, "month")
        .withColumn("gain", product("posts", "earlier_size") - product("earlier", "size"))
        .where("gain > 0")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            F.floor(F.col("month") / 12).cast("int").alias("year"),
            (F.col("month") % 12 + 1).cast("int").alias("month"),
            "rank",
            "word",
            "posts",
            (F.col("posts") / F.col("size")).alias("share"),
            (F.col("earlier") / F.col("earlier_size")).alias("previous_share"),
        )
    )


def word_pair_scores(df: DataFrame, words: str = "filtered_words") -> DataFrame:
    """How often each word is followed by each other one, against what chance would give.

    ``expected`` is the number of pairs if words were followed by others at random, and ``score`` the
    difference in standard deviations. Empty tokens are no words. Pairs are counted before
    they are joined with the totals of their words, so frequent words move once for each pair.
    """
    kept = df.select(F.array_remove(words, "").alias("w"))
    size = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("w", 1, size).alias("first_word"), F.slice("w", 2, size).alias("second_word"))
    found = kept.select(F.inline_outer(pairs)).toDF("first_word", "second_word").where(F.col("first_word").isNotNull())  # see exploded_words
    # A null after a word makes a pair that only the totals count. It is kept as '' because the joins
    # would filter nulls out of some uses of the counts, and Spark only shares a shuffle between equal ones.
    counts = found.fillna("", "second_word").groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("pair_count"))
    first = counts.groupBy("first_word").agg(F.sum("pair_count").alias("as_first"))
    of_words = F.when(F.col("second_word") != "", F.col("pair_count"))
    second = counts.groupBy("second_word").agg(F.sum(of_words).alias("as_second")).where(F.col("as_second").isNotNull())
    total = first.agg(F.sum("as_first")).scalar()
    expected = F.col("as_first").cast("double") * F.col("as_second") / total
    return counts.join(first, "first_word").join(second, "second_word").select(
        "first_word", "second_word", "pair_count", expected.alias("expected"), ((F.col("pair_count") - expected) / F.sqrt("pair_count")).alias("score")
    )
