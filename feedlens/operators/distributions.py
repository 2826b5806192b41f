"""Value distributions: counts and shares per distinct value, exact and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import text_length


def value_counts(df: DataFrame, column: str, name: str = "posts") -> DataFrame:
    """Rows per distinct value of ``column``, compared exactly; null is one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the exact number of distinct non-null values of each column."""
    return df.agg(*[F.count_distinct(c).alias(f"distinct_{c}s") for c in columns])


def value_shares(df: DataFrame, column: str, denominator: str) -> DataFrame:
    """Rows per distinct value, with ``percentage`` = rows x 100 / denominator.

    ``denominator``: 'distinct' (distinct non-null values of the column), 'sum' (sum of
    the column) or 'rows' (number of rows, giving true shares). The null group is kept
    whatever the denominator, so shares need not add up to 100. A zero denominator
    gives a null percentage.

    Every denominator is computed from the grouped table (one row per distinct value),
    not from a second pass over ``df``, and enters as an uncorrelated scalar subquery.
    """
    counts = value_counts(df, column)
    if denominator == "distinct":
        # The number of distinct non-null values is the number of non-null groups.
        total = counts.agg(F.count(column).alias("_d"))
    elif denominator == "sum":
        total = counts.agg(F.sum(F.col(column) * F.col("posts")).alias("_d"))
    elif denominator == "rows":
        total = counts.agg(F.sum("posts").alias("_d"))
    else:
        raise ValueError("denominator must be 'distinct', 'sum' or 'rows'")
    return counts.select(
        column,
        "posts",
        F.try_divide(F.col("posts") * 100.0, F.nullif(total.scalar(), F.lit(0)).cast("double")).alias("percentage"),
    )


def approx_distinct_count(df: DataFrame, columns: list[str], lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values in one pass and fixed memory.

    The sketch skips empty strings, so every value is counted with a letter before it.
    Uses Spark's DataSketches HLL aggregate: each task builds a sketch of 2^lg_config_k
    registers (32 KB at the default, relative error about 0.4 %) and sketches merge in
    the final aggregate. The same sketches could be stored and merged across runs.
    """
    return df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), c), lg_config_k)).cast("long").alias(f"distinct_{c}s") for c in columns]
    )


QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_length_quantiles(
    df: DataFrame, column: str = "description", probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of a text length (null as 0); rank error at most n / accuracy."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(text_length(column), probs, accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "length")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("length").cast("int").alias("length"),
    )
