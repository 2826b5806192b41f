"""Profiling a table: shape, per-column type and null count, missing and complete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import contains_keyword


def shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def column_profile(df: DataFrame) -> DataFrame:
    """Name, type and null count of every column, from a single aggregate over the table.

    One pass counts the nulls of all columns together; the one-row result is then
    unpivoted. An empty string is a value, not a null.
    """
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    types = dict(df.dtypes)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"_n{i}").cast("long").alias("null_count"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (empty and whitespace-only values are present)."""
    return df.filter(F.col(column).isNull())


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in any of ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=columns)


# Placeholders for missing values in a post's summary line, by column.
SUMMARY_PLACEHOLDERS = {
    "post_id": "No ID",
    "created_time": "No created time",
    "post_number": "-1",
    "message": "No message",
    "description": "No description",
    "link": "No link",
}
SUMMARY_LABELS = [
    ("Post ID", "post_id"),
    ("Created Time", "created_time"),
    ("Post Number", "post_number"),
    ("Message", "message"),
    ("Description", "description"),
    ("Link", "link"),
    ("Total Count", "comment_count"),
]


def post_summaries(posts: DataFrame) -> DataFrame:
    """One readable line per post, with placeholders for missing values."""
    parts = []
    for i, (label, column) in enumerate(SUMMARY_LABELS):
        value = F.col(column).cast("string")
        if column in SUMMARY_PLACEHOLDERS:
            value = F.coalesce(value, F.lit(SUMMARY_PLACEHOLDERS[column]))
        prefix = ("" if i == 0 else ", ") + f"{label}: "
        parts += [F.lit(prefix), value]
    return posts.select("post_id", F.concat(*parts).alias("summary"))


def flag_keyword(posts: DataFrame, column: str = "description", keyword: str = "free", name: str = "is_free") -> DataFrame:
    """'Yes' when the lower-cased text contains the keyword, else 'No' (null text gives 'No')."""
    return posts.withColumn(name, F.when(contains_keyword(column, keyword), "Yes").otherwise("No"))
