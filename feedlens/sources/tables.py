"""Fixed read schemas and readers for the landed Parquet tables.

Reading with a declared schema keeps the plan independent of the files (no schema
inference pass over the data) and lets Spark prune columns, including nested ones such
as ``comments.summary.total_count``, down to what each query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sinks import is_folder

COMMENTS_TYPE = T.StructType(
    [T.StructField("summary", T.StructType([T.StructField("total_count", T.IntegerType())]))]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("created_time", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("comments", COMMENTS_TYPE),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STOP_WORD_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "post_snapshots": SNAPSHOT_SCHEMA,
    "feed_responses": RESPONSE_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed response pages stored as one JSON file each, in the shape of ``feed_responses``.

    Each file becomes one row (``wholetext``) whose response_id is its path; the page's
    account id comes from the body's top-level ``id`` and fetched_at/landed_at from the
    file's modification time. Files on disk carry no HTTP status, so it is 200.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    stamp = F.col("_metadata.file_modification_time")
    return files.select(
        F.col("_metadata.file_path").alias("response_id"),
        F.get_json_object("value", "$.id").try_cast("bigint").alias("account_id"),
        F.lit(None).cast("int").alias("page_number"),
        stamp.alias("fetched_at"),
        stamp.alias("landed_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_snapshots")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses: the table ``feed_responses.parquet``, unless a folder ``feed_responses`` holds JSON files."""
    pages = os.path.join(tables_dir, "feed_responses")
    if is_folder(spark, pages):
        return read_response_files(spark, pages)
    return read_table(spark, tables_dir, "feed_responses")


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")
