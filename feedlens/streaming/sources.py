"""Streaming readers for landing folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.sinks import is_folder
from feedlens.sources.tables import SCHEMAS, table_path


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``, oldest file first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a landed table, whether it is one Parquet file or a folder of part files."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return landing_stream(spark, path, SCHEMAS[name])
    return landing_stream(spark, tables_dir, SCHEMAS[name], os.path.basename(path))
