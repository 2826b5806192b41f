"""Writing outputs exactly once, without deleting anything.

A write goes to a new staging folder beside its target and is renamed into place once
Spark has committed it (the folder holds ``_SUCCESS``). A target that already holds a
committed output is left as it is and reused, which makes reruns of a job, resumed
jobs and replayed streaming batches idempotent. An interrupted write leaves only its
own staging folder behind; no existing path is ever removed or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a committed output is already there.

    Returns True when this call wrote the output. Raises if ``path`` exists without a
    committed output (something other than this protocol made it).
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if committed(spark, path):
        return False
    fs, target = _path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists but holds no committed output; write to another folder")
    parent, name = os.path.split(path)
    # Readers of the parent folder skip names that begin with "_", but not those with "=" in them.
    staging = os.path.join(parent, f"_staging-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}")
    df.write.format(fmt).mode("errorifexists").save(staging)
    fs.mkdirs(target.getParent())
    _, staged = _path(spark, staging)
    if not fs.rename(staged, target):
        if committed(spark, path):  # another attempt committed the same output first
            return False
        raise OSError(f"could not move {staging} to {path}")
    return True


def save_model_once(model, path: str) -> None:
    """Save a Spark ML model to ``path`` unless one is there; like tables, models are renamed into place."""
    spark = SparkSession.active()
    fs, target = _path(spark, path)
    if fs.exists(target):
        return
    staging = f"{os.path.dirname(path)}/_staging-{os.path.basename(path)}-{uuid.uuid4().hex[:12]}"
    model.write().save(staging)
    if not fs.rename(_path(spark, staging)[1], target) and not fs.exists(target):
        raise OSError(f"could not move {staging} to {path}")


def write_batch_once(batch: DataFrame, path: str) -> None:
    """Write a streaming batch once; run a replayed one without writing, so that Spark saves its state."""
    if not write_once(batch, path):
        batch.write.format("noop").mode("overwrite").save()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def latest_version(spark: SparkSession, table: str, prefix: str = "v=", inside: str = "", before: str | None = None) -> str | None:
    """The committed ``<table>/v=<n>`` folder with the largest n, if any; ``inside`` is a folder within it.

    With ``before``, the path of a version, only earlier ones count.
    """
    fs, root = _path(spark, table)
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(prefix)),
        reverse=True,
    )
    for name in names:
        if before and name >= os.path.basename(before):
            continue
        candidate = os.path.join(table.rstrip("/"), name, inside).rstrip("/")
        if committed(spark, candidate):
            return candidate
    return None


def has_committed_batch(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has committed at least one micro-batch."""
    fs, commits = _path(spark, os.path.join(checkpoint, "commits"))
    if not fs.exists(commits):
        return False
    return any(not s.getPath().getName().startswith(".") for s in fs.listStatus(commits))
