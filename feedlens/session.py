"""Session helpers: the shared checkpoint folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making it the SparkContext's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext) and must be storage every executor can reach: checkpoints and job
    outputs written there outlive lost executors. Only a local-mode session (one
    machine) without the setting gets a folder of its own; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set: point it at a folder shared by the cluster "
                "(for example an HDFS or object-store path)"
            )
        configured = tempfile.mkdtemp(prefix="feedlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while; it then gets its own value back."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/feedlens-{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str, output_dir: str | None = None, resume: bool = False) -> str:
    """Where a run of a job writes: a new folder each time, so a run never returns another's output.

    The folder lies in ``output_dir``, or under the checkpoint folder without one. To finish a
    run that was stopped, pass its own folder as ``output_dir`` with ``resume``; what it had
    committed is then reused.
    """
    if output_dir is None:
        return run_folder(spark, name)
    if resume:
        return output_dir
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_dir.rstrip('/')}/run-{started}-{uuid.uuid4().hex[:6]}"
