"""Lineage cuts for iterative jobs.

Iterative jobs (graph walks, tree descents) materialise each round with a
reliable ``checkpoint()`` so that a lost executor recomputes one round, not the
whole loop, and so plans stay shallow.  The folder comes from the cluster's
``spark.checkpoint.dir`` setting; it must be a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    Only a single-machine session (a ``local`` master) without the setting
    gets a private scratch folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder to cut lineage"
            )
        configured = tempfile.mkdtemp(prefix="gitloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for written intermediate tables, next to the checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/gitloom-{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a frame with a one-step lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
