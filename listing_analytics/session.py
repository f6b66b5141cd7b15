"""Where jobs put the tables and checkpoints they create.

Writing jobs take explicit target folders. When a caller gives none, a fresh
run folder is made under the output root: the ``spark.listing_analytics.output.dir``
setting if present, else the session's warehouse folder, so on a cluster the
files land on the shared file system the session already uses.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.listing_analytics.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run used, for a job's outputs."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return posixpath.join(output_root(spark), job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the output root is set only if none is."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
