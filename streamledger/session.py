"""Session settings and shared storage locations.

All jobs label times in UTC, so the session time zone is pinned to UTC.
Intermediate state (stream checkpoints, topic folders, archives, tables made
by a job) lives under the shared folder named by ``spark.checkpoint.dir``; on
a cluster that setting must point at storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; window and label formats depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, from ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop),
    a fresh local folder is made and recorded in the setting. On a cluster
    an unset setting is an error: a machine-local folder would lose state
    when an executor goes away.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="streamledger-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    path = os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: UTC labels, adaptive execution, lenient JSON objects."""
    use_utc(spark)
    # A key given twice in a JSON object is valid; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
