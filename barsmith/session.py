"""Session settings and shared folders.

All day boundaries in barsmith are UTC days, so every job pins the session
time zone to UTC.  Jobs that write (tick store, bar table, archive,
streaming checkpoints) need a folder that every executor can reach; that is
the cluster's ``spark.checkpoint.dir``.  Only when the setting is missing on
a local master (unit tests, a laptop) does barsmith create one of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and set up adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A store has a folder for each ticker and day.  Creating them takes most of the time of a small write, so that
    # has to be shared by all cores; rows of a ticker and day stay together, so there are no more files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    # Each append lists the store, where a ticker has a folder for every day.  A job for each ticker takes longer than that.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a fresh folder is made and
    registered as the checkpoint directory.  On a cluster the setting must
    be present: a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="barsmith-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/barsmith-runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
