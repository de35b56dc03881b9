"""Spark session defaults and the shared work folder.

The warehouse writes intermediate tables (pinned surrogate keys, published
snapshots) under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage visible to every executor; the library only
picks a private folder itself when Spark runs in local mode and none is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "otiflake", **conf: str) -> SparkSession:
    """A session with the defaults the warehouse jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without one get a fresh private folder; on a cluster a
    missing setting is an error, since machine-local folders are not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="otiflake-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
