"""Session settings and the shared work folder.

Jobs that write intermediate tables put them under the cluster's checkpoint
folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which is
shared storage on a real cluster. Each call takes a fresh sub-folder, so a job
never overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime
# sizes (turning a shuffle join into a broadcast join when a side turns out
# small), splits skewed shuffle partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidelist/{label}-{uuid.uuid4().hex}"
