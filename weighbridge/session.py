"""Session settings and shared working folders.

The library never reads the clock or a machine-local folder on a cluster.
Working output (posted ledgers, staged streams, exports) goes under the
folder the session names in ``spark.checkpoint.dir``, which on a cluster must
be shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects: adaptive execution re-plans joins
# and coalesces shuffle partitions at run time, skewed sort-merge joins are
# split, and timestamps are read as naive wall-clock values in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "weighbridge",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared working folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session without one is an error, because a machine-local folder would
    not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weighbridge-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage reachable by every executor")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
