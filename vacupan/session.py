"""Session helpers: building a session and finding shared scratch space.

Jobs that need intermediate tables (staged partitions, ledgers, checkpoints)
place them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  That folder is read from the session; a folder of
our own is set only when the session has none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "vacupan",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on so Spark can coalesce small shuffles, turn a
    join whose measured side is small into a broadcast, and split skewed
    partitions at run time.  ANSI mode stays on: a bad cast fails the job
    instead of silently writing NULL.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Coalesced shuffle partitions may be small, so a small job (one
        # day's refresh, a test) keeps its parallelism; large jobs are sized
        # by the data as usual.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all "
                             "executors share")
        current = tempfile.mkdtemp(prefix="vacupan-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used for explicit range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
