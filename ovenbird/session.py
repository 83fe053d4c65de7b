"""Session construction and the shared work folder.

Jobs that write (staging folders, table snapshots, stream checkpoints) need a
location every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; :func:`work_folder` reads it from the session.  Without it a
cluster job fails, and a local-mode session takes a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ovenbird",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Let adaptive execution size shuffle partitions by bytes; clusters set
        # spark.sql.shuffle.partitions high and partitions are coalesced to this.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor reaches; without it
    this raises.  A local-mode session runs every task in one process on one
    machine, so there a fresh local folder is taken and recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="ovenbird-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder and return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
