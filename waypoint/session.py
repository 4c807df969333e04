"""Session settings for running the jobs, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session zone (dates of instants are UTC dates),
# adaptive execution for runtime broadcast, partition coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication keys, latest position per truck) in RocksDB:
    # off the JVM heap, spilled to local disk, snapshotted with the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "waypoint", **conf: str) -> SparkSession:
    """A session with the settings above. On a cluster, submit with your own master.

    The number of shuffle partitions is left to the session's own settings,
    unless given; a local session has 8.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions or master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When a local session (a test, a run on one machine) names none, a fresh
    temporary folder is created and set as the checkpoint folder of the
    session. A session on a cluster must name a shared folder: a folder on
    one machine would not survive the loss of that machine, and executors
    elsewhere could not read it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder, where jobs write their "
                "tables, stored views and stream checkpoints"
            )
        root = tempfile.mkdtemp(prefix="waypoint-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
