"""Session helpers: building a session and locating shared state folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "glyphline",
                  shuffle_partitions: int | None = None, large_state: bool = False) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE with skew splitting, Arrow).

    ``large_state`` keeps streaming state in RocksDB on local disk instead of
    executor memory: use it when a stream's state is large, such as the
    side-car label stream, whose deduplication state holds every distinct
    entry. It costs a few seconds of start-up per stateful query.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if large_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``. Only on a local master, where
    every task sees the same disk, an unset value is replaced by a fresh
    temporary folder; a cluster without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="glyphline-state-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared state root for one job run."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with ``os``."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def is_local_fs(uri: str) -> bool:
    """Whether a path is on the local file system (no scheme, or ``file:``)."""
    return "://" not in uri or uri.startswith("file:")
