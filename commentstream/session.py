"""Session settings and the shared folder for checkpoints and job outputs.

Every job that keeps progress or cuts a long lineage writes below the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage (HDFS, S3, ABFS, ...); jobs read it from the session and never
fall back to a machine-local folder there. Only a ``local[...]`` session with
no setting gets a fresh temporary folder, which is what tests and single-node
runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a comment-analytics session wants regardless of scale: UTC so
# epoch-aligned windows print as expected, AQE for shuffle sizing and skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregation state lives in RocksDB (off the JVM heap, on local
    # disk) and checkpoints as a changelog, so large state neither exhausts
    # executor memory nor rewrites whole snapshots every batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "commentstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a new temporary folder, recorded in the session so that later
    jobs of the same session share it. A cluster session without it is an
    error: progress kept on one machine is lost with that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; streaming progress and "
                "lineage cuts must survive the loss of an executor")
        root = tempfile.mkdtemp(prefix="commentstream-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
