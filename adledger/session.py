"""Session construction and shared storage locations.

Jobs that write tables, checkpoints or stream state put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a local master with no such setting, a fresh
temporary folder is used instead; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "adledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local, a new
    temporary folder is used; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="adledger-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "adledger", *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame over it.

    Later stages then restart from the checkpoint files instead of recomputing the whole
    lineage when an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
