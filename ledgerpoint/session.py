"""Session settings and the shared scratch folder.

The library never builds a session by itself.  ``recommended_conf`` lists the
settings the jobs are tuned for, so that command-line entry points and tests
can start a session the same way a cluster deployment would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from runtime
# sizes (it broadcasts a side only when its measured size is under Spark's
# default threshold) and splits skewed shuffle partitions; the Python side
# exchanges data with Arrow.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerpoint", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings.

    Meant for command-line jobs and tests; cluster deployments usually get
    their session from the launcher and only need ``RECOMMENDED_CONF``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need durable scratch space (k-means round files, streaming
    checkpoints) put it under this folder, which the cluster shares between
    all executors.  Raises when the setting is absent, because a
    machine-local fallback would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster (for example an object-store or HDFS path)")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint root and return it as read back.

    Rounds that build on each other then start from a finished table, and a lost
    executor costs no more than its own tasks.  The files stay, since a caller's
    result may still read them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
