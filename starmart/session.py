"""Spark session helpers and the shared working folder.

Jobs that must persist state between steps (snapshot runs, incremental loads,
stream checkpoints, published tables) write below the folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be shared storage (HDFS, S3, ...)
on a cluster.  Only a local-mode session that has none gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every starmart session wants: adaptive execution (runtime
#: coalescing, skew-join splitting, broadcast conversion), UTC as the session
#: zone so zone-less timestamps never shift, and Arrow for pandas transfers.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starmart", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the starmart defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder (the session's checkpoint folder).

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a temporary folder is created and registered as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: starmart needs a shared folder for "
            "its persisted state on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"

