"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rawlens", shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None, scan_partition_bytes: int | None = None,
                  shuffle_partition_bytes: int | None = None) -> SparkSession:
    """Return a session with the settings the library is tuned for.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed ones at run time; the session time zone is UTC so that dates derived
    from timestamps do not depend on the machine. On a cluster, pass
    ``master=None`` and let the launcher choose.

    ``shuffle_partitions`` is the starting number of shuffle partitions, which
    adaptive execution then merges toward ``shuffle_partition_bytes`` each;
    ``scan_partition_bytes`` caps the input read by one scan task.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if scan_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = str(scan_partition_bytes)
    if shuffle_partition_bytes:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(shuffle_partition_bytes)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Checkpoints, work tables and streaming state go below it. When the setting
    is absent and Spark runs in local mode, a fresh folder under the system
    temporary directory is used and registered; on a cluster the setting is
    required, because a machine-local folder would not survive a lost executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="rawlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared folder, for one run of a job."""
    return os.path.join(shared_dir(spark), "rawlens", f"{purpose}-{uuid.uuid4().hex}")
