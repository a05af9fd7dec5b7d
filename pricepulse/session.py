"""Session helpers: a local session for command-line use and tests, and the
shared working folders taken from the session's own settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pricepulse") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Read from the ``spark.checkpoint.dir`` setting, or from the folder given
    to ``SparkContext.setCheckpointDir`` (which appends an application id).
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    rdd_dir = sc.getCheckpointDir()
    if rdd_dir:
        return rdd_dir.rstrip("/").rsplit("/", 1)[0]
    return None


def work_root(spark: SparkSession) -> str:
    """Folder for durable job state: stored datasets, saved models, stream
    progress. The checkpoint folder when one is configured, else a folder
    inside the session's warehouse location; both are cluster settings."""
    root = checkpoint_root(spark)
    if root:
        return f"{root}/pricepulse"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_pricepulse"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpointing (used by iterative MLlib fits and
    ``DataFrame.checkpoint``) has a folder; keeps one that is already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = checkpoint_root(spark) or f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder."""
    return "/".join([work_root(spark), *parts])


def dataset_key(data_dir: str) -> str:
    """Short stable key naming state derived from one data folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
