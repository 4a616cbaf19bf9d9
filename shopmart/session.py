"""Spark session helpers: a local session for development and the shared work folder.

Jobs that write intermediate tables (loads, replays, round trips, streams) put them under the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system every executor sees, so
a job survives lost executors. Only a local session gets a private folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shopmart") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, adaptive execution on,
    no web UI, UTC session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings for large loads on a cluster (apply with ``builder.config(k, v)``).

    Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle partitions and
    splits skewed ones; ``shuffle_partitions`` should put roughly 128-256 MB of shuffle data in
    each partition of the largest stage; dynamic partition pruning lets a small filtered side
    prune a partitioned fact.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.ui.enabled": "false",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder from ``spark.checkpoint.dir``.

    When it is unset and the session is local, a private temporary folder is set instead (for
    development and tests); on a cluster an unset folder is an error, since executors could not
    share a machine-local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="shopmart-")
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:  # some deployments refuse runtime changes of core settings
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work folder for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)
    return path
