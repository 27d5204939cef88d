"""Spark session settings and the shared working folder of a cluster.

Stores, run outputs and streaming checkpoints live under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS
or an object store), never in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings a run relies on; they are applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    # Hour keys and days are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, turn joins with a
    # small runtime side into broadcasts, and split skewed partitions (one
    # campaign may hold a large share of all impressions).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# Starting points for a large cluster reading tens of terabytes: enough initial
# shuffle partitions that each holds a few hundred megabytes before adaptive
# coalescing, and scan splits that keep a task's input well inside executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(
    app_name: str = "spendlens", master: str | None = None, conf: dict | None = None, cluster: bool = False
) -> SparkSession:
    """A session with the recommended settings (plus ``CLUSTER_CONF`` when ``cluster``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder, read from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def stable_key(payload: dict) -> str:
    """A short digest of parameters, used to keep stores of different runs apart."""
    text = json.dumps(payload, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (local, HDFS or object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def path_is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def content_version(spark: SparkSession, paths: list[str]) -> list[tuple]:
    """Number of files, total size and a digest of names, sizes and change times of each path.

    It changes when files are added, removed or replaced.  Folders' own change
    times are left out, since object stores report the current time for them.
    """
    found = []
    for path in paths:
        # Without the column "content" only the file listing is read.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        digest = F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))
        found.append(tuple(files.agg(F.count(F.lit(1)), F.sum("length"), digest).first()))
    return found


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's reliable checkpoints at the shared folder if not yet set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
