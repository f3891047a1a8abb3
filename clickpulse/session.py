"""Session settings and shared storage locations.

Jobs that write tables (quarantine, serving table, published topics) place
them under a workspace folder. On a cluster that is the shared folder named
by ``spark.checkpoint.dir``; it is read from the session and never invented
here, so a lost executor or a restarted job finds the same files.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, and adaptive execution for
# partition coalescing and skewed-join splits. Joins are broadcast only on
# the measured size of a finished shuffle stage (the adaptive threshold),
# never on a planning-time estimate, which for compressed Parquet can be
# far below the real in-memory size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured on the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def workspace(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    """A folder for tables a job writes, below ``root`` or the checkpoint folder.

    A local session without either gets a temporary folder. On a cluster this
    raises instead, as executors don't see each other's temporary folders.
    """
    base = root or checkpoint_root(spark)
    if not base and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickpulse-"))
        base = checkpoint_root(spark)
    if not base:
        raise ValueError(
            "no output location: pass root= or set spark.checkpoint.dir "
            "to a folder every executor can reach"
        )
    return os.path.join(base, *parts) if parts else base


def table_path(root: str, name: str) -> str:
    """Location of a landed table below a data root."""
    return os.path.join(root, f"{name}.parquet")


def filesystem(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) for ``path``: local, HDFS or object store alike."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = filesystem(spark, path)
    return fs.exists(p)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, p = filesystem(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = filesystem(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small file; without ``replace``, fail if it exists."""
    fs, p = filesystem(spark, path)
    stream = fs.create(p, replace)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
