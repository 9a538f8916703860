"""Session settings and working folders shared by every job.

All date-grain logic (validity bounds cut to days, month buckets, lag in days)
is defined in UTC, so jobs pin the session time zone to UTC.  Tables a job
writes for its own use (silver, history, targets, checkpoints) go under the
folder the cluster names in ``spark.checkpoint.dir``; only when that setting is
absent (a local test session) does :func:`work_root` create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTITIONS = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on (UTC, adaptive execution) and return the session.

    Shuffles start with many partitions, of which adaptive execution joins small
    ones: so the memory of a task doesn't grow with the tables in a session that
    has few shuffle partitions.  A session's own initial number is kept.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if spark.conf.get(INITIAL_PARTITIONS, None) is None:
        spark.conf.set(INITIAL_PARTITIONS, str(max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job-owned tables: ``spark.checkpoint.dir`` of the session.

    A local session without that setting gets a fresh folder, which is then
    registered as its checkpoint directory so later calls agree.  On a cluster
    the setting is required: executors don't share a folder of the driver.
    """
    root = _configured_checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tarmac-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/tarmac/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, pinned schemas) to any store.

    The file is written beside its target and then takes its place in one
    step, so a reader finds the old text or the new one at any moment.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    new = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = target.getFileSystem(conf).create(new, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(new, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`; None if absent."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
