"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: calendar days and timestamp-without-zone
# columns are read as UTC, and JSON objects with repeated keys parse with the
# last value winning (as a JavaScript JSON parser does).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Texts go to Python workers in batches of about this size. By default a batch
# holds up to 64 MB, of which the JVM and the worker keep several copies a task.
TEXT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def prepare(spark: SparkSession, conf: dict[str, str] = JOB_CONF) -> SparkSession:
    """Apply the session settings the jobs need (idempotent)."""
    for key, value in conf.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables or cut lineage place their output below it. Only a
    local-mode session without the setting gets a private folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="encore-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/encore/{job}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
